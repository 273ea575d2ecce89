"""Small test corpora. All words and texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from tests.helpers import assert_same_rows, collect_tuples

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "text_hash",
    "score",
    "found",
    "matches",
    "statistics",
    "ids",
    "kept",
)

# Null, empty, punctuation-only, duplicate and very long texts, plus null and duplicate ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " ?! \n"),
    (9004, "said twice"),
    (9004, "said twice"),
    (9004, "same id but another text"),
    (None, "a text without an id"),
    (9005, "ab" * 30_000 + " " + " ".join(f"w{n % 977}" for n in range(250_000))),
]


def generate_text(
    seed, num_words, syllables=("ba", "de", "ki", "lo", "mu", "na", "ri", "so", "tu")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def tokenize_words(text):
    return [
        w.encode().lower().decode()
        for w in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")
    ]


def table(spark, schema, rows, extra=CONFLICTING_COLUMNS):
    """Build a DataFrame of up to three partitions, adding the dummy columns named in ``extra``."""
    names = [field.split()[0] for field in schema.split(", ")]
    spark_schema = spark.createDataFrame([], schema).schema
    columns = [list(column) for column in zip(*rows)] or [[] for _ in names]
    df = spark.createDataFrame(pa.table(columns, names=names), spark_schema)
    extra_exprs = (f"'x' AS {name}" for name in extra if name not in names)
    return df.selectExpr("*", *extra_exprs).coalesce(3)


def make_documents_df(spark, rows):
    return table(spark, "doc_id bigint, text string", list(rows))


def collect_with_max_partition_size(df):
    """Return the collected rows and the row count of the largest partition."""
    rows = collect_tuples(df.select("*", spark_partition_id().alias("task")))
    return [row[:-1] for row in rows], max(Counter(row[-1] for row in rows).values())


def assert_matches_sql(df, connection, query):
    expected = connection.sql(query).to_arrow_table()
    assert df.limit(0).toArrow().schema.types == expected.schema.types
    assert df.columns == expected.schema.names
    assert_same_rows(
        collect_tuples(df), [tuple(row.values()) for row in expected.to_pylist()]
    )
