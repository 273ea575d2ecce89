"""Test the corpus pipeline on synthetic documents, with one case targeting each stage."""

import pytest

import corpus_pipeline
from tests.helpers import collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table
from tillhouse.sources.scratch import materialize

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
BENCHMARK_QUESTION = generate_text(500, 14)


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, 1) for n in (*range(60), *range(200, 204), 9004, 9005)]
    labels += [(n, 0) for n in range(100, 118)]
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = table(
        spark, "item_id bigint, text string", [(1, BENCHMARK_QUESTION)]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_targeted_documents_and_keeps_clean_ones(spark, folder):
    rows = [(n, generate_text(n, 100 + n)) for n in range(60)]
    rows += [
        (n, "!! ".join(generate_text(n, 80).upper().split())) for n in range(100, 120)
    ]
    rows += [(n, " ".join(str(n * k**3) for k in range(120))) for n in range(200, 204)]
    rows += [
        (300, rows[5][1]),
        (301, rows[6][1] + " bade"),
        (400, f"{generate_text(400, 99)} {BENCHMARK_QUESTION}"),
    ]
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, "aa") for row in rows] + [(*row, None) for row in EDGE_CASE_ROWS],
    )

    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert filtered_df.columns == docs_df.columns
        dropped_ids.append(
            {
                n
                for (n,) in set(collect_tuples(docs_df, "doc_id"))
                - set(collect_tuples(filtered_df, "doc_id"))
            }
        )
        docs_df = filtered_df
    expected_dropped_ids = [
        {*range(100, 120), 9001, 9002, 9003},
        {200, 201, 202, 203},
        {300, 301},
        {400},
    ]
    assert [ids - {None, 9004, 9005} for ids in dropped_ids] == expected_dropped_ids

    encoded = collect_tuples(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, folder), "doc_id", "round_trip"
    )
    assert len(encoded) == docs_df.count() == docs_df.select("text").distinct().count()
    assert all(round_trip for _, round_trip in encoded)


def test_empty_corpus_returns_no_rows(spark, folder):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
