"""Tests that global ordering and skewed joins are correct and avoid single-task bottlenecks."""

import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests.helpers import make_df, get_physical_plan, collect_tuples
from tillhouse.operators.lookup import fits_broadcast, lookup, prune_to_batch_keys
from tillhouse.operators.ordering import (
    first_rows,
    number_rows,
    number_stored_rows,
    running_totals,
)

LINE_NUMBERS = sorted(
    {-(2**63), 2**63 - 1, *range(65_530, 65_540), *(n**9 for n in range(-120, 120))}
)


def make_shuffled_lines_df(spark):
    return make_df(
        spark, "line_no", zip(random.Random(1).sample(LINE_NUMBERS, len(LINE_NUMBERS)))
    ).repartition(5)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_number_rows_handles_unevenly_distributed_line_numbers(
    spark, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    numbered_df = number_rows(make_shuffled_lines_df(spark), "n", start=2**40)
    assert sorted(collect_tuples(numbered_df)) == list(
        enumerate(LINE_NUMBERS, start=2**40)
    )


@pytest.mark.parametrize("count", [0, 1, 130, len(LINE_NUMBERS), len(LINE_NUMBERS) + 1])
def test_first_rows_returns_lowest_line_numbers(spark, count):
    assert sorted(
        collect_tuples(first_rows(make_shuffled_lines_df(spark), count))
    ) == list(zip(LINE_NUMBERS[:count]))


def test_running_totals_accumulate_across_partitions_of_large_group(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    group_sizes = {"hot": 400, "small": 1, None: 30}
    rows = [
        (group, n, Decimal(n) / 10_000)
        for group, size in group_sizes.items()
        for n in range(size)
    ]
    totals_df = running_totals(
        make_df(spark, "group n amount", rows),
        order=[desc("n")],
        amounts={"rank": lit(1), "sum": col("amount")},
        within=["group"],
    )
    expected = set()
    for group, size in group_sizes.items():
        group_rows = [row for row in reversed(rows) if row[0] == group]
        running_sums = list(accumulate(row[2] for row in group_rows))
        expected |= {
            (*row, n + 1, running_sums[n], size, running_sums[-1])
            for n, row in enumerate(group_rows)
        }
    assert set(collect_tuples(totals_df)) == expected


def make_skewed_join_inputs(spark):
    """Return skewed rows (a third on one key, a few null keys) and a lookup table of even keys."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 <> 1 THEN id % 1000 END AS key"
    )
    lookup_df = spark.range(0, 1000, 2).selectExpr("id AS key", "id * 10 AS value")
    return spark.range(30_000).selectExpr(key_expr, "id"), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how):
    skewed_df, lookup_df = make_skewed_join_inputs(spark)
    salted_df = lookup(skewed_df, lookup_df, ["key"], how, spread_by=["id"])
    assert "_salt" in get_physical_plan(
        salted_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert collect_tuples(salted_df.orderBy("id")) == collect_tuples(
        skewed_df.join(lookup_df, "key", how).orderBy("id")
    )


def test_salting_distributes_hot_key_across_partitions(spark, no_broadcasts, settings):
    settings("spark.sql.adaptive.enabled", False)
    settings("spark.sql.shuffle.partitions", 20)
    joined_df = lookup(
        *make_skewed_join_inputs(spark), ["key"], "left", spread_by=["id"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 20


def test_prune_to_batch_keys_broadcasts_small_batch(spark):
    large_df = spark.range(5_000_000)
    batch_df = make_df(spark, "id", [(7,), (7,), (-1,)])
    pruned_df = prune_to_batch_keys(large_df, batch_df, ["id"])
    assert "BroadcastHashJoin" in get_physical_plan(pruned_df)
    assert collect_tuples(pruned_df) == [(7,)]


def test_fits_broadcast_does_not_rely_on_compressed_size(spark, tmp_path, settings):
    ids_df = spark.range(20_000, numPartitions=1).selectExpr(
        "lpad(string(id), 48, 'c') AS id"
    )
    ids_df.write.parquet(str(tmp_path / "ids"))
    settings("spark.sql.autoBroadcastJoinThreshold", 20_000 * 48 // 2)
    assert not fits_broadcast(spark.read.parquet(str(tmp_path / "ids")))


def test_number_stored_rows_preserves_partitioning(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", 1)
    df = make_shuffled_lines_df(spark).withColumn("task", spark_partition_id())
    numbered_df = number_stored_rows(df, "n", start=2**40)
    actual = collect_tuples(
        numbered_df.selectExpr("n", "line_no", "task = spark_partition_id()")
    )
    assert sorted(actual) == [
        (n, line_no, True) for n, line_no in enumerate(LINE_NUMBERS, start=2**40)
    ]


@pytest.mark.parametrize("lines", [[3, 3, 70], [None, 3, 70]])
def test_number_stored_rows_matches_number_rows_for_duplicate_or_null_line_numbers(
    spark, settings, lines
):
    settings("spark.sql.autoBroadcastJoinThreshold", 1)
    df = make_df(spark, "line_no", zip(lines))
    assert set(collect_tuples(number_stored_rows(df, "n"))) == set(
        collect_tuples(number_rows(df, "n"))
    )
