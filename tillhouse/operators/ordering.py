"""Global row numbers, running totals and ordered limits without a single-partition window.

The sort order is split into consecutive blocks. Each block is accumulated in one task, then offset
by the total of all preceding blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
)

from tillhouse.functions.parsing import quoted
from tillhouse.operators.lookup import (
    MAX_COUNTED_BYTES,
    broadcast_limit,
    fits_broadcast,
)
from tillhouse.sources.scratch import materialize

# Line numbers are unique, so a block of 2^13 line numbers has at most that many rows. Blocks are
# grouped recursively, 2^17 per level, until all 64 bits are covered.
_BLOCK_BITS = 13
_LEVEL_BITS = 17

# A block's bitmap stores one word per 64 lines, plus the number of rows preceding each word.
_BLOCK_WORDS = 1 << _BLOCK_BITS - 6
_BITMAP_BYTES = 13 * _BLOCK_WORDS


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding), lit(0))


def number_rows(rows: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add consecutive row numbers as column ``name``, from ``start`` in ``line_no`` order.

    Window partitions are bounded for any distribution of line numbers. ``rows`` is read twice.
    """
    blocked = rows.withColumn("_block", shiftright("line_no", _BLOCK_BITS))
    offsets = _block_offsets(blocked.groupBy("_block").agg(count("*").alias("_rows")))
    rank_in_block = row_number().over(Window.partitionBy("_block").orderBy("line_no"))
    return (
        blocked.withColumn("_place", rank_in_block)
        .join(offsets, "_block", "left")
        .selectExpr(
            f"_offset + _place + {start - 1} AS {name}", *map(quoted, rows.columns)
        )
    )


def number_stored_rows(rows: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add row numbers like ``number_rows``, given line numbers that are stable across actions.

    Row numbers come from a broadcast bitmap of the line numbers, which avoids shuffling the rows.
    Falls back to ``number_rows`` for small inputs, duplicate line numbers or an oversized bitmap.
    """
    if fits_broadcast(rows) or broadcast_limit(rows) < 0:
        return number_rows(rows, name, start)
    bitmaps = materialize(_line_bitmaps(rows))
    num_blocks, are_unique = bitmaps.agg(
        count("*"), expr("bool_and(_rows <=> _lines)")
    ).first()
    if not are_unique or num_blocks * _BITMAP_BYTES > MAX_COUNTED_BYTES:
        return number_rows(rows, name, start)
    bitmap_index = bitmaps.join(
        _block_offsets(bitmaps.select("_block", "_rows")).drop("_rows"), "_block"
    )
    word_index = f"int(shiftright(line_no, 6) & {_BLOCK_WORDS - 1})"
    rank_in_word = (
        f"bit_count(_bits[{word_index}] & ~shiftleft(-1L, int(line_no & 63)))"
    )
    row_number_expr = (
        f"_offset + _before[{word_index}] + {rank_in_word} + {start} AS {name}"
    )
    return (
        rows.withColumn("_block", shiftright("line_no", _BLOCK_BITS))
        .join(broadcast(bitmap_index), "_block", "left")
        .selectExpr(row_number_expr, *map(quoted, rows.columns))
    )


def _line_bitmaps(rows: DataFrame) -> DataFrame:
    """Build a bitmap of the line numbers in each ``_block``.

    ``_rows`` and ``_lines`` count the block's rows and distinct line numbers. ``_bits`` holds the
    bitmap words, and ``_before`` the number of rows preceding each word.
    """
    words = rows.groupBy(
        shiftright("line_no", _BLOCK_BITS).alias("_block"),
        expr(f"nvl(shiftright(line_no, 6) & {_BLOCK_WORDS - 1}, 0)").alias("word"),
    ).agg(
        expr("bit_or(shiftleft(1L, int(line_no & 63))) AS bits"),
        count("*").alias("size"),
    )
    word_offset = _exclusive_prefix_sum(
        "size", Window.partitionBy("_block").orderBy("word")
    ).cast("int")
    by_block = words.withColumn("before", word_offset).groupBy("_block")
    word_maps = by_block.agg(
        F.sum("size").alias("_rows"),
        F.sum(bit_count("bits")).alias("_lines"),
        expr(
            "map_from_entries(collect_list(struct(word, struct(bits, before)))) AS words"
        ),
    )
    array_exprs = (
        f"transform(sequence(0L, {_BLOCK_WORDS - 1}L), n -> nvl(words[n].{field}, 0)) AS _{field}"
        for field in ("bits", "before")
    )
    return word_maps.selectExpr("_block", "_rows", "_lines", *array_exprs)


def _block_offsets(blocks: DataFrame, id_bits: int = 64 - _BLOCK_BITS) -> DataFrame:
    """Add ``_offset``, the sum of ``_rows`` over all preceding blocks.

    ``id_bits`` is the bit width of the ``_block`` ids.
    """
    if id_bits <= _LEVEL_BITS or fits_broadcast(blocks):
        # Spark warns about this unpartitioned window, but its input is only a few block sizes.
        return blocks.withColumn(
            "_offset", _exclusive_prefix_sum("_rows", Window.orderBy("_block"))
        )
    blocks = blocks.withColumn("_group", shiftright("_block", _LEVEL_BITS))
    groups = blocks.groupBy("_group").sum("_rows").toDF("_block", "_rows")
    group_offsets = _block_offsets(groups, id_bits - _LEVEL_BITS).selectExpr(
        "_block AS _group", "_offset"
    )
    offset_in_group = _exclusive_prefix_sum(
        "_rows", Window.partitionBy("_group").orderBy("_block")
    )
    # A full outer join adds no null filter to either side, so all levels reuse the shuffle of
    # block sizes.
    joined = blocks.join(group_offsets, "_group", "full")
    return joined.withColumn("_offset", col("_offset") + offset_in_group)


def first_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``line_no``, preserving their partitioning.

    A plain ordered limit sends ``limit`` rows from every task to a single one. This instead uses
    only the line numbers to find the cutoff block, then the cutoff line to filter on.
    """
    block_id = shiftright("line_no", _BLOCK_BITS)
    block_sizes = (
        rows.groupBy(block_id.alias("block")).count().orderBy("block").take(limit)
    )
    for (block, size), running_count in zip(
        block_sizes, accumulate(size for _, size in block_sizes)
    ):
        if running_count >= limit:
            in_block = col("line_no").between(
                block << _BLOCK_BITS, (block + 1 << _BLOCK_BITS) - 1
            )
            line_numbers = sorted(
                line for (line,) in rows.where(in_block).select("line_no").collect()
            )
            return rows.where(
                col("line_no") <= line_numbers[limit - running_count + size - 1]
            )
    return rows if limit else rows.limit(0)


def running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals of ``amounts`` per ``within`` group, along any total ``order``.

    For each name in ``amounts`` this adds ``<name>``, the sum up to and including the row, and
    ``<name>_total``, the sum over its group. An amount of 1 gives a rank and a group size. Blocks
    are range partitions, so a group of any size is distributed across tasks.
    """
    # Range boundaries are sampled. Materialize so that both reads below see the same partitions.
    partitioned = rows.repartitionByRange(*within, *order)
    blocked = materialize(partitioned.withColumn("_block", spark_partition_id()))
    block_key = [*within, "_block"]
    group_window = Window.partitionBy(*within)
    block_sums = blocked.groupBy(block_key).agg(
        *(F.sum(amounts[name]).alias(name) for name in amounts)
    )
    # Cast offsets back to these types: adding to a maximum-precision decimal would reduce its scale.
    dtypes = dict(block_sums.dtypes)
    prefix_sums = {
        name: _exclusive_prefix_sum(name, group_window.orderBy("_block"))
        for name in amounts
    }
    offsets = block_sums.select(
        *(col(name).alias(f"_of_{name}") for name in block_key),
        *(prefix_sums[name].cast(dtypes[name]).alias(f"_{name}") for name in amounts),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts),
    )
    running_window = (
        Window.partitionBy(block_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocked.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        .join(
            offsets,
            [col(name).eqNullSafe(col(f"_of_{name}")) for name in block_key],
            "left",
        )
        .select(
            *rows.columns,
            *((col(name) + col(f"_{name}")).alias(name) for name in amounts),
            *(f"{name}_total" for name in amounts),
        )
    )
