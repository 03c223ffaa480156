"""Mixes sources to target weights by systematic sampling.

Within a source every document expects the same number of copies. The running sum of
expected copies, shifted by one random offset, crosses whole numbers; a document is emitted once
for each whole number that its own share crosses. Documents run in order of size, so the
words taken also come near the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.llm.text import words
from fieldpulse.session import checkpoint_reliably

#: Most documents of one source and size that are numbered in one task.
ROWS_PER_SLICE = 200_000
#: Tables of sizes and slices with at most so many rows, of 50 bytes each, are sent to every executor.
MAX_BROADCAST_ROWS = 500_000


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 42,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Counts the copies of each document in a mix of sources.

    Returns `doc_id`, `source`, `size` (words), `source_size`, `target` (the words wanted from the
    source) and `copies`, one row per input row, and the columns named in `keep`. Sources in code point order, null last,
    take the weights in turn and share `total_share` of all words. No source is repeated
    more than `max_repeats` times; what it cannot give is shared among the others by weight.

    The same documents and seed give the same mix. Null and empty texts have size 0 and are
    drawn like others. Sources without words have target 0. An empty table gives no rows.
    """
    size = F.size(words(F.col("text"))).cast("long").alias("size")
    sized = checkpoint_reliably(docs.select("doc_id", "source", size))
    targets = source_targets(sized, weights, total_share, max_repeats)
    return draw_copies(docs.select("doc_id", "source", size, *keep) if keep else sized, sized, targets, seed)


def source_targets(
    sized: DataFrame, weights: Sequence[float], total_share: float, max_repeats: int
) -> DataFrame:
    """`source`, `source_size` and `target`, with the excess of small sources shared anew.

    Sources reach their limit in order of limit by weight. So running sums over that order
    give the level at which the remaining sources share the remaining words. There is one row for
    each source here, not for each document.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) * total_share - F.coalesce(F.sum("limit").over(before), F.lit(0))
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
        .withColumn("limit", F.col("source_size") * max_repeats)
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("limited", F.col("limit") <= F.col("level") * F.col("weight"))
        .withColumn("level", F.max(F.when(~F.col("limited"), F.col("level"))).over(everyone))
        .select(
            "source",
            "source_size",
            F.when(F.col("limited"), F.col("limit").cast("double"))
            .otherwise(F.col("level") * F.col("weight"))
            .alias("target"),
        )
    )


def draw_copies(docs: DataFrame, sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Adds `source_size`, `target` and `copies` to documents with `doc_id`, `source` and `size`.

    `sized` holds these three columns of the same rows, ready to be read several times. A document's place in its source is found without sorting the source: counts by size, and
    within a size by slices of bounded length, are summed first.
    """
    sizes = sized.groupBy("source", "size").agg(F.count("*").alias("docs"))
    earlier = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "source",
        "size",
        F.coalesce(F.sum("docs").over(earlier), F.lit(0)).alias("before_size"),
        F.ceil(F.col("docs") / ROWS_PER_SLICE).alias("slices"),
    )
    sizes = sizes.alias("c").join(targets.alias("t"), F.expr("c.source <=> t.source"))
    sizes = _sent_if_small(sizes.select("c.*", "source_size", "target"))
    slices = _placed(sized, sizes, seed).groupBy("source", "size", "slice").agg(F.count("*").alias("docs"))
    earlier = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = _sent_if_small(
        slices.select("source", "size", "slice", F.coalesce(F.sum("docs").over(earlier), F.lit(0)).alias("before_slice"))
    )
    order = Window.partitionBy("source", "size", "slice").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    numbered = _placed(docs, sizes, seed).withColumn("number", F.row_number().over(order))
    place = F.col("before_size") + F.col("before_slice") + F.col("number")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return (
        numbered.alias("n")
        .join(slices.alias("s"), F.expr("n.source <=> s.source and n.size = s.size and n.slice = s.slice"))
        .select(
            *(F.col(f"n.`{name}`") for name in docs.columns),
            "source_size",
            "target",
            (_crossed(place, rate, seed) - _crossed(place - 1, rate, seed)).alias("copies"),
        )
    )


def _placed(docs: DataFrame, sizes: DataFrame, seed: int) -> DataFrame:
    """Adds what is known of a document's size, and its slice within that size."""
    return (
        docs.alias("d")
        .join(sizes.alias("s"), F.expr("d.source <=> s.source and d.size = s.size"))
        .select(
            "d.*",
            "before_size",
            "source_size",
            "target",
            F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("slices")).alias("slice"),
        )
    )


def _sent_if_small(table: DataFrame) -> DataFrame:
    table = checkpoint_reliably(table)
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def _crossed(place: Column, rate: Column, seed: int) -> Column:
    """Whole numbers below the running sum of expected copies after `place` documents."""
    offset = F.pmod(F.xxhash64(F.col("n.source"), F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    return F.floor(place * rate + offset)
