"""Fingerprints documents by chains of content words that follow very common words.

Menus and notices hold few common words such as articles, running text holds many. A chain is an
anchor word with the next two content words after it. The set of a text's chains survives
changes of layout and of the text around it. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Articles and forms of "to be" that start a chain.
ANCHORS = "the a an is of der die das ist von le la les est de el los es un una une ein eine".split()
#: Other common words that chains skip.
SKIPPED = (
    "and to in that for it was on are as with be by at this from den zu und mit sich des auf für im dem nicht als "
    "et des en du que pour qui dans par plus pas au sur y del se las por con no su al lo"
).split()
CHAIN = 2
#: Content words of a chain stand within so many words after its anchor.
REACH = 10


def signatures(text: Column) -> Column:
    """The sorted distinct hashes of a text's chains.

    Case and punctuation do not matter. A text without a chain has one signature of all its words, and
    null, blank and wordless texts share that of no words. So every text has one at least.
    """
    listed = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")

    def chain(words: Column, i: Column) -> Column:
        after = F.filter(F.slice(words, i + 2, REACH), lambda x: ~x.isin(ANCHORS + SKIPPED))
        return F.when(F.size(after) >= CHAIN, F.xxhash64(words[i], *(after[k] for k in range(CHAIN))))

    def chains(words: Column) -> Column:
        starts = F.filter(F.transform(words, lambda x, i: F.when(x.isin(ANCHORS), i)), lambda i: i.isNotNull())
        found = F.array_compact(F.transform(starts, lambda i: chain(words, i)))
        return F.when(F.size(found) > 0, F.sort_array(F.array_distinct(found))).otherwise(
            F.array(F.xxhash64(F.concat_ws(" ", words)))
        )

    # `transform` over a one-element array gives the words a name, so the text is split once.
    return F.transform(F.array(listed), chains)[0]


def fingerprint(hashes: Column) -> Column:
    """The signatures as text: hexadecimal numbers in order, joined by spaces."""
    return F.array_join(F.transform(hashes, lambda h: F.hex(h)), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of signatures, from 0 to 1."""
    both = F.size(F.array_intersect(a, b))
    return F.transform(F.array(both), lambda n: n / (F.size(a) + F.size(b) - n))[0]


#: Documents that one task compares with their neighbours.
ROWS_PER_SLICE = 2_000
MAX_SLICES = 10_000


def with_neighbours(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text`, its signatures `hashes`, and `next_text` and `next_hashes` of the next document.

    Documents stand in descending order of id. After the last document comes the first. Null ids come last, and rows with one id are ordered by their
    text. Null texts become empty. The ids are cut into slices of about equal size; each slice also gets
    the first document of the next one, so texts are shuffled once and no task sees the whole table.
    """
    lowest = -(2**63)
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("id"),
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    slices = max(1, min(MAX_SLICES, rows.count() // ROWS_PER_SLICE))
    shares = [i / slices for i in range(1, slices)]
    cuts = rows.agg(F.percentile_approx("id", shares, 20 * slices)).first()[0] if shares else []
    cuts = F.array(*map(F.lit, sorted(set(cuts or [])))).cast("array<bigint>")
    rows = rows.withColumn("slice", F.size(F.filter(cuts, lambda cut: cut <= F.col("id"))))
    # A few thousand rows at most: the largest id of the slice below, or of all for the lowest.
    below = F.lag("id").over(Window.orderBy("slice"))
    last = F.max("id").over(Window.partitionBy(F.lit(0)))
    edges = rows.groupBy("slice").agg(F.max("id").alias("id"))
    edges = edges.select(F.coalesce(below, last).alias("id"), F.col("slice").alias("edge_of"))
    own = F.struct("slice", F.lit(False).alias("extra"))
    edge = F.struct(F.col("edge_of").alias("slice"), F.lit(True).alias("extra"))
    placed = (
        rows.join(F.broadcast(edges), "id", "left")
        .withColumn("place", F.explode(F.when(F.col("edge_of").isNull(), F.array(own)).otherwise(F.array(own, edge))))
        .select("id", "doc_id", "text", "place.*")
        .repartition("slice")
        .withColumn("hashes", signatures(F.col("text")))
    )
    order = Window.partitionBy("slice").orderBy("extra", F.desc("id"), "text")
    following = {f"next_{name}": F.lead(name).over(order) for name in ("text", "hashes")}
    return placed.withColumns(following).where(~F.col("extra")).drop("id", "slice", "extra")
