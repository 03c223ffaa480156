"""Groups documents whose word shingles overlap almost completely, by a size-aware set join.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
The join is exact and never writes out all pairs of a large group:

1. Documents with equal sets form one class; only classes are compared.
2. A class that owns more shingles than a link can leave unmatched has no partner. Looking
   at a fixed slice of the hash space, one and a half times what a link can leave unmatched,
   drops many classes. A slice three times as large then drops most of the others.
3. The remaining classes order their shingles from rare to common. Linked classes share one
   of the first common shingles in that order, so they meet in the bucket of that shingle.
4. In each bucket all classes are first compared with the least edited one. Only classes
   that this leaves in different components are then compared with each other. A bucket with
   very many of them is first split by a second shingle that linked classes share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.llm.components import connected_components
from fieldpulse.llm.text import lower_ascii, shingle_hashes, words
from fieldpulse.session import checkpoint_reliably

#: So many ids, of 8 to 24 bytes each, may be sent to every executor; more are joined by a shuffle.
MAX_BROADCAST_IDS = 5_000_000
#: The rows that splitting a bucket writes for each class cost about as much as comparing it with so many others.
SUBSET_COST = 5_000
#: Words of 64 bits that sum up a set's common shingles. A power of two, 256 at most.
MARK_WORDS = 16


def near_duplicate_groups(
    docs: DataFrame, threshold_pct: int = 80, shingle_words: int = 5
) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles`, `component_id`, `text_hash` and `group`.

    `component_id` is the smallest `doc_id` reachable over links, the document's own id
    included. Words are runs of non-space characters with A to Z in lower case. A text
    shorter than a shingle counts as one shingle; null and blank texts have none and link
    with nothing. Repeated rows repeat in the result. Extra columns are ignored, and an empty
    table gives an empty result.

    An id may come with several texts. Each is compared on its own; `text_hash` tells their rows
    apart, and `group` their components, which may then share a `component_id`. `group` is null for
    texts without shingles.
    """
    if not 50 < threshold_pct < 100:
        raise ValueError("threshold_pct must lie between 50 and 100")
    sets = shingle_sets(docs, shingle_words)
    slice_pct = min(99, 3 * max(5, 100 - threshold_pct) // 2)
    digests = checkpoint_reliably(sets.select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.xxhash64("shingles").alias("key_a"),
        F.xxhash64(F.lit(1), "shingles").alias("key_b"),
        _slice(slice_pct).alias("slice"),
    ))
    key = ["n_shingles", "key_a", "key_b"]
    classes = (
        digests.where("n_shingles > 0")
        .groupBy(*key)
        .agg(F.min("doc_id").alias("doc_id"), F.first("slice").alias("slice"))
    )
    repeated = checkpoint_reliably(
        digests.groupBy("doc_id")
        .agg(F.count("*").alias("rows"), (F.min("key_a") < F.max("key_a")).alias("several"))
        .where("rows > 1")
    )
    classes = _with_own_ids(classes, repeated.where("several"))
    partnered = _possibly_linked(classes, threshold_pct).select("id", "doc_id", "key_a")
    partnered = broadcast_if_small(checkpoint_reliably(partnered))
    chosen = docs.select("doc_id", "text").join(partnered, "doc_id")
    full = shingle_sets(chosen, shingle_words, "id", "key_a").withColumnRenamed("n_shingles", "n")
    if not repeated.isEmpty():
        # Of the texts of a repeated id, the class's own. A filter before would hash each text again.
        own = F.when(F.xxhash64("shingles") == F.col("key_a"), F.struct("n", "shingles"))
        full = full.groupBy("id").agg(F.max(own).alias("own")).select("id", "own.*")
    full = checkpoint_reliably(full.select("id", "n", "shingles"))
    larger = full.select("id", F.col("n").alias("n_shingles"), _slice(min(99, 3 * slice_pct)).alias("slice"))
    partnered = broadcast_if_small(checkpoint_reliably(_possibly_linked(larger, threshold_pct).select("id")))
    roots = _components(full.join(partnered, "id", "left_semi"), threshold_pct)
    firsts = classes.select(*key, "id", "doc_id").join(
        roots.withColumnRenamed("node", "id"), "id", "left"
    )
    named = firsts.select(*key, "doc_id", F.coalesce("root", "id").alias("group"))
    linked = roots.select(F.col("root").alias("group")).distinct()
    least = named.join(linked, "group").groupBy("group").agg(F.min("doc_id").alias("least"))
    named = named.join(least, "group", "left").select(*key, "group", F.coalesce("least", "doc_id").alias("component_id"))
    return digests.join(named, key, "left").select(
        "doc_id",
        F.col("n_shingles").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        "text_hash",
        "group",
    )


def _with_own_ids(classes: DataFrame, several: DataFrame) -> DataFrame:
    """Adds an `id` to each class: its `doc_id`, or a hash if that is one of those with `several` texts."""
    several = broadcast_if_small(several.select("doc_id", "several"))
    own = F.when(F.col("several"), F.xxhash64("doc_id", "key_a", "key_b")).otherwise(F.col("doc_id"))
    return classes.join(several, "doc_id", "left").withColumn("id", own).drop("several")


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Marks checkpointed ids for broadcast if their number allows it, so that texts joined with them stay in place."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def shingle_sets(docs: DataFrame, shingle_words: int, *keep: str) -> DataFrame:
    """`doc_id`, `text_hash`, `n_shingles` and `shingles`, the sorted distinct shingle hashes, and the columns to `keep`."""
    listed = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        words(lower_ascii(F.col("text"))).alias("listed"),
        *keep,
    )
    hashed = listed.select(
        "doc_id",
        "text_hash",
        *keep,
        F.sort_array(F.array_distinct(shingle_hashes(F.col("listed"), shingle_words))).alias(
            "shingles"
        ),
    )
    return hashed.select("doc_id", "text_hash", *keep, F.size("shingles").alias("n_shingles"), "shingles")


def _slice(pct: int) -> Column:
    """The shingles in the lowest `pct` percent of the hash space."""
    edge = -(2**63) + 2**64 * pct // 100
    return F.filter("shingles", lambda x: x < F.lit(edge))


def _needed(n: Column, pct: int) -> Column:
    """Shingles that a set of `n` shares at least with any set it links to."""
    return F.floor((n * pct + 99) / 100)


def _possibly_linked(classes: DataFrame, pct: int) -> DataFrame:
    """The classes that do not own more shingles of their `slice` than a link may leave unmatched, without the slice."""
    owned = (
        classes.select("id", F.explode("slice").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("sets"), F.min("id").alias("id"))
        .where("sets = 1")
        .groupBy("id")
        .agg(F.count("*").alias("owned"))
    )
    return (
        classes.drop("slice")
        .join(owned, "id", "left")
        .where(F.coalesce("owned", F.lit(0)) <= F.col("n_shingles") - _needed(F.col("n_shingles"), pct))
    )


def _components(full: DataFrame, pct: int) -> DataFrame:
    """Connected components over classes `(id, n, shingles)`, as `(node, root)`."""
    ranked = checkpoint_reliably(_ranked(full, pct))
    buckets = checkpoint_reliably(_buckets(ranked))
    central = buckets.groupBy("bucket").agg(
        F.min(F.struct("own_share", "id", "n", "own")).alias("hub"), F.count("*").alias("members")
    )
    spokes = (
        buckets.join(central.where("members > 1"), "bucket")
        .where(F.col("id") != F.col("hub.id"))
        .where(_may_link(F.col("n"), F.col("own"), F.col("hub.n"), F.col("hub.own"), pct))
        .groupBy("id")
        .agg(F.min("hub").alias("hub"))
        .select(F.col("id").alias("a"), F.col("hub.id").alias("b"))
    )
    links = checkpoint_reliably(_linked(spokes, full, pct))
    roots = connected_components(links)
    rest = _linked(_across(buckets, roots, ranked, pct), full, pct)
    return connected_components(links.union(rest))


def _ranked(full: DataFrame, pct: int) -> DataFrame:
    """`(id, n, own, own_share, spare, first, marks)`: the rarest common shingles of each class that may link.

    `own` counts the shingles that no other class has. The order of shingles is by the
    number of sets that hold them, then by hash, the same for all classes.
    """
    held = full.select("id", "n", F.explode("shingles").alias("shingle"))
    return (
        held.withColumn("sets", F.count("*").over(Window.partitionBy("shingle")))
        .where("sets > 1")
        .groupBy("id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("common"))
        .withColumn("own", F.col("n") - F.size("common"))
        .withColumn("spare", (F.col("n") - _needed(F.col("n"), pct) - F.col("own")).cast("int"))
        .where("spare >= 0")
        .select(
            "id",
            "n",
            "own",
            (F.col("own") / F.col("n")).alias("own_share"),
            "spare",
            # Linked sets share one of their first `spare + 1` common shingles, and two of
            # the first `spare + 2`.
            F.slice("common", F.lit(1), F.col("spare") + 2).getField("shingle").alias("first"),
            _marks().alias("marks"),
        )
    )


def _buckets(ranked: DataFrame) -> DataFrame:
    """`(id, n, own, own_share, bucket)`: classes that may link meet in the bucket of a common shingle."""
    first = F.slice("first", F.lit(1), F.col("spare") + 1)
    return ranked.select("id", "n", "own", "own_share", F.explode(first).alias("bucket"))


def _may_link(n: Column, own: Column, m: Column, own_m: Column, pct: int) -> Column:
    """Whether sets of `n` and `m` can reach the threshold, given what no other set has."""
    most = F.least(n - own, m - own_m)
    return most * 100 >= (n + m - most) * pct


def _marks() -> Column:
    """1,024 bits per set, each telling whether an odd number of its common shingles fell on it.

    The common shingles of two sets differ in at least as many places as their marks do.
    """
    part = (
        "aggregate(filter(common.shingle, x -> (x & {last}) = {k}), 0L, "
        "(bits, x) -> bits ^ shiftleft(1L, cast(shiftright(x, 8) & 63 as int)))"
    )
    return F.array(*(F.expr(part.format(last=MARK_WORDS - 1, k=k)) for k in range(MARK_WORDS)))


def _marks_allow(left: str, right: str, pct: int) -> Column:
    """Whether own shingles and marks leave room for a link; never false for sets that do link."""
    n, own = (F.col(f"{left}.{name}") + F.col(f"{right}.{name}") for name in ("n", "own"))
    differing = own + sum(
        F.bit_count(F.col(f"{left}.marks")[k].bitwiseXOR(F.col(f"{right}.marks")[k])) for k in range(MARK_WORDS)
    )
    return differing * (100 + pct) <= n * (100 - pct)


def _across(buckets: DataFrame, roots: DataFrame, ranked: DataFrame, pct: int) -> DataFrame:
    """Pairs that meet in a bucket, lie in different components and may still link.

    In each bucket the classes outside the hub's component are compared with all members,
    so a bucket whose classes are already connected costs nothing. If there are more than
    `SUBSET_COST` outside, each class goes on to the buckets of that shingle and a later one
    of its first shingles. Linked classes share two of those, in the same order.
    """
    labelled = buckets.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    main = labelled.groupBy("bucket").agg(
        F.min(F.struct("own_share", "id", "root"))["root"].alias("main"),
        F.min("root").alias("low"),
        F.max("root").alias("high"),
    )
    mixed = labelled.join(main.where("low < high"), "bucket")
    mixed = checkpoint_reliably(mixed.join(ranked.select("id", "first", "marks"), "id"))
    outside = mixed.where("root <> main").groupBy("bucket").agg(F.count("*").alias("outside"))
    crowded = broadcast_if_small(checkpoint_reliably(outside.where(F.col("outside") > SUBSET_COST)))
    place = F.array_position("first", F.col("bucket")).cast("int")
    later = F.slice("first", place + 1, F.size("first"))
    second = F.when(F.col("outside").isNotNull(), later).otherwise(F.array(F.lit(0).cast("long")))
    mixed = mixed.join(crowded, "bucket", "left").withColumn("second", F.explode(second)).drop("first", "outside")
    left = mixed.where("root <> main").alias("l")
    right = mixed.alias("r")
    return (
        left.join(
            right,
            (F.col("l.bucket") == F.col("r.bucket"))
            & (F.col("l.second") == F.col("r.second"))
            & (F.col("l.root") != F.col("r.root"))
            & ((F.col("r.root") == F.col("r.main")) | (F.col("l.id") < F.col("r.id")))
            & _may_link(F.col("l.n"), F.col("l.own"), F.col("r.n"), F.col("r.own"), pct)
            & _marks_allow("l", "r", pct),
        )
        .select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
        .distinct()
    )


def _linked(pairs: DataFrame, full: DataFrame, pct: int) -> DataFrame:
    """The pairs `(a, b)` whose sets reach the threshold, counted exactly."""
    pairs = broadcast_if_small(checkpoint_reliably(pairs))

    def sets_of(side: str) -> DataFrame:
        named = full.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("shingles").alias(f"set_{side}"))
        return named.join(pairs, side, "left_semi")

    both = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(sets_of("a"), "a")
        .join(sets_of("b"), "b")
        .withColumn("both", both)
        .where(F.col("both") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("both")) * pct)
        .select("a", "b")
    )
