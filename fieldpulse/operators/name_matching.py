"""Matches typed names to prospects by the fewest edits, without comparing every name with every other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpulse.operators.roster import position_group_map, sheet_prospect_mismatches
from fieldpulse.session import checkpoint_reliably

#: Two names may match if this many times their edits are at most the longer one's length.
CHARS_PER_EDIT = 5
LINE = ["college_gsis_id", "player_name", "position_group"]


def plain_name(name: Column) -> Column:
    """The name in lower case, without outer white space and with single spaces inside. NULL gives an empty name."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(name, F.lit(""))), r"(?U)\s+", " "))


def sheet_name_matches(sheets: DataFrame, prospects: DataFrame) -> DataFrame:
    """The likeliest prospect for each sheet line whose player id is missing or unknown.

    ``similarity`` is 1 less the edits (characters inserted, deleted or replaced) per character of
    the longer name. Of equally similar prospects, counted in ``tied``, one of the line's own
    sheet group wins, then the lowest id. Without a prospect similar enough ``tied`` is 0 and
    the match is NULL.
    """
    lines = checkpoint_reliably(sheet_prospect_mismatches(sheets, prospects)
                                .where(F.col("issue").isin("missing_id", "unknown_player"))
                                .select(*LINE, plain_name(F.col("player_name")).alias("name")))
    groups = position_group_map(prospects).withColumnRenamed("position_group", "group").drop("position")
    people = prospects.select("college_gsis_id", "player_name").join(groups, "college_gsis_id")
    # A name that many prospects share is compared once.
    named = checkpoint_reliably(people.groupBy(plain_name(F.col("player_name")).alias("match"), "group").agg(
        F.count(F.lit(1)).alias("people"),
        F.min(F.struct(F.col("college_gsis_id").alias("id"), F.col("player_name").alias("as_written"))).alias("first")))
    best = most_similar_names(lines.select("name").distinct(), named.select("match").distinct())
    other_group = ~F.col("group").eqNullSafe(F.col("position_group"))
    matched = (lines.join(best, "name").join(named, "match")
               .groupBy(*LINE)
               .agg(F.max("similarity").alias("similarity"), F.sum("people").alias("tied"),
                    F.min(F.struct(other_group.alias("other_group"), "first")).getField("first").alias("first")))
    unmatched = lines.join(best, "name", "left_anti").select(
        *LINE, F.lit(None).cast("double").alias("similarity"), F.lit(0).cast("long").alias("tied"),
        F.lit(None).cast(matched.schema["first"].dataType).alias("first"))
    return matched.unionByName(unmatched).select(
        *LINE, F.col("first.id").alias("matched_id"), F.col("first.as_written").alias("matched_name"), "similarity", "tied")


def most_similar_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """For each ``name``, every ``match`` of the highest similarity among ``others``, if any is similar enough.

    A ``match`` is cut into one piece more than a similar name can have edits, so one piece
    survives in any similar name, moved by at most as many places. Only names that share such a
    piece near its place are compared.
    """
    length = F.length("match")
    most_edits = F.floor(length / (CHARS_PER_EDIT - 1)).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), most_edits), lambda i: _piece(F.col("match"), length, most_edits + 1, i))
    indexed = others.where(length > 0).select("match", F.explode(pieces).alias("piece")).select("match", "piece.*")
    longest = F.floor(F.length("name") * CHARS_PER_EDIT / (CHARS_PER_EDIT - 1)).cast("int")
    moves = F.floor(longest / CHARS_PER_EDIT).cast("int")
    # Pieces have two to four characters; shorter names are one piece.
    parts = F.flatten(F.transform(F.sequence(F.lit(1), F.length("name")), lambda at: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(CHARS_PER_EDIT - 1), F.length("name") - at + 1)),
        lambda size: F.struct(at.alias("at"), F.substring("name", at, size).alias("text")))))
    places = F.sequence(F.greatest(F.col("part.at") - moves, F.lit(1)), F.col("part.at") + moves)
    looked_up = (names.where(F.length("name") > 0).select("name", F.explode(parts).alias("part"))
                 .select("name", F.col("part.text").alias("text"), F.explode(places).alias("at")))
    longer = F.greatest(F.length("name"), F.length("match"))
    edits = F.levenshtein("name", "match")
    compared = (looked_up.join(indexed, ["text", "at"])
                .where(F.abs(F.length("name") - F.length("match")) * CHARS_PER_EDIT <= longer)
                .select("name", "match").distinct()
                .withColumn("edits", edits).where(F.col("edits") * CHARS_PER_EDIT <= longer)
                .select("name", "match", (1 - F.col("edits") / longer).alias("similarity")))
    compared = checkpoint_reliably(compared)
    highest = compared.groupBy("name").agg(F.max("similarity").alias("similarity"))
    return compared.join(highest, ["name", "similarity"])


def _piece(text: Column, length: Column, pieces: Column, i: Column) -> Column:
    """Place and text of the ``i``-th of equally long pieces."""
    start, end = (F.floor(length * k / pieces).cast("int") for k in (i, i + 1))
    return F.struct((start + 1).alias("at"), F.substring(text, start + 1, end - start).alias("text"))
