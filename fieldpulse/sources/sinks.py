"""Writers of the job outputs and the reader of the delimited tier table.

Delimited text is written and read with the same options so that a round
trip is exact: a header line, ``NA`` for NULL, RFC 4180 quote doubling, and
no trimming of leading or trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.sources import schemas

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, partition_by=None, mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def write_roster_csv(prospects: DataFrame, path: str) -> None:
    """The roster and rookie statistics as comma-delimited text, in the form the scouts' spreadsheets use.

    Every file starts with a byte-order mark and a header line. Missing values are blank cells.
    """
    first, *others = prospects.columns
    options = CSV_OPTIONS | {"nullValue": "", "emptyValue": '""'}
    prospects.select(F.col(first).alias("\ufeff" + first), *others).write.options(**options).csv(path)


def write_routes_by_position(routes: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One delimited-text folder per position group (``position_group=<G>/``), each with a header.

    Every group present in ``routes`` gets its folder; none is skipped. Rows of a
    group are gathered first, so a folder holds few files; a large group is split again.
    """
    write_csv(routes.hint("rebalance", "position_group"), path, partition_by=["position_group"], mode=mode)


def read_routes_by_position(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.ROSTER_ROUTE_METRICS)


def write_tiers_csv(tiers: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """The seven tier-table columns as delimited text; the weighted score is not written."""
    write_csv(tiers.select([f.name for f in schemas.TIER_TABLE.fields]), path, mode=mode)


def read_tiers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads back a table written by :func:`write_tiers_csv`, with the declared tier schema."""
    return read_csv(spark, path, schemas.TIER_TABLE)


def write_partitioned_by_group(df: DataFrame, path: str, column: str = "position_group",
                               mode: str = "errorifexists") -> None:
    """Parquet table partitioned by sheet group, so later scans prune by group."""
    df.write.mode(mode).partitionBy(column).parquet(path)
