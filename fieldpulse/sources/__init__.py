"""Sources and sinks: declared-schema scans and the delimited-text / Parquet writers."""

from fieldpulse.sources.readers import (
    MissingColumnsError,
    read_position_sheets,
    read_practice_sessions,
    read_prospects,
    read_roster,
    read_score_sheet,
    read_score_table,
    scan_tracking,
    table_path,
)
from fieldpulse.sources.sinks import (
    read_tiers_csv,
    write_partitioned_by_group,
    write_routes_by_position,
    write_tiers_csv,
)

__all__ = [
    "MissingColumnsError",
    "read_position_sheets",
    "read_practice_sessions",
    "read_prospects",
    "read_roster",
    "read_score_sheet",
    "read_score_table",
    "read_tiers_csv",
    "scan_tracking",
    "table_path",
    "write_partitioned_by_group",
    "write_routes_by_position",
    "write_tiers_csv",
]
