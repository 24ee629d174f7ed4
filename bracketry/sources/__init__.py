"""Sources and sinks: tables by name, headed text files, reports and summaries."""

from bracketry.sources.sinks import (
    is_complete,
    read_delimited,
    read_record,
    write_delimited,
    write_record,
    write_table,
)
from bracketry.sources.tables import (
    Dataset,
    conform,
    load_dataset,
    read_games_csv,
    read_holdout,
    read_table,
    read_table_csv,
    report_unknown_team_ids,
    table_path,
)

__all__ = [
    "Dataset",
    "conform",
    "is_complete",
    "load_dataset",
    "read_delimited",
    "read_games_csv",
    "read_holdout",
    "read_record",
    "read_table",
    "read_table_csv",
    "report_unknown_team_ids",
    "table_path",
    "write_delimited",
    "write_record",
    "write_table",
]
