"""DuckDB reference queries for the ingestion jobs."""

from tabletwin.jobs.common_sql import list_columns, value

_BLANKS_TO_NULL = ", ".join(
    f"nullif({column}, '') AS {column}"
    for _, column in list_columns(["recon_items"], "string")
)
_NANS_TO_NULL = ", ".join(
    f"{value(table, column)} AS {column}"
    for table, column in list_columns(["recon_items"], "double")
)

ITEMS_WITHOUT_BLANKS = f"SELECT * REPLACE ({_BLANKS_TO_NULL}) FROM recon_items"

ITEMS_AFTER_CSV = (
    f"SELECT * REPLACE ({_BLANKS_TO_NULL}, {_NANS_TO_NULL}) FROM recon_items"
)
