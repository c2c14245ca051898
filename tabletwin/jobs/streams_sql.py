"""DuckDB reference queries for the expected state of the streaming jobs after all input is processed."""

from tabletwin.jobs.common_sql import redact_sql, union
from tabletwin.jobs.privacy_sql import RISKY_LINES

DEDUPLICATED_REDACTED_LOGS = f"""
    SELECT DISTINCT log_id, logged_at, severity,
           {redact_sql("message", ["account_number", "client", "exception_id", "item_id"])} AS message
    FROM run_logs"""

RISKY_LINE_COUNTS = f"""
    SELECT rule, count(*) AS line_count, count(DISTINCT script_id) AS script_count, min(script_id) AS first_script_id
    FROM ({RISKY_LINES}) GROUP BY rule"""

CURRENT_ITEMS = """
    SELECT item_id, received_at, amount, exception_id, account_number,
           count(*) OVER (PARTITION BY item_id) AS deliveries
    FROM recon_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY received_at DESC, amount DESC NULLS LAST,
                               exception_id DESC NULLS LAST, account_number DESC NULLS LAST) = 1"""

UNRESOLVED_ORPHANS = """
    SELECT item_id, count(*) AS orphan_rows, min(match_id) AS first_match_id
    FROM copy_matches ANTI JOIN copy_items USING (item_id) WHERE item_id IS NOT NULL GROUP BY item_id"""

FANOUT_SUMMARY = union(
    f"""SELECT '{key}' AS child_key, count(*) AS key_count, coalesce(sum(n), 0)::BIGINT AS child_rows,
               coalesce(avg(n), 0) AS mean_children, coalesce(median(n), 0) AS median_children,
               coalesce(max(n), 0) AS max_children
        FROM (SELECT count(*) AS n FROM recon_items WHERE {key} IS NOT NULL GROUP BY {key})"""
    for key in ("account_number", "exception_id")
)

DAILY_NULL_PROFILE = """
    SELECT booked_at::DATE AS booking_day, count(*) AS row_count,
           count(*) FILTER (received_at > booked_at + INTERVAL 24 HOURS) AS late_rows,
           count(*) FILTER (coalesce(exception_id, '') = '') AS missing_exception,
           count(*) FILTER (coalesce(account_number, '') = '') AS missing_account,
           count(*) FILTER (coalesce(item_type, '') = '') AS missing_type,
           count(*) FILTER (amount IS NULL OR isnan(amount)) AS missing_amount
    FROM recon_items GROUP BY 1"""
