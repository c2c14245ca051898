"""DuckDB reference queries for the expected output of the privacy jobs."""

from tabletwin.jobs.common_sql import WHITESPACE, redact_sql, union
from tabletwin.jobs.datasets import DESK_KEY_COLUMNS, RECON

JOIN_TOTALS = """
    SELECT line_of_business_code, exception_type, count(*) AS joined_rows, count(DISTINCT account_number) AS accounts,
           count(DISTINCT exception_id) AS exceptions,
           count(*) FILTER (item_id IN (SELECT item_id FROM recon_matches)) AS matched_rows
    FROM recon_items JOIN recon_accounts USING (account_number) JOIN recon_exceptions USING (exception_id)
    GROUP BY 1, 2"""

REDACTED_LOGS = rf"""
    WITH RECURSIVE
    names AS (SELECT name, row_number() OVER (ORDER BY name) AS step
              FROM (SELECT DISTINCT unnest(column_names) AS name FROM mask_rules) WHERE name != ''),
    passes(log_id, original, message, done) AS (
        SELECT log_id, message, message, 0::BIGINT FROM run_logs
        UNION ALL
        SELECT log_id, original,
               regexp_replace(message, '(' || regexp_escape(name) || '[{WHITESPACE}]*=[{WHITESPACE}]*)'
                                       || '[^,{WHITESPACE}]+', '\1<redacted>', 'g'), step
        FROM passes JOIN names ON step = done + 1)
    SELECT log_id, message, message IS DISTINCT FROM original AS changed
    FROM passes WHERE done = (SELECT count(*) FROM names)"""

_KEYS = union(
    f"SELECT DISTINCT '{c}' AS key_column, {c} AS key_value FROM {t}"
    for t, c in zip(RECON, DESK_KEY_COLUMNS)
)

LOG_LEAKS = f"""
    SELECT log_id, key_column, key_value, count(*) AS occurrences
    FROM (SELECT log_id, unnest(regexp_extract_all(hidden, '[A-Za-z0-9-]+')) AS key_value
          FROM (SELECT DISTINCT log_id, {redact_sql("message", DESK_KEY_COLUMNS)} AS hidden FROM run_logs))
    JOIN ({_KEYS}) USING (key_value) GROUP BY ALL"""

RISKY_LINES = rf"""
    WITH lines AS (
        SELECT script_id, script_path, unnest(pieces) AS line, generate_subscripts(pieces, 1)::INT AS line_no
        FROM (SELECT *, string_split_regex(content, '\r\n|\r|\n') AS pieces FROM job_scripts)),
    imports AS (
        SELECT *, regexp_extract(line, '^[{WHITESPACE}]*(from|import)[{WHITESPACE}]+([A-Za-z0-9_.]+)', 2) AS module
        FROM lines),
    broken AS (
        SELECT * EXCLUDE (module), 'import' AS rule FROM imports
        WHERE list_has_any([module, split_part(module, '.', 1)],
                           ['requests', 'httpx', 'urllib', 'socket', 'aiohttp', 'boto3',
                            'google.generativeai', 'openai'])
        UNION ALL
        FROM lines JOIN (SELECT unnest(['http://', 'https://', 'api_key', 'Authorization:']) AS rule)
        ON contains(line, rule))
    SELECT script_id, line_no, rule, script_path, regexp_replace(line, '[{WHITESPACE}]+$', '') AS line_text
    FROM broken"""

RISKY_DEPLOYED_LINES = f"FROM ({RISKY_LINES}) WHERE script_path LIKE 'src/%.py' OR script_path LIKE 'scripts/%.py'"
