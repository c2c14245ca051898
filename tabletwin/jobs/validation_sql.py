"""DuckDB reference queries for the expected output of the validation jobs."""

from tabletwin.jobs.common_sql import COLUMN_TYPES, union
from tabletwin.jobs.datasets import COPY_LINKS, DESK_KEYS, desk_links


def _missing_columns(table: str, other_table: str) -> str:
    return ",".join(
        column
        for column in COLUMN_TYPES[table]
        if column not in COLUMN_TYPES[other_table]
    )


def _fanout_statistic_sql(statistic: str, table: str, key: str) -> str:
    fanout_sql = (
        f"SELECT count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}"
    )
    return f"(SELECT coalesce({statistic}(n), 0)::DOUBLE FROM ({fanout_sql}))"


_SCHEMA_PARITY = union(
    f"""SELECT 'schema_parity' AS section, '{table}' AS subject, '{_missing_columns(f"recon_{table}", f"copy_{table}")}' AS missing_columns,
               '{_missing_columns(f"copy_{table}", f"recon_{table}")}' AS extra_columns"""
    for table in DESK_KEYS
)
_FK_INTEGRITY = union(
    f"""SELECT 'fk_integrity' AS section, '{child}.{key} -> {parent}.{key}' AS subject, count({key}) AS orphan_rows
        FROM copy_{child} ANTI JOIN copy_{parent} USING ({key})"""
    for child, key, parent, _ in desk_links()
)
_CARDINALITY_SIMILARITY = union(
    f"""SELECT 'cardinality_similarity' AS section, '{child}.{key} -> {parent}.{key}' AS subject,
               {_fanout_statistic_sql("avg", f"recon_{child}", key)} AS real_mean,
               {_fanout_statistic_sql("avg", f"copy_{child}", key)} AS synthetic_mean,
               {_fanout_statistic_sql("median", f"recon_{child}", key)} AS real_median,
               {_fanout_statistic_sql("median", f"copy_{child}", key)} AS synthetic_median"""
    for child, key, parent, _ in desk_links()
)

REPORT_FINDINGS = f"({_SCHEMA_PARITY}) UNION ALL BY NAME ({_FK_INTEGRITY}) UNION ALL BY NAME ({_CARDINALITY_SIMILARITY})"

REPORT_SUMMARY = f"""
    SELECT subject AS relationship, * EXCLUDE (section, subject),
           (SELECT bool_and(missing_columns || extra_columns = '') FROM ({_SCHEMA_PARITY})) AS schema_parity_ok,
           (SELECT sum(orphan_rows)::BIGINT FROM ({_FK_INTEGRITY})) AS fk_orphan_rows
    FROM ({_CARDINALITY_SIMILARITY})"""

ORPHAN_VALUES = union(
    f"""SELECT '{child}' AS child_table, '{key}' AS child_key, {key} AS orphan_value, count(*) AS orphan_rows
        FROM {child} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for child, key, parent, _ in COPY_LINKS
)

PRUNED_ROWS = """
    WITH items AS (
        SELECT item_id, (exception_id IS NULL OR exception_id IN (SELECT exception_id FROM copy_exceptions))
                    AND (account_number IS NULL OR account_number IN (SELECT account_number FROM copy_accounts)) AS kept
        FROM copy_items),
    removed AS (
        SELECT 'copy_items' AS table_name, item_id, 1 AS round_no FROM items WHERE NOT kept
        UNION ALL
        SELECT 'copy_matches', item_id, IF(item_id IN (SELECT item_id FROM items), 2, 1) FROM copy_matches
        WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM items WHERE kept))
    SELECT *, count(*) AS removed_rows FROM removed GROUP BY ALL"""
