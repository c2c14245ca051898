"""DuckDB reference queries for the expected output of the training jobs."""

from tabletwin.jobs.common_sql import COLUMN_TYPES, list_columns, number, union
from tabletwin.jobs.datasets import (
    DESK_KEY_COLUMNS,
    RECON,
    RECON_LINKS,
    STAR_TABLES,
    STAR_LINKS,
)

_ORDERED_TYPES = ("bigint", "double", "date", "timestamp")
_ROLES = {
    "string": "categorical",
    "boolean": "boolean",
    "date": "datetime",
    "timestamp": "datetime",
}

PERCENTILES = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, unnest(range(101))::INT AS percent,
               unnest(grid) AS quantile, null_rate
        FROM (SELECT quantile_cont(x, {[percent / 100 for percent in range(101)]}) AS grid,
                     avg((x IS NULL)::INT) AS null_rate
              FROM (SELECT {number(table, column)} AS x FROM {table}) HAVING count(x) > 0)"""
    for table, column in list_columns(RECON, *_ORDERED_TYPES)
)

CATEGORY_INTERVALS = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, category, frequency,
               (sum(frequency) OVER w - frequency) / sum(frequency) OVER () AS lower_bound,
               sum(frequency) OVER w / sum(frequency) OVER () AS upper_bound,
               (SELECT avg(({column} IS NULL)::INT) FROM {table}) AS null_rate
        FROM (SELECT {column}::VARCHAR AS category, count(*) AS frequency FROM {table} WHERE {column} IS NOT NULL GROUP BY 1)
        WINDOW w AS (ORDER BY frequency DESC, category)"""
    for table, column in list_columns(RECON, "string", "boolean")
    if column not in DESK_KEY_COLUMNS
)

FANOUT_HISTOGRAMS = union(
    f"""WITH sizes AS (SELECT count(*) AS n FROM {child} WHERE {key} IS NOT NULL GROUP BY {key})
        SELECT '{child}' AS child_table, '{key}' AS child_key, n AS child_count, count(*) AS key_count,
               sum(count(*)) OVER (ORDER BY n) / sum(count(*)) OVER () AS cumulative_share
        FROM (FROM sizes UNION ALL SELECT 0 WHERE NOT EXISTS (FROM sizes)) GROUP BY n"""
    for child, key, _, _ in [*RECON_LINKS, STAR_LINKS[0]]
)

EXTENDED_PARENTS = union(
    f"""WITH items AS (
            SELECT {key} AS owner, {number("recon_items", "amount")} AS a, quantity AS q,
                   (SELECT count(*) FROM recon_matches m WHERE m.item_id = i.item_id) AS m
            FROM recon_items i)
        SELECT '{parent}' AS parent_table, {key} AS parent_key, count(owner) AS item_count,
               avg(a) AS amount_mean, stddev_pop(a) AS amount_sd, avg(q) AS quantity_mean,
               stddev_pop(q) AS quantity_sd, avg(m) AS matches_mean, stddev_pop(m) AS matches_sd
        FROM (SELECT DISTINCT {key} FROM {parent}) LEFT JOIN items ON owner = {key} GROUP BY {key}"""
    for _, key, parent, _ in RECON_LINKS[:2]
)


def _column_model_sql(table: str, column: str) -> str:
    is_ordered = COLUMN_TYPES[table][column] in _ORDERED_TYPES
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{_ROLES.get(COLUMN_TYPES[table][column], "numerical")}' AS role,
               count(*) AS row_count, coalesce(avg((x IS NULL)::INT), 0) AS null_rate,
               {"NULL" if is_ordered else "count(DISTINCT x)"}::BIGINT AS categories,
               {"min(x)" if is_ordered else "NULL"}::DOUBLE AS low, {"max(x)" if is_ordered else "NULL"}::DOUBLE AS high
        FROM (SELECT {number(table, column) if is_ordered else column} AS x FROM {table})"""


def _link(child: str, key: str, parent: str) -> str:
    return f"""
        SELECT '{child}', '{key}', 'link', (SELECT count(*) FROM {child}),
               (SELECT coalesce(avg(({key} IS NULL)::INT), 0) FROM {child}), NULL,
               coalesce(avg(n), 0), coalesce(avg((n = 0)::INT), 0)
        FROM (SELECT count(c.{key}) AS n FROM (SELECT DISTINCT {key} FROM {parent}) p
              LEFT JOIN {child} c ON c.{key} = p.{key} GROUP BY p.{key})"""


HIERARCHICAL_MODEL = f"""
    SELECT * EXCLUDE (low, high), NULL::DOUBLE AS mean_children, NULL::DOUBLE AS childless_share
    FROM ({union(_column_model_sql(table, column) for table, column in list_columns(RECON) if column not in DESK_KEY_COLUMNS)})
    UNION ALL {union(_link(child, key, parent) for child, key, parent, _ in RECON_LINKS)}"""

PER_TABLE_MODELS = union(
    _column_model_sql(table, column)
    for table, column in list_columns(STAR_TABLES)
    if not column.endswith("key")
)


def _parameter_counts_sql(source: str) -> str:
    code_count_queries = (
        f"SELECT '{column}' AS parameter, {column} AS bucket, count(*) AS n FROM {source} WHERE {column} IS NOT NULL GROUP BY {column}"
        for column in ("item_type", "reason_code", "executive_reason_code")
    )
    fanout_sql = f"SELECT count(*) AS size FROM {source} WHERE exception_id IS NOT NULL GROUP BY exception_id"
    return union(
        [
            *code_count_queries,
            f"SELECT 'items_per_exception', size::VARCHAR, count(*) FROM ({fanout_sql}) GROUP BY size",
        ]
    )


COUNTS_BEFORE_AND_AFTER = f"""
    SELECT parameter, bucket, coalesce(early.n, 0) AS base_count, coalesce(whole.n, 0) AS final_count
    FROM ({_parameter_counts_sql("(FROM recon_items WHERE received_at < TIMESTAMP '2025-10-01')")}) early
    FULL JOIN ({_parameter_counts_sql("recon_items")}) whole USING (parameter, bucket)"""
