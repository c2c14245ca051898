"""DuckDB reference queries for the fidelity and disclosure jobs."""

from itertools import combinations

from tabletwin.jobs.common_sql import COLUMN_TYPES, list_columns, number, union, value
from tabletwin.jobs.datasets import DESK_KEY_COLUMNS, DESK_KEYS, RECON, desk_links


def _shared_columns(*data_types: str) -> list[tuple[str, str]]:
    columns = [
        (table.removeprefix("recon_"), column)
        for table, column in list_columns(RECON, *data_types)
    ]
    return [
        (t, c)
        for t, c in columns
        if COLUMN_TYPES[f"copy_{t}"].get(c) == COLUMN_TYPES[f"recon_{t}"][c]
    ]


def _value_counts_sql(real_sql: str, synthetic_sql: str) -> str:
    """Build a query for the real (``r``) and synthetic (``s``) row counts of each value ``x``, plus both totals."""
    return f"""
        SELECT x, sum(r) AS r, sum(1 - r) AS s, nullif(sum(sum(r)) OVER (), 0) AS r_all,
               nullif(sum(sum(1 - r)) OVER (), 0) AS s_all
        FROM (SELECT *, 1 AS r FROM ({real_sql}) UNION ALL SELECT *, 0 FROM ({synthetic_sql})) GROUP BY x"""


def _table_value_counts_sql(
    table: str, expression: str, condition: str = "true"
) -> str:
    return _value_counts_sql(
        *(
            f"SELECT {expression} AS x FROM {prefix}_{table} WHERE {condition}"
            for prefix in ("recon", "copy")
        )
    )


_CDF_GAP = (
    "abs(sum(r) OVER (ORDER BY x) / r_all - sum(s) OVER (ORDER BY x) / s_all) AS gap"
)
_TOTAL_VARIATION = "sum(abs(r / r_all - s / s_all)) / 2 AS tv_distance"

NUMERIC_DISTANCES = union(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, max(gap) AS ks_distance,
               sum(IF(x < low OR x > high, s, 0)) FILTER (gap IS NOT NULL)::BIGINT AS out_of_range_rows,
               (SELECT avg(({expr} IS NULL)::INT) FROM recon_{t}) AS real_null_rate,
               (SELECT avg(({expr} IS NULL)::INT) FROM copy_{t}) AS synthetic_null_rate
        FROM (SELECT *, {_CDF_GAP} FROM ({_table_value_counts_sql(t, expr, f"{expr} IS NOT NULL")})),
             (SELECT min({expr}) AS low, max({expr}) AS high FROM recon_{t})"""
    for t, c in _shared_columns("bigint", "double", "date", "timestamp")
    for expr in [number(f"recon_{t}", c)]
)

CATEGORY_DISTANCES = union(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {_TOTAL_VARIATION},
               count(x) FILTER (s = 0) AS lost_categories, count(x) FILTER (r = 0) AS invented_categories,
               coalesce(sum(s) FILTER (r = 0 AND x IS NOT NULL), 0)::BIGINT AS invented_rows
        FROM ({_table_value_counts_sql(t, c)})"""
    for t, c in _shared_columns("string", "boolean")
    if c not in (*DESK_KEY_COLUMNS, "match_id")
)

CATEGORY_PAIR_DISTANCES = union(
    f"""SELECT '{t}' AS table_name, '{a}' AS first_column, '{b}' AS second_column, {_TOTAL_VARIATION},
               coalesce(sum(s) FILTER (r = 0), 0)::BIGINT AS unseen_rows
        FROM ({_table_value_counts_sql(t, f"[{a}::VARCHAR, {b}::VARCHAR]")})"""
    for t, related_columns in {
        "accounts": [
            "source_application",
            "line_of_business_name",
            "line_of_business_code",
        ],
        "exceptions": ["exception_type", "exception_status", "escalated"],
        "items": ["item_type", "reason_code", "executive_reason_code"],
    }.items()
    for a, b in combinations(related_columns, 2)
)


def _fanout_sql(prefix: str, child: str, key: str, parent: str) -> str:
    return f"""SELECT count(c.{key}) AS x FROM (SELECT DISTINCT {key} FROM {prefix}_{parent}) p
               LEFT JOIN {prefix}_{child} c ON c.{key} = p.{key} GROUP BY p.{key}"""


FANOUT_DISTANCES = union(
    f"""SELECT '{child}' AS child_table, '{key}' AS child_key, sum(IF(x = 0, r, 0) / r_all) AS real_childless,
               sum(IF(x = 0, s, 0) / s_all) AS synthetic_childless, max(x) FILTER (r > 0) AS real_max,
               max(x) FILTER (s > 0) AS synthetic_max, max(gap) AS ks_distance
        FROM (SELECT *, {_CDF_GAP} FROM ({_value_counts_sql(*(_fanout_sql(prefix, child, key, parent) for prefix in ("recon", "copy")))}))"""
    for child, key, parent, _ in desk_links()
)


def _correlation_sql(prefix: str, a: str, b: str) -> str:
    item_exprs = ", ".join(
        f"{number('recon_items', c)} AS {c}" for c in ("quantity", "amount", "fee")
    )
    return f"""
        SELECT count(*) AS n, IF(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS pearson
        FROM (SELECT exception_id, account_number, {item_exprs} FROM {prefix}_items)
        LEFT JOIN (SELECT exception_id, avg({number("recon_exceptions", "exposure")}) AS exposure
                   FROM {prefix}_exceptions GROUP BY 1) USING (exception_id)
        LEFT JOIN (SELECT account_number, avg({number("recon_accounts", "credit_limit")}) AS credit_limit
                   FROM {prefix}_accounts GROUP BY 1) USING (account_number)
        WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""


CORRELATIONS = union(
    f"""SELECT '{a}' AS first_column, '{b}' AS second_column, r.n AS real_rows, s.n AS synthetic_rows,
               r.pearson AS real_correlation, s.pearson AS synthetic_correlation
        FROM ({_correlation_sql("recon", a, b)}) r, ({_correlation_sql("copy", a, b)}) s"""
    for a, b in combinations(
        ["quantity", "amount", "fee", "exposure", "credit_limit"], 2
    )
)

INHERITED_AGREEMENT = union(
    f"""SELECT '{side}' AS side, '{c}' AS column_name, count(*) AS linked_rows,
               count(*) FILTER (agrees) AS agreeing_rows, avg(agrees::INT) AS agreement
        FROM (SELECT EXISTS (FROM {prefix}_accounts a WHERE a.account_number = i.account_number
                             AND a.{c}::VARCHAR IS NOT DISTINCT FROM i.{c}) AS agrees
              FROM {prefix}_items i WHERE account_number IN (SELECT account_number FROM {prefix}_accounts))"""
    for side, prefix in {"real": "recon", "synthetic": "copy"}.items()
    for c in ("sub_account_number", "source_application", "source_application_instance")
)

LEAKED_VALUES = union(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, x AS leaked_value, r::BIGINT AS real_rows,
               s::BIGINT AS synthetic_rows, r = 1 AS singles_out
        FROM ({_table_value_counts_sql(t, c, f"{c} != ''")}) WHERE r > 0 AND s > 0"""
    for t, identifying_columns in {
        "accounts": ["account_number", "client"],
        "exceptions": ["exception_id"],
        "items": ["item_id", "narrative"],
        "matches": ["match_id"],
    }.items()
    for c in identifying_columns
)

COPIED_ROWS = union(
    f"""SELECT '{t}' AS table_name, synthetic_key, real_rows, real_key
        FROM (SELECT {DESK_KEYS[t]} AS synthetic_key, {select_list} FROM copy_{t}) s
        JOIN (SELECT {select_list}, count(*) AS real_rows, min({DESK_KEYS[t]}) AS real_key FROM recon_{t} GROUP BY ALL) r
        ON {" AND ".join(f"s.{c} IS NOT DISTINCT FROM r.{c}" for c in join_columns)}"""
    for t, join_columns in {
        "exceptions": "exception_type exception_status created_date exposure escalated".split(),
        "items": "item_type reason_code executive_reason_code quantity amount fee booked_at narrative".split(),
    }.items()
    for select_list in [
        ", ".join(f"{value(f'recon_{t}', c)} AS {c}" for c in join_columns)
    ]
)
