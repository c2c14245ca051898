"""DuckDB reference queries for the primary and foreign key discovery jobs."""

from collections.abc import Sequence
from itertools import combinations, permutations

from tabletwin.jobs.common_sql import (
    COLUMN_TYPES,
    list_columns,
    round_ratio_half_even,
    place,
    union,
    value,
)
from tabletwin.jobs.datasets import (
    DEAL_BATCH,
    TRADING_TABLES,
    MEASURES,
    RECON,
    RECON_LINKS,
    STAR_TABLES,
    STAR_KEYS,
    STAR_LINKS,
)

_ROLES = {
    "string": "categorical",
    "boolean": "boolean",
    "date": "datetime",
    "timestamp": "datetime",
}


def _key_candidates_sql(tables: Sequence[str], *sizes: int) -> str:
    """Build a query that finds key candidates by checking every column set of the given sizes against the data."""
    stats_sql = union(
        f"""SELECT '{t}' AS table_name, {list(columns)} AS names, {[place(t, c) for c in columns]} AS places,
                   count(*) / (SELECT count(*) FROM {t}) AS uniqueness,
                   bool_and({" AND ".join(f"{value(t, c)} IS NOT NULL" for c in columns)}) AS filled
            FROM (SELECT DISTINCT {", ".join(f'"{c}"' for c in columns)} FROM {t})"""
        for t in tables
        for size in sizes
        for columns in combinations(COLUMN_TYPES[t], size)
    )
    return f"""SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY len(places), places)::INT AS candidate_no
               FROM ({stats_sql}) WHERE filled AND uniqueness >= 0.999"""


def _type_family(table: str, column: str) -> str:
    return (
        "number"
        if COLUMN_TYPES[table][column] in ("bigint", "double")
        else COLUMN_TYPES[table][column]
    )


def _comparable_value_sql(table: str, column: str) -> str:
    return (
        f"({value(table, column)}::DOUBLE + 0)::VARCHAR"
        if _type_family(table, column) == "number"
        else f"{column}::VARCHAR"
    )


def _distinct_values_sql(table: str, column: str) -> str:
    return f"SELECT DISTINCT '{table}' AS t, '{column}' AS c, '{_type_family(table, column)}' AS kind, {_comparable_value_sql(table, column)} AS v FROM {table}"


def _inclusion_ratios_sql(tables: Sequence[str]) -> str:
    return f"""
        WITH cells AS MATERIALIZED (FROM ({union(_distinct_values_sql(t, c) for t, c in list_columns(tables))}) WHERE v IS NOT NULL),
        sizes AS (SELECT t, c, kind, count(*) AS n FROM cells GROUP BY ALL),
        counts AS ({union(f"SELECT '{t}' AS t, count(*) AS total FROM {t}" for t in tables)}),
        keys AS (SELECT t, c, kind, total FROM ({_key_candidates_sql(tables, 1)})
                 JOIN sizes ON t = table_name AND c = names[1] JOIN counts USING (t)),
        hits AS (SELECT a.t AS ct, a.c AS cc, b.t AS pt, b.c AS pc, count(*) AS m
                 FROM cells a JOIN cells b USING (kind, v) GROUP BY ALL)
        SELECT s.t AS child_table, s.c AS child_key, k.t AS parent_table, k.c AS parent_key, n AS child_distinct,
               coalesce(m, 0) AS matched_distinct, coalesce(m, 0) / n AS match_ratio,
               coalesce(m, 0) / total AS parent_coverage
        FROM sizes s JOIN keys k ON s.kind = k.kind AND s.t != k.t
        LEFT JOIN hits ON ct = s.t AND cc = s.c AND pt = k.t AND pc = k.c"""


def _links(tables: Sequence[str]) -> str:
    return f"""
        WITH good AS MATERIALIZED (FROM ({_inclusion_ratios_sql(tables)}) WHERE match_ratio >= 0.9)
        SELECT child_table, child_key, parent_table, parent_key, 'many-to-one' AS cardinality,
               {round_ratio_half_even("matched_distinct", "child_distinct")} AS match_ratio
        FROM good g WHERE parent_table < child_table OR NOT EXISTS (
            FROM good m WHERE m.child_table = g.parent_table AND m.child_key = g.parent_key
                          AND m.parent_table = g.child_table AND m.parent_key = g.child_key)"""


def _columns(tables: Sequence[str]) -> str:
    rows = (
        f"('{t}', '{c}', {place(t, c)}, '{_ROLES.get(COLUMN_TYPES[t][c], 'numerical')}')"
        for t, c in list_columns(tables)
    )
    return f"FROM (VALUES {', '.join(rows)}) v(table_name, column_name, column_no, type_role)"


SINGLE_COLUMN_KEYS = f"""SELECT table_name, names[1] AS column_name, candidate_no, uniqueness
                  FROM ({_key_candidates_sql([*STAR_TABLES, "events", "conversations"], 1)})"""

TWO_COLUMN_KEYS = f"""SELECT table_name, names[1] AS first_column, names[2] AS second_column, candidate_no, uniqueness
                FROM ({_key_candidates_sql(["lineitem", "orders", "conversations"], 2)})"""

MINIMAL_KEYS = f"""
    WITH found AS MATERIALIZED ({_key_candidates_sql(["lineitem", "events", "recon_matches"], 1, 2, 3)})
    SELECT table_name, array_to_string(names, ',') AS column_names, len(names)::INT AS key_size, uniqueness
    FROM found f WHERE NOT EXISTS (
        FROM found s WHERE s.table_name = f.table_name AND s.names != f.names AND list_has_all(f.names, s.names))"""

INCLUSION_RATIOS = (
    f"SELECT * RENAME (child_key AS child_column) FROM ({_inclusion_ratios_sql(RECON)})"
)

INFERRED_LINKS = _links(STAR_TABLES)

BEST_PARENTS = f"""
    SELECT * EXCLUDE (child_distinct, matched_distinct) FROM ({_inclusion_ratios_sql(STAR_TABLES)})
    WHERE match_ratio >= 0.9 AND parent_coverage >= 0.9
    QUALIFY row_number() OVER (PARTITION BY child_table, child_key
                               ORDER BY parent_coverage DESC, match_ratio DESC, parent_table, parent_key) = 1"""

TABLE_DEPTHS = f"""
    WITH RECURSIVE
    members AS (SELECT 'recon' AS dataset, unnest({RECON}) AS t UNION ALL SELECT 'star', unnest({STAR_TABLES})),
    links AS MATERIALIZED (SELECT DISTINCT child_table, parent_table FROM ({union([_links(RECON), _links(STAR_TABLES)])})),
    walks(t, reached, steps) AS (
        SELECT t, t, 0 FROM members
        UNION SELECT t, parent_table, steps + 1 FROM walks JOIN links ON child_table = reached WHERE steps < 12)
    SELECT dataset, t AS table_name, count(*) FILTER (steps = 1)::INT AS parent_tables,
           count(DISTINCT reached)::INT - 1 AS ancestors, bool_or(reached = t AND steps > 0) AS on_cycle,
           nullif(max(steps), 12) AS depth
    FROM members JOIN walks USING (t) GROUP BY dataset, t"""

PROFILE_FINDINGS = f"""
    SELECT 'column' AS kind, table_name, column_name AS column_names, '' AS parent, column_no AS ordinal,
           NULL::DOUBLE AS match_ratio {_columns(RECON)}
    UNION ALL SELECT 'key', table_name, array_to_string(names, ','), '', candidate_no, NULL
              FROM ({_key_candidates_sql(RECON, 1, 2)})
    UNION ALL SELECT 'link', child_table, child_key, parent_table || '.' || parent_key, NULL, match_ratio
              FROM ({_links(RECON)})"""

INFERRED_SCHEMA = f"""
    WITH links AS MATERIALIZED ({_links(RECON)}),
    keys AS (FROM ({_key_candidates_sql(RECON, 1, 2)}) WHERE candidate_no = 1),
    marked AS (
        SELECT c.*, coalesce(list_contains(names, column_name), false) AS in_primary_key,
               coalesce((SELECT string_agg(parent_table || '.' || parent_key, ',' ORDER BY parent_table, parent_key)
                         FROM links WHERE child_table = c.table_name AND child_key = column_name), '') AS parents,
               EXISTS (FROM links WHERE parent_table = c.table_name AND parent_key = column_name) AS is_parent
        FROM ({_columns(RECON)}) c LEFT JOIN keys USING (table_name))
    SELECT table_name, column_name, in_primary_key, parents,
           IF(in_primary_key OR is_parent OR parents != '', 'id', type_role) AS role, role = 'id' AS masked
    FROM marked"""

_TEXT_COLUMNS = list_columns(RECON, "string")
_TEXT_VALUES = union(
    f"SELECT '{t}' AS t, '{c}' AS c, {c} AS v, count(*) AS n FROM {t} GROUP BY ALL"
    for t, c in _TEXT_COLUMNS
)


def _blanks_to_null_cte(table: str) -> str:
    replacements = ", ".join(
        f"nullif({c}, '') AS {c}" for t, c in _TEXT_COLUMNS if t == table
    )
    return (
        f"{table} AS MATERIALIZED (SELECT * REPLACE ({replacements}) FROM main.{table})"
    )


EXPOSED_IDENTIFIERS = f"""
    WITH {", ".join(map(_blanks_to_null_cte, RECON))},
    texts AS MATERIALIZED (FROM ({_TEXT_VALUES}) WHERE v IS NOT NULL),
    crowds AS (
        SELECT t, c, count(v) AS distinct_values, coalesce(sum(n), 0)::BIGINT AS filled_rows,
               coalesce(sum(n) FILTER (n < 5), 0)::BIGINT AS rare_rows, 10 * rare_rows > filled_rows AS revealing
        FROM (VALUES {", ".join(map(repr, _TEXT_COLUMNS))}) AS listed (t, c) LEFT JOIN texts USING (t, c) GROUP BY t, c),
    held AS (
        SELECT a.t, a.c, count(*) AS shared
        FROM texts a JOIN texts b ON a.v = b.v AND a.t != b.t JOIN crowds ON crowds.t = b.t AND crowds.c = b.c
        WHERE revealing GROUP BY a.t, a.c, b.t, b.c)
    SELECT *, identifying AND NOT masked AS exposed FROM (
        SELECT table_name, column_name, masked, filled_rows, rare_rows,
               revealing OR EXISTS (FROM held WHERE held.t = crowds.t AND held.c = crowds.c
                                    AND shared / distinct_values >= 0.9) AS identifying
        FROM crowds JOIN ({INFERRED_SCHEMA}) ON t = table_name AND c = column_name)"""


def _declared_column_sql(table: str, column: str) -> str:
    primary_key = STAR_KEYS[table] or ("l_orderkey", "l_linenumber")
    link = next((link for link in STAR_LINKS if link.child_key == column), None)
    role = (
        "id"
        if column in primary_key or link
        else _ROLES.get(COLUMN_TYPES[table][column], "numerical")
    )
    uniqueness_sql = (
        f"SELECT count(DISTINCT row({', '.join(primary_key)})) / nullif(count(*), 0) FROM {table}"
        if column in primary_key
        else "NULL"
    )
    matched_count_sql = (
        link
        and f"count(DISTINCT {column}) FILTER ({column} IN (SELECT {link.parent_key} FROM {link.parent_table}))"
    )
    match_ratio_sql = (
        f"SELECT {matched_count_sql} / nullif(count(DISTINCT {column}), 0) FROM {table}"
        if link
        else "NULL"
    )
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column in primary_key} AS in_primary_key,
                      ({uniqueness_sql})::DOUBLE AS uniqueness, {repr(link.parent) if link else "NULL"}::VARCHAR AS parent,
                      ({match_ratio_sql})::DOUBLE AS match_ratio, '{role}' AS role, {role == "id"} AS masked"""


DECLARED_SCHEMA = union(
    _declared_column_sql(t, c) for t, c in list_columns(STAR_TABLES)
)

LINKED_EXCEPTIONS = """
    WITH RECURSIVE
    touches AS (SELECT DISTINCT exception_id, match_id
                FROM recon_items JOIN recon_exceptions USING (exception_id) JOIN recon_matches USING (item_id)),
    spokes AS (SELECT exception_id AS a, min(exception_id) OVER (PARTITION BY match_id) AS b FROM touches),
    edges AS MATERIALIZED (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
    reach(origin, exception_id) AS (
        SELECT exception_id, exception_id FROM recon_exceptions
        WHERE exception_id NOT IN (SELECT a FROM edges WHERE b < a)
        UNION SELECT origin, b FROM reach JOIN edges ON a = exception_id WHERE b > origin),
    grouped AS (SELECT exception_id, min(origin) AS group_id FROM reach GROUP BY 1)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped"""


def _composite_links_sql(tables: Sequence[str]) -> str:
    def unpivot_sql(table: str) -> str:
        structs = ", ".join(
            f"{{c: '{c}', kind: '{_type_family(table, c)}', v: {_comparable_value_sql(table, c)}}}"
            for c in COLUMN_TYPES[table]
        )
        return f"SELECT '{table}' AS t, row_number() OVER () AS r, unnest([{structs}], recursive := true) FROM {table}"

    return f"""
        WITH by_row AS MATERIALIZED (FROM ({union(map(unpivot_sql, tables))}) WHERE v IS NOT NULL),
        cells AS MATERIALIZED (
            SELECT *, count(*) OVER (PARTITION BY t, c) AS n FROM (SELECT DISTINCT t, c, kind, v FROM by_row)
        ), contained AS MATERIALIZED (
            SELECT a.t AS ct, a.c AS cc, b.t AS pt, b.c AS pc FROM cells a JOIN cells b USING (kind, v)
            WHERE a.t != b.t GROUP BY a.t, a.c, b.t, b.c, a.n HAVING count(*) / a.n >= 0.9
        ), links AS MATERIALIZED (
            SELECT x.ct, [x.cc, y.cc] AS down, x.pt, names AS up FROM ({_key_candidates_sql(tables, 2)})
            JOIN contained x ON x.pt = table_name AND x.pc = names[1]
            JOIN contained y ON y.pt = table_name AND y.pc = names[2] AND y.ct = x.ct AND y.cc != x.cc
        ), pairs AS MATERIALIZED (
            SELECT DISTINCT e.t, names, [a.v, b.v] AS pair
            FROM (SELECT ct AS t, down AS names FROM links UNION SELECT pt, up FROM links) e
            JOIN by_row a ON a.t = e.t AND a.c = names[1]
            JOIN by_row b ON b.t = e.t AND b.c = names[2] AND b.r = a.r
        )
        SELECT ct AS child_table, array_to_string(down, ',') AS child_columns, pt AS parent_table,
               array_to_string(up, ',') AS parent_columns, count(own.pair) AS child_pairs,
               count(held.pair) AS matched_pairs, matched_pairs / greatest(1, child_pairs) AS match_ratio,
               match_ratio >= 0.9 AS is_link
        FROM links
        LEFT JOIN pairs own ON own.t = ct AND own.names = down
        LEFT JOIN pairs held ON held.t = pt AND held.names = up AND held.pair = own.pair
        GROUP BY ct, down, pt, up"""


COMPOSITE_LINKS = _composite_links_sql(
    ["recon_accounts", "recon_items", *TRADING_TABLES]
)

TIME_ORDERS = union(
    f"""SELECT '{t}' AS table_name, '{a}' AS earlier, '{b}' AS later, count({a} > {b}) AS both_rows,
               count(*) FILTER ({a} > {b}) AS broken_rows, both_rows > 0 AND broken_rows = 0 AS is_rule
        FROM {t}"""
    for table in [*RECON, *TRADING_TABLES]
    for (t, a), (_, b) in permutations(list_columns([table], "date", "timestamp"), 2)
)

PARENT_LAGS = union(
    f"""SELECT '{link.label}' AS link, '{child_time}' AS child_time, '{parent_time}' AS parent_time,
               {child_time}::DATE - earliest::DATE AS lag_days, count(*) AS child_rows
        FROM {link.child_table}
        LEFT JOIN (SELECT {link.parent_key} AS parent, min({parent_time}) AS earliest FROM {link.parent_table} GROUP BY 1)
               ON parent = {link.child_key}
        GROUP BY lag_days"""
    for link in [*RECON_LINKS, DEAL_BATCH]
    for _, child_time in list_columns([link.child_table], "date", "timestamp")
    for _, parent_time in list_columns([link.parent_table], "date", "timestamp")
)


def _number_rules_sql(table: str, columns: Sequence[str]) -> str:
    """Build a query that checks every candidate inequality, sum and product rule against all rows."""
    finite_exprs = ", ".join(
        f"IF(isfinite({c}::DOUBLE), {c}::DOUBLE, NULL) AS {c}" for c in columns
    )
    finite_values_sql = f"(SELECT {finite_exprs} FROM {table})"

    def rule_check_sql(
        kind: str, rule: str, violation_expr: str, nontrivial_expr: str
    ) -> str:
        return f"""SELECT '{table}' AS table_name, '{kind}' AS kind, '{rule}' AS rule, count(broken) AS checked_rows
                   FROM (SELECT {violation_expr} AS broken, {nontrivial_expr} AS telling FROM {finite_values_sql})
                   HAVING NOT bool_or(broken) AND count(broken) FILTER (telling) >= 20"""

    def exceeds_tolerance_sql(column: str, formula: str, magnitude: str) -> str:
        tolerance_cases = " ".join(
            f"WHEN bool_and(round({column}, {n}) = {column}) THEN 0.5e-{n}"
            for n in range(7)
        )
        return f"abs({column} - ({formula})) > (SELECT CASE {tolerance_cases} ELSE 0 END FROM {finite_values_sql}) + 1e-13 * {magnitude}"

    inequality_checks = [
        rule_check_sql("at most", f"{a} <= {b}", f"{a} > {b}", "true")
        for a, b in permutations(columns, 2)
    ]
    formula_checks = [
        rule_check_sql(
            kind,
            f"{c} = {formula}",
            exceeds_tolerance_sql(c, formula, magnitude),
            f"{c} NOT IN (0, {a}, {b})",
        )
        for a, b in combinations(columns, 2)
        for c in columns
        for kind, formula, magnitude in [
            ("sum", f"{a} + {b}", f"greatest(@{a}, @{b})"),
            ("product", f"{a} * {b}", f"abs({c})"),
        ]
        if c not in (a, b)
    ]
    return union(inequality_checks + formula_checks)


NUMBER_RULES = union(
    _number_rules_sql(table, columns) for table, columns in MEASURES.items()
)

DEAL_LINEAGE = """
    WITH RECURSIVE deals AS (
        SELECT deal_id, min(rolled_from) AS rolled_from FROM desk_deals GROUP BY deal_id
    ), reach (deal_id, above) AS (
        SELECT deal_id, rolled_from FROM deals
        UNION
        SELECT reach.deal_id, rolled_from FROM reach JOIN deals ON deals.deal_id = above
    ), valid AS (
        SELECT deal_id, IF(
            rolled_from IN (SELECT deal_id FROM deals)
            AND deal_id NOT IN (SELECT deal_id FROM reach WHERE deal_id = above), rolled_from, NULL
        ) AS rolled_from
        FROM deals
    ), chains (deal_id, above) AS (
        SELECT deal_id, deal_id FROM valid
        UNION ALL
        SELECT chains.deal_id, rolled_from FROM chains JOIN valid ON valid.deal_id = above AND rolled_from IS NOT NULL
    )
    SELECT *, (SELECT count(*) - 1 FROM chains WHERE chains.deal_id = valid.deal_id) AS depth,
           (SELECT count(*) FROM chains WHERE above = valid.deal_id) AS subtree_deals
    FROM valid"""
