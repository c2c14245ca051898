"""DuckDB reference queries for the expected output of the profiling jobs."""

from itertools import combinations, permutations

from tabletwin.jobs.common_sql import (
    COLUMN_TYPES,
    list_columns,
    round_ratio_half_even,
    place,
    union,
    value,
)
from tabletwin.jobs.datasets import COPY, COPY_KEYS, RECON, RECON_KEYS, RECON_LINKS

TABLE_SUMMARY = union(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {place(t, c)} AS column_no, '{COLUMN_TYPES[t][c]}' AS data_type,
               n AS row_count, {round_ratio_half_even("missing", "nullif(n, 0)")} AS null_ratio
        FROM (SELECT count(*) AS n, count(*) - count({value(t, c)}) AS missing FROM {t})"""
    for t, c in list_columns([*RECON, *COPY])
)

COLUMN_STATS = union(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows,
               count(DISTINCT {value(t, c)}) AS distinct_count, count(*) - count({value(t, c)}) AS null_count
        FROM {t}""" for t, c in list_columns([*RECON, "documents"])
)

COMPOSITE_STATS = union(
    f"""SELECT '{t}' AS table_name, '{a}' AS first_column, '{b}' AS second_column, count(*) AS total_rows,
               count(DISTINCT ({value(t, a)}, {value(t, b)})) AS distinct_count,
               count(*) FILTER ({value(t, a)} IS NULL OR {value(t, b)} IS NULL) AS null_rows
        FROM {t}"""
    for t in ("recon_items", "recon_matches")
    for a, b in combinations(COLUMN_TYPES[t], 2)
)

VALUE_FORMATS = union(
    rf"""SELECT '{t}' AS table_name, '{c}' AS column_name,
                {c}.regexp_replace('[\p{{Ll}}\p{{Lt}}\p{{Lm}}\p{{Lo}}]', 'a', 'g')
                   .regexp_replace('\p{{Lu}}', 'A', 'g').regexp_replace('\p{{Nd}}', '9', 'g') AS shape,
                count(*) AS row_count, count(DISTINCT {c}) AS distinct_values,
                count(*) / (SELECT count({c}) FROM {t}) AS share
         FROM {t} WHERE {c} IS NOT NULL GROUP BY shape"""
    for t, c in list_columns(RECON)
    if c in ("account_number", "exception_id", "item_id", "match_id", "client")
)

COLUMN_DEPENDENCIES = union(
    f"""SELECT '{t}' AS table_name, '{a}' AS determinant, '{b}' AS dependent,
               sum(total - best)::BIGINT AS violating_rows, sum(best) / sum(total) AS strength
        FROM (SELECT sum(n) AS total, max(n) AS best
              FROM (SELECT {a}, count(*) AS n FROM {t} GROUP BY {a}, {b}) GROUP BY {a})
        HAVING count(*) > 0"""
    for t in ("recon_accounts", "recon_items")
    for a, b in permutations(
        [c for _, c in list_columns([t], "string")[1:] if c != "narrative"], 2
    )
)

DUPLICATE_KEYS = union(
    f"""SELECT '{t}' AS table_name, {key} AS key_value, count(*) AS row_count, count(DISTINCT whole_row) AS versions
        FROM {t} AS whole_row WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for t, (key,) in (RECON_KEYS | COPY_KEYS).items()
)

LINK_CARDINALITY = union(f"""WITH parents AS (SELECT DISTINCT {key} FROM {parent}),
        sizes AS (SELECT count(c.{key}) AS n FROM parents p LEFT JOIN {child} c ON p.{key} = c.{key} GROUP BY p.{key})
        SELECT '{child}' AS child_table, '{key}' AS child_key, count(*) AS parent_keys,
               count(*) FILTER (n = 0) AS childless_parents,
               (SELECT count(*) FROM {child} WHERE {key} IS NULL) AS null_rows,
               (SELECT count({key}) FROM {child} ANTI JOIN parents USING ({key})) AS orphan_rows,
               coalesce(sum(n), 0)::BIGINT AS linked_rows, coalesce(max(n), 0) AS max_children,
               IF(sum(n) > 0 AND count(*) FILTER (n > 0) / sum(n) >= 0.999, 'one-to-one', 'many-to-one') AS cardinality
        FROM sizes""" for child, key, parent, _ in RECON_LINKS)
