"""Referential integrity: find and remove orphan rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.sql import quoted, string_literal
from tabletwin.functions.values import as_text
from tabletwin.operators.melting import label_columns
from tabletwin.operators.relationships import (
    child_key_columns,
    family_sizes,
    parent_key_columns,
)
from tabletwin.operators.skew import lookup
from tabletwin.runtime import run_concurrently, for_each, materialize, get_session
from tabletwin.schema import Link, Tables, levels
from tabletwin.sources import files
from tabletwin.sources.store import TableStore

NEVER_PRUNED = 1 << 30


class PruneResult(NamedTuple):
    """A dataset split into kept and removed rows. Removed rows also have ``round_no`` and ``broken_link`` columns."""

    kept: Tables
    removed: Tables


def find_orphans(tables: Tables, links: Sequence[Link]) -> DataFrame:
    """Return each link's non-null foreign key values that have no matching parent, with their row counts."""
    return (
        family_sizes(tables, child_key_columns(links), parent_key_columns(links))
        .filter("key IS NOT NULL AND NOT has_parent")
        .selectExpr(
            *label_columns(child_key_columns(links), "child_table", "child_key"),
            "CAST(key AS STRING) AS orphan_value",
            "children AS orphan_rows",
        )
    )


def prune_orphans(tables: Tables, links: Sequence[Link]) -> PruneResult:
    """Remove orphan rows, cascading to their descendants until every foreign key is valid.

    ``round_no`` is 1 for a row whose parent never existed, and otherwise one more than the highest ``round_no``
    of its matching parent rows. Processing tables in topological order computes it with one join per link.
    """
    marked_tables: Tables = {}

    def mark_orphans(table: str) -> DataFrame:
        df = tables[table].selectExpr(
            "*",
            f"{NEVER_PRUNED} AS _removed_in",
            "CAST(NULL AS STRING) AS _broken_link",
        )
        for link in (link for link in links if link.child_table == table):
            parent = marked_tables[link.parent_table]
            parent_rounds = parent.groupBy(
                F.expr(f"{as_text(parent.schema[link.parent_key])} AS _key")
            ).agg(F.expr("max(_removed_in) AS _parent_removed_in"))
            keyed = df.withColumn("_key", F.expr(as_text(df.schema[link.child_key])))
            removal_round = (
                f"IF(_key IS NULL, {NEVER_PRUNED}, coalesce(_parent_removed_in, 0) + 1)"
            )
            df = materialize(
                lookup(keyed, parent_rounds, "_key").selectExpr(
                    *map(quoted, tables[table].columns),
                    f"least(_removed_in, {removal_round}) AS _removed_in",
                    f"IF({removal_round} < _removed_in, {string_literal(link.label)}, _broken_link) AS _broken_link",
                )
            )
        return df

    for level in levels(tables, links):
        marked_tables |= for_each(get_session(tables), level, mark_orphans)
    audit_columns = {"_removed_in": "round_no", "_broken_link": "broken_link"}
    return PruneResult(
        {
            table: marked_tables[table]
            .filter(f"_removed_in = {NEVER_PRUNED}")
            .drop(*audit_columns)
            for table in tables
        },
        {
            table: marked_tables[table]
            .filter(f"_removed_in < {NEVER_PRUNED}")
            .withColumnsRenamed(audit_columns)
            for table in dict.fromkeys(link.child_table for link in links)
        },
    )


def repair_dataset(
    tables: Tables, links: Sequence[Link], output_dir: str
) -> PruneResult:
    """Write the pruned tables to ``repaired`` and the removed rows to ``quarantine``, then verify no orphans remain."""
    spark = get_session(tables)
    pruned = prune_orphans(tables, links)
    repaired, quarantine = (
        TableStore(spark, files.join(output_dir, name))
        for name in ("repaired", "quarantine")
    )
    run_concurrently(
        spark,
        lambda: repaired.replace(pruned.kept),
        lambda: quarantine.replace(pruned.removed),
    )
    written = PruneResult(repaired.read_all(), quarantine.read_all())
    if links and not find_orphans(written.kept, links).isEmpty():
        raise RuntimeError(f"Orphans remain in {repaired.root}")
    return written
