"""Composite foreign keys.

For modelling, both sides of a composite link get a single surrogate key column, and the original key columns are
dropped from the child. Generated child rows copy those columns from their parent, which ensures referential integrity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.sql import quoted
from tabletwin.model.reshaping import GeneratedTables, Reshaped
from tabletwin.operators.relationships import (
    child_key_columns,
    parent_key_columns,
    with_composite_keys,
)
from tabletwin.operators.skew import lookup
from tabletwin.runtime import run_concurrently, materialize
from tabletwin.schema import Link, RelationalSchema, compute_lineage


@dataclass(frozen=True)
class CompositeLink:
    link: Link

    @property
    def table(self) -> str:
        return self.link.child_table

    def restore(self, generated: GeneratedTables) -> DataFrame:
        """Copy the composite key columns from the parent. They are all null for rows without a parent."""
        link, surrogate_link = self.link, self.link.joined
        key_exprs = (
            f"{quoted(parent_col)} AS {quoted(child_col)}"
            for parent_col, child_col in zip(link.parent_columns, link.child_columns)
        )
        parent_df = generated.tables[link.parent_table].rows.selectExpr(
            f"{quoted(surrogate_link.parent_key)} AS _tuple", *key_exprs
        )
        child_df = generated.tables[self.table].rows.selectExpr(
            "*", f"{quoted(surrogate_link.child_key)} AS _tuple"
        )
        join_inputs = run_concurrently(
            child_df.sparkSession,
            lambda: materialize(child_df),
            lambda: materialize(parent_df),
        )
        return lookup(*join_inputs, "_tuple").drop("_tuple")


def _is_implied_by(
    single_link: Link, composite_link: Link, schema: RelationalSchema
) -> bool:
    """Return whether satisfying ``composite_link`` also satisfies ``single_link``, a link on one of its columns."""
    parent_col = composite_link.parent_columns[
        composite_link.child_columns.index(single_link.child_key)
    ]
    parent_link = single_link._replace(
        child_table=composite_link.parent_table, child_key=parent_col
    )
    return parent_link in schema.links or parent_link.child == parent_link.parent


def with_single_column_links(dataset: Reshaped) -> Reshaped:
    """Rewrite each composite link to use a surrogate key. A real key with a null component references no row.

    The columns of a composite foreign key are populated by that link alone, so it must imply any other link on them.
    """
    schema = dataset.schema
    tables = with_composite_keys(dataset.tables, dataset.schema.links)
    composite_links = [link for link in schema.links if link != link.joined]
    composite_by_column = {
        (link.child_table, column): link
        for link in composite_links
        for column in link.child_columns
    }
    links = []
    for link in schema.links:
        others = {
            composite_by_column.get((link.child_table, column), link)
            for column in link.child_columns
        } - {link}
        is_implied = link not in composite_links and any(
            _is_implied_by(link, other, schema) for other in others
        )
        if (others and not is_implied) or (
            link.parent_table,
            link.parent_key,
        ) in composite_by_column:
            raise ValueError(
                f"{link.label} uses a column that belongs to a foreign key of several columns"
            )
        links += [] if is_implied else [link.joined]

    for table, column in dict.fromkeys(
        [*child_key_columns(composite_links), *parent_key_columns(composite_links)]
    ):
        encoded_key = F.col(quoted(column))
        tables[table] = tables[table].withColumn(
            column, F.when(encoded_key.isNotNull(), F.xxhash64(encoded_key))
        )
    primary_keys = dict(schema.primary_keys)
    for link in composite_links:
        table, fk_columns = link.child_table, set(link.child_columns)
        tables[table], others = tables[table].drop(*fk_columns), [
            c for c in primary_keys[table] if c not in fk_columns
        ]
        if fk_columns <= set(primary_keys[table]):
            others.insert(0, link.joined.child_key)
        elif primary_keys[table] and not others:
            raise ValueError(
                f"The primary key of {table} is only a part of its foreign key {link.child}"
            )
        primary_keys[table] = others
    ancestors = {
        entry.table_name: entry.ancestors
        for entry in compute_lineage(schema.tables, composite_links)
    }
    children_first = sorted(
        composite_links, key=lambda link: -ancestors[link.child_table]
    )
    return dataset.rewritten(
        map(CompositeLink, children_first), tables, primary_keys, links
    )
