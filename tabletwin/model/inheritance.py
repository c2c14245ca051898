"""Model columns that a child inherits from its parent, such as a posting's copy of its account's source system.

A copula would only correlate these columns. Instead, each real child row is encoded as a *trace*, which records for
each column either a match with the parent or the child's own value. Each generated child samples one trace, which
preserves the real parent-child match rates, both per column and jointly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.draws import RandomDraws, draw_uniforms
from tabletwin.functions.sql import quoted, string_array
from tabletwin.functions.values import as_join_key, as_text
from tabletwin.model import categorical
from tabletwin.model.categorical import CategoryMarginal
from tabletwin.model.copula import Variable
from tabletwin.operators.skew import lookup
from tabletwin.runtime import for_each, materialize, spread, union_all
from tabletwin.schema import Link, RelationalSchema, Tables

InheritedColumns = Mapping[str, Sequence[str]]

# One element per column: null if the child matches its parent, otherwise an array containing the child's value.
TRACE_TYPE = "array<array<string>>"


def resolve_inherited_columns(
    schema: RelationalSchema, inherited: InheritedColumns
) -> dict[Link, tuple[str, ...]]:
    """Resolve each ``'table.foreign_key'`` to its link. The columns must be non-key columns of both tables."""
    links = {link.child: link for link in reversed(schema.links)}
    resolved = {}
    for foreign_key, columns in inherited.items():
        if foreign_key not in links:
            raise ValueError(
                f"{foreign_key} is no foreign key, so nothing can be inherited through it"
            )
        for table in (links[foreign_key].child_table, links[foreign_key].parent_table):
            if not set(columns) <= set(schema.tables[table].names) - set(
                schema.id_columns(table)
            ):
                raise ValueError(
                    f"Inherited columns must be non-key columns of {table}: {columns}"
                )
        resolved |= {links[foreign_key]: tuple(columns)} if columns else {}
    return resolved


@dataclass(frozen=True)
class Inheritance:
    """Trace distributions for one link's ``linked`` and ``unlinked`` children.

    A sampled child value that happens to equal the generated parent's would count as a match. It is resampled from
    the column's ``own_values``; if that also matches, the first non-matching value of two ``fallbacks`` is used.
    """

    link: Link
    columns: tuple[str, ...]
    linked: CategoryMarginal
    unlinked: CategoryMarginal
    own_values: list[CategoryMarginal]
    fallbacks: list[list[str | None]]

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Inheritance:
        trace_marginals = (
            CategoryMarginal(**data[key]) for key in ("linked", "unlinked")
        )
        value_marginals = [
            CategoryMarginal(**marginal) for marginal in data["own_values"]
        ]
        return cls(
            Link(*data["link"]),
            tuple(data["columns"]),
            *trace_marginals,
            value_marginals,
            data["fallbacks"],
        )

    def fill(
        self,
        children: DataFrame,
        schema: RelationalSchema,
        parents: DataFrame,
        dictionary: DataFrame,
        draws: RandomDraws,
    ) -> DataFrame:
        """Add the inherited columns to generated ``children``, which are indexed by ``_row``."""
        child_field = children.schema[self.link.child_key]
        parent_field = parents.schema[self.link.parent_key]
        parent_values_df = parents.groupBy(
            F.expr(f"{as_join_key(parent_field, child_field)} AS _family")
        ).agg(
            F.expr(
                f"min(array({', '.join(as_text(parents.schema[column]) for column in self.columns)})) AS _held"
            )
        )
        keyed_df = materialize(
            children.withColumn(
                "_family", F.expr(as_join_key(child_field, parent_field))
            )
        )
        marginals = [self.linked, self.unlinked, *self.own_values]
        df = lookup(keyed_df, parent_values_df, "_family").withColumn(
            "_drawn", _quantiles(marginals, draws)
        )
        for n, marginal in enumerate(marginals):
            df, category_expr = categorical.with_category(
                df, f"_drawn[{n}]", dictionary, marginal
            )
            df = df.withColumn(f"_picked_{n}", F.expr(category_expr))
        df = df.withColumn(
            "_trace",
            F.from_json(
                F.expr("IF(_family IS NULL, _picked_1, _picked_0)"), TRACE_TYPE
            ),
        )

        def build_inherited_expr(n: int, column: str) -> str:
            resampled_expr = (
                f"coalesce(from_json(_picked_{n + 2}, 'array<string>'), array())"
            )
            candidates_expr = (
                f"concat({resampled_expr}, {string_array(self.fallbacks[n])})"
            )
            value_expr = f"""
                CASE WHEN _trace[{n}] IS NULL THEN _held[{n}]
                     WHEN _family IS NULL OR NOT _trace[{n}][0] <=> _held[{n}] THEN _trace[{n}][0]
                     ELSE get(filter({candidates_expr}, other -> NOT other <=> _held[{n}]), 0)
                END"""
            data_type = schema.tables[self.link.child_table][column].dataType
            return (
                f"CAST({value_expr} AS {data_type.simpleString()}) AS {quoted(column)}"
            )

        inherited_exprs = [
            build_inherited_expr(n, column) for n, column in enumerate(self.columns)
        ]
        return df.selectExpr(*map(quoted, children.columns), *inherited_exprs)


def _quantiles(marginals: Sequence[CategoryMarginal], draws: RandomDraws) -> Column:
    """Return an array column with one independent sample from each of ``marginals``."""

    @F.arrow_udf("array<double>")
    def sample_marginals(seed_array: pa.Array) -> pa.Array:
        seeds = seed_array.to_numpy().view(np.uint64)
        samples = np.stack(
            [
                marginal.quantiles(draw_uniforms(seeds, n))
                for n, marginal in enumerate(marginals)
            ],
            axis=1,
        )
        return pa.ListArray.from_arrays(
            np.arange(0, samples.size + 1, len(marginals)),
            samples.ravel().astype(float),
        )

    return sample_marginals(F.expr(draws.bits("trace")))


class Provenance:
    """Traces and non-inherited values of one link's real children, stored in the ``variables`` columns of ``rows``.

    A child matches on a column if any row of its parent has the same value, using null-safe equality.
    """

    def __init__(self, tables: Tables, link: Link, columns: tuple[str, ...]) -> None:
        self._link, self._columns = link, columns
        children = tables[link.child_table]
        self._parents = tables[link.parent_table]
        child_field = children.schema[link.child_key]
        parent_field = self._parents.schema[link.parent_key]

        def select_values(df: DataFrame, join_key_expr: str) -> DataFrame:
            values_sql = ", ".join(as_text(df.schema[column]) for column in columns)
            # Prepend a constant sentinel that matches any parent row, to detect whether the parent exists.
            return df.selectExpr(
                f"{join_key_expr} AS family", f"array('', {values_sql}) AS own"
            )

        def explode_values(df: DataFrame) -> DataFrame:
            exploded_df = df.selectExpr("*", "posexplode(own) AS (place, value)")
            return exploded_df.selectExpr(
                "* EXCEPT (value)", "struct(family, place, value) AS fact"
            )

        parent_rows_df = select_values(
            self._parents, as_join_key(parent_field, child_field)
        ).filter("family IS NOT NULL")
        agg_exprs = F.expr("min(own) AS held"), F.expr("min(own) != max(own) AS varies")
        parent_values_df = materialize(parent_rows_df.groupBy("family").agg(*agg_exprs))
        child_counts_df = materialize(
            spread(select_values(children, as_join_key(child_field, parent_field)))
            .groupBy("family", "own")
            .count()
        )
        child_counts_df = materialize(
            lookup(child_counts_df, parent_values_df, "family")
        )
        # Per-column lookups are only needed when rows with the same parent key have different values.
        matches_expr = "filter(sequence(0, size(own) - 1), n -> held IS NOT NULL AND own[n] <=> held[n]) AS agreeing"
        lookup_df = explode_values(
            parent_rows_df.join(
                parent_values_df.filter("varies"), "family", "left_semi"
            )
        )
        lookup_df = lookup_df.selectExpr("fact", "true AS agrees").distinct()
        matches_df = union_all(
            [
                child_counts_df.filter("NOT varies <=> true").selectExpr(
                    "own", "count", matches_expr
                ),
                lookup(
                    explode_values(
                        child_counts_df.filter("varies").drop("held", "varies")
                    ),
                    lookup_df,
                    "fact",
                )
                .groupBy("family", "own", "count")
                .agg(F.expr("collect_list(place) FILTER (WHERE agrees) AS agreeing")),
            ]
        )
        trace_expr = "transform(slice(own, 2, size(own)), (x, n) -> IF(array_contains(agreeing, n + 1), NULL, array(x)))"
        self._traces = materialize(
            matches_df.selectExpr(
                "count",
                "array_contains(agreeing, 0) AS is_linked",
                f"{trace_expr} AS trace",
            )
        )
        self.rows = self._traces.selectExpr(
            "IF(is_linked, to_json(trace), NULL) AS linked",
            "IF(is_linked, NULL, to_json(trace)) AS unlinked",
            *(
                f"IF(is_linked, to_json(trace[{n}]), NULL) AS own_{n}"
                for n in range(len(columns))
            ),
            f"count AS {categorical.MULTIPLICITY}",
        )
        self.variables = [(column,) for column in self.rows.columns[:-1]]

    def fitted(self, variables: Sequence[Variable]) -> Inheritance:
        """Build the inheritance model from the fitted marginals of ``variables``."""
        fallbacks = for_each(
            self.rows.sparkSession, range(len(self._columns)), self._fallbacks
        )
        linked, unlinked, *value_marginals = (
            variable.marginal for variable in variables
        )
        return Inheritance(
            self._link,
            self._columns,
            linked,
            unlinked,
            value_marginals,
            list(fallbacks.values()),
        )

    def _fallbacks(self, n: int) -> list[str | None]:
        """Return up to two fallback values for column ``n``, ranked by frequency among non-matching children.

        Parent values are included with a count of zero, so two distinct values exist whenever a child can differ.
        """
        child_values_df = self._traces.filter(
            f"is_linked AND trace[{n}] IS NOT NULL"
        ).selectExpr(f"trace[{n}][0] AS value", "count")
        parent_values_df = self._parents.selectExpr(
            as_text(self._parents.schema[self._columns[n]]), "0L"
        )
        counts_df = (
            child_values_df.union(parent_values_df)
            .groupBy("value")
            .agg(F.expr("sum(count) AS rows"))
        )
        return [
            row.value
            for row in counts_df.orderBy(F.desc("rows"), "value").limit(2).collect()
        ]
