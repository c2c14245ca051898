"""Generate a synthetic dataset from a fitted model.

Tables are generated in topological order, parents first. Each starts as indexed rows with keys. Its attributes are pure
functions of the seed, the row index and the parent effects, so tables never need to be zipped together.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.draws import RandomDraws
from tabletwin.functions.sql import quoted
from tabletwin.functions.values import as_join_key, from_number
from tabletwin.model import categorical
from tabletwin.model.copula import Variable
from tabletwin.model.dataset import DatasetModel, Refinements, fit_dataset
from tabletwin.model.families import NumberedRows
from tabletwin.model.identifiers import (
    KeyPlan,
    check_key_capacity,
    unique_key_sql,
    with_distinct_measure,
)
from tabletwin.model.latent import Lineage, build_latent_samplers
from tabletwin.model.numeric import NumericMarginal
from tabletwin.model.parenting import ParentPool
from tabletwin.model.reshaping import GeneratedTables
from tabletwin.operators.expansion import fits_broadcast
from tabletwin.operators.ordering import rank_by_share
from tabletwin.runtime import (
    run_concurrently,
    for_each,
    materialize,
    range_df,
    union_all,
)
from tabletwin.schema import Link, RelationalSchema, Tables

MAX_NUMBER_BYTES = 20


class TooFewParentsError(ValueError):
    """Raised when a link requires more parent rows than the scale factor produces."""


def generate(
    model: DatasetModel,
    scale: float = 1.0,
    seed: int = 42,
    existing: Tables | None = None,
    root_rows: Mapping[str, int] | None = None,
    orphans_as_null: bool = False,
    real: Tables | None = None,
) -> Tables:
    """Generate every table in ``model`` with unique keys and referential integrity.

    Root tables take their row count from ``root_rows``, defaulting to ``scale`` times the source count, rounded down.
    Child row counts follow from their parents. Tables in ``existing`` are neither generated nor returned; children
    reference their distinct keys instead. With the hierarchical method, source orphans become rows with a null foreign
    key if the source key also contains nulls or ``orphans_as_null`` is set. Output is deterministic for the same
    arguments, regardless of partitioning.

    The ``real`` tables are never sampled. If provided, they are used to detect and replace generated free text that
    matches a rare source text.

    Raises :class:`TooFewParentsError` if a secondary link can't assign a parent to every row. The only exception is
    when the required parent table has no source rows, in which case the child table is left empty.
    """
    if not 0 <= scale < math.inf:
        raise ValueError(f"The scale must be a number from 0 up, not {scale}")
    if existing and model.structures:
        raise ValueError(
            "Children can be attached to existing tables only by a model of plain tables."
        )
    tables = _GenerationRun(
        model,
        Fraction(str(scale)),
        seed,
        existing or {},
        root_rows or {},
        orphans_as_null,
    ).tables()
    for structure in reversed(model.structures):
        tables[structure.table] = tables[structure.table]._replace(
            rows=structure.restore(GeneratedTables(tables, seed, real))
        )
    output_columns = {
        table: struct.names
        for table, struct in model.declared.tables.items()
        if table in tables
    }
    return {
        table: tables[table].rows.select(*map(quoted, names))
        for table, names in output_columns.items()
    }


def sample_like(
    df: DataFrame,
    key: str,
    scale: float = 1.0,
    seed: int = 42,
    tied_columns: Sequence[Sequence[str]] = (),
    refinements: Refinements = Refinements(),
) -> DataFrame:
    """Fit ``df`` and generate a synthetic table with new ``key`` values. Refer to it as 'table' in ``refinements``."""
    tables = {"table": df}
    schema = RelationalSchema.declare(tables, {"table": [key]})
    model = fit_dataset(
        tables, schema, tied_columns={"table": tied_columns}, refinements=refinements
    )
    return generate(model, scale, seed, real=tables)["table"]


def _is_mostly_frequent(variable: Variable) -> bool:
    return (
        not isinstance(variable.marginal, NumericMarginal)
        and variable.marginal.is_mostly_frequent
    )


class _GenerationRun:
    """State for a single :func:`generate` call.

    A table's *skeleton* contains ``_row`` and a ``_key_<n>`` column for the key at column index n. In hierarchical mode
    it also contains the :class:`Lineage` columns: a child-count rank per child link, and its ancestors' row indices and
    ranks. Child rows are generated from parent skeletons, and each output table is built from its own skeleton.
    """

    def __init__(
        self,
        model: DatasetModel,
        scale: Fraction,
        seed: int,
        existing: Tables,
        root_rows: Mapping[str, int],
        orphans_as_null: bool,
    ) -> None:
        self.spark = model.dictionary.sparkSession
        self.model = model
        self.schema = model.schema
        self.scale = scale
        self.seed = seed
        self.existing = existing
        self.root_rows = root_rows
        self.orphans_as_null = orphans_as_null
        self.hierarchical = model.method == "hierarchical"
        self.plans = {table: KeyPlan.of(model.schema, table) for table in model.tables}
        self.samplers = build_latent_samplers(model)
        self.skeletons: dict[str, NumberedRows] = {}
        self.lineages: dict[str, Lineage] = {}

    def tables(self) -> dict[str, NumberedRows]:
        outputs: Tables = {}
        for parent_level, level in pairwise([[], *self.schema.levels(), []]):
            to_finalize = [
                table for table in parent_level if table not in self.existing
            ]
            skeletons, tables = run_concurrently(
                self.spark,
                partial(for_each, self.spark, level, self._skeleton),
                partial(for_each, self.spark, to_finalize, self._finished),
            )
            self.skeletons |= skeletons
            outputs |= tables
        for level in self.schema.levels():
            for inheritance in (
                item
                for item in self.model.inheritances
                if item.link.child_table in level
            ):
                child = inheritance.link.child_table
                parent_df = (outputs | self.existing)[inheritance.link.parent_table]
                draws = RandomDraws(self.seed, inheritance.link.label, "_row")
                outputs[child] = inheritance.fill(
                    outputs[child], self.schema, parent_df, self.model.dictionary, draws
                )
        return {
            table: NumberedRows(rows, self.skeletons[table].count)
            for table, rows in outputs.items()
        }

    def _key(self, table: str, column: str) -> str:
        return f"_key_{self.schema.tables[table].names.index(column)}"

    def _above(self, link: Link) -> str:
        return f"_above_{self.schema.links.index(link)}"

    def _rank(self, link: Link) -> str:
        return f"_rank_{self.schema.links.index(link)}"

    def _seed(self, table: str) -> Column:
        return F.expr(RandomDraws(self.seed, table, "_row").bits("latent"))

    def _skeleton(self, table: str) -> NumberedRows:
        if table in self.existing:
            rows, count = self._existing_keys(table)
        else:
            rows, count = (
                self._child_rows(table)
                if self.plans[table].links
                else self._root_rows(table)
            )
            rows = rows.selectExpr("*", *self._own_keys(table, count))
        sampler = self.samplers[table]
        keys = [column for column in rows.columns if column.startswith("_key")]
        if sampler.stands_alone:
            is_range, rows = table not in self.existing and not self.plans[
                table
            ].links, rows.select("_row", *keys)
            return NumberedRows(
                (
                    materialize(rows)
                    if self.schema.links_to(table) and not is_range
                    else rows
                ),
                count,
            )
        draws = RandomDraws(self.seed, table, "_row")
        rank_cols = list(map(self._rank, sampler.bands))
        parents = {
            link: (self.lineages[link.parent_table], self._above(link))
            for link in sampler.inherited
        }
        lineage = self.lineages[table] = Lineage(
            sampler, draws, count, rank_cols, parents
        )
        rows = rows.select(
            *(column for column in lineage.columns if column not in rank_cols), *keys
        )
        if sampler.is_dealt_ranks:
            rows = NumberedRows(rows, count).shuffled(draws, *rank_cols).rows
        else:
            for link, rank_col in zip(sampler.bands, rank_cols):
                with_size = NumberedRows(
                    materialize(rows.withColumn("_size", lineage.size(link))), count
                )
                rows = with_size.ranked(
                    sampler.size_share(link, "_size"), rank_col
                ).rows.drop("_size")
        return NumberedRows(materialize(rows), count)

    def _root_rows(self, table: str) -> NumberedRows:
        count = self.root_rows.get(
            table, math.floor(self.model.tables[table].rows * self.scale)
        )
        return NumberedRows(range_df(self.spark, count, "_row"), count)

    def _child_rows(self, table: str) -> NumberedRows:
        """Generate child rows from the first link, then assign foreign keys for the remaining links."""
        plan = self.plans[table]
        pools = {link: self._pool(link) for link in plan.links}
        primary_pool = pools.pop(plan.links[0])
        partner_pool = pools.pop(plan.partner, None)
        if (
            partner_pool
            and primary_pool.parents.count
            and not partner_pool.parents.count
        ):
            self._refuse_unless_really_empty(
                plan.partner, partner_pool, primary_pool.parents.count
            )
        max_children = (
            1
            if primary_pool.unique
            else partner_pool.parents.count if partner_pool else None
        )
        if self.hierarchical:
            rows, count = primary_pool.ranked_children(max_children)
        else:
            rows, count = primary_pool.drawn_children(
                max_children, self.model.size_histogram
            )
        if partner_pool:
            rows = partner_pool.pair_with(rows)
        if unlinked_count := math.floor(primary_pool.unlinked_rows * self.scale):
            rows = union_all(
                [
                    rows,
                    range_df(self.spark, unlinked_count, "n").selectExpr(
                        f"n + {count} AS _row"
                    ),
                ]
            )
            count += unlinked_count

        for link, pool in pools.items():
            if not pool.unlinked_rows and pool.room_for(count) < count:
                self._refuse_unless_really_empty(link, pool, count)
                rows, count = rows.limit(0), 0
        for pool in pools.values():
            rows = pool.adopt(NumberedRows(rows, count))
        return NumberedRows(rows, count)

    def _refuse_unless_really_empty(
        self, link: Link, pool: ParentPool, children: int
    ) -> None:
        is_existing = link.parent_table in self.existing
        if (
            pool.parents.count
            if is_existing
            else self.model.tables[link.parent_table].rows
        ):
            raise TooFewParentsError(
                f"{link.label} has room for {pool.room_for(children)} of {children} rows; raise the scale."
            )

    def _own_keys(self, table: str, count: int) -> list[str]:
        plan = self.plans[table]
        struct = self.schema.tables[table]
        formats = self.model.tables[table].key_formats
        counters = {
            column: "_row" for column in plan.fresh if column not in plan.measures
        }
        for column in counters:
            check_key_capacity(f"{table}.{column}", struct[column].dataType, count)
        if plan.line_number:
            counters[plan.line_number] = "_line"
        return [
            f"{unique_key_sql(counter, struct[column].dataType, formats.get(column))} AS {self._key(table, column)}"
            for column, counter in counters.items()
        ]

    def _existing_keys(self, table: str) -> NumberedRows:
        columns = {link.parent_key for link in self.schema.links_to(table)}
        if len(columns) != 1 or self.plans[table].links:
            raise ValueError(
                f"An existing table must have no parents and one key that children use: {table}"
            )
        (column,) = columns
        key = self._key(table, column)
        return self._renumbered(
            self.existing[table]
            .selectExpr(f"{quoted(column)} AS {key}")
            .dropna()
            .distinct(),
            key,
        )

    def _renumbered(self, rows: DataFrame, key: str) -> NumberedRows:
        rows = materialize(rows.drop("_row"))
        count = rows.count()
        sort_key = RandomDraws(self.seed, "order", key).uniform("place")
        return NumberedRows(rank_by_share(rows, sort_key, key, count, "_row"), count)

    def _pool(self, link: Link) -> ParentPool:
        plan = self.plans[link.child_table]
        fanout = self.model.families[link]
        draws = RandomDraws(self.seed, link.label, "_row")
        parents = self._eligible_parents(link)
        parent_key = self._key(link.parent_table, link.parent_key)
        child_exprs = [f"{parent_key} AS {self._key(link.child_table, link.child_key)}"]
        if self.hierarchical:
            child_exprs += self._passed_lineage(link)
        else:
            parents = parents.shuffled(draws, self._rank(link))
        has_nulls = fanout.null_rows > 0 or self.orphans_as_null
        is_nullable = (
            self.hierarchical and has_nulls and link.child_key not in plan.required
        )
        return ParentPool(
            NumberedRows(
                parents.rows.selectExpr(
                    "_row", f"{self._rank(link)} AS _rank", *child_exprs
                ),
                parents.count,
            ),
            fanout,
            draws,
            unique=link.child_key in plan.unique,
            unlinked_rows=fanout.null_rows + fanout.orphan_rows if is_nullable else 0,
            row_bytes=self._parent_bytes(link),
        )

    def _passed_lineage(self, link: Link) -> dict[str, Column]:
        """Return the parent's lineage columns, keyed by their aliases in the child table."""
        columns = self.lineages[link.parent_table].columns if self.hierarchical else []
        return {self._above(link) + column: F.col(column) for column in columns}

    def _eligible_parents(self, link: Link) -> NumberedRows:
        """Return the parent skeleton, filtered to keys present in every table that the foreign key references."""
        rows, count = self.skeletons[link.parent_table]
        rows = rows.withColumns(self._passed_lineage(link))
        outgoing_links = self.schema.links_from(link.child_table)
        shared_key_links = [
            other
            for other in outgoing_links
            if other.child_key == link.child_key and other != link
        ]
        key = self._key(link.parent_table, link.parent_key)
        for other in shared_key_links:
            other_key = self._key(other.parent_table, other.parent_key)
            other_keys_df = self.skeletons[other.parent_table].rows.selectExpr(
                f"{other_key} AS _held"
            )
            key_fields = rows.schema[key], other_keys_df.schema["_held"]
            join_condition = F.expr(
                f"{as_join_key(*key_fields)} = {as_join_key(*reversed(key_fields))}"
            )
            rows = rows.join(other_keys_df.hint("merge"), join_condition, "left_semi")
        if not shared_key_links:
            return NumberedRows(rows, count)
        eligible = self._renumbered(
            rows.withColumnRenamed(self._rank(link), "_among_all"), key
        )
        rank = self._rank(link)
        return (
            eligible.ranked(f"_among_all / {max(1, count)}", rank)
            if self.hierarchical
            else eligible
        )

    def _parent_bytes(self, link: Link) -> int | None:
        if (
            link.parent_table in self.existing
            or link.parent_key not in self.plans[link.parent_table].fresh
        ):
            return None
        key_format = self.model.tables[link.parent_table].key_formats.get(
            link.parent_key, ""
        )
        return (
            len(key_format.encode())
            + MAX_NUMBER_BYTES
            + 8 * len(self._passed_lineage(link))
        )

    def _quantiles(self, table: str) -> Column:
        if self.samplers[table].stands_alone:
            return self.samplers[table].sample(self._seed(table))
        return self.lineages[table].quantiles(self.skeletons[table].rows)

    def _finished(self, table: str) -> DataFrame:
        """Convert the skeleton's keys and latent normal variables to the source table's columns, keeping ``_row``."""
        struct = self.schema.tables[table]
        variables = self.model.tables[table].variables
        (rows, count), plan = self.skeletons[table], self.plans[table]
        if variables:
            sample_exprs = [
                f"nanvl(_drawn[{i}], NULL) AS _drawn_{i}" for i in range(len(variables))
            ]
            temp_cols = [
                "_drawn",
                *(
                    column
                    for column in rows.columns
                    if not column.startswith(("_row", "_key"))
                ),
            ]
            rows = (
                rows.withColumn("_drawn", self._quantiles(table))
                .selectExpr("*", *sample_exprs)
                .drop(*temp_cols)
            )
        columns = {column: self._key(table, column) for column in plan.columns}
        is_shuffled = False
        # Only the first shuffle join can let rows bypass the shuffle, so start with one where most rows do.
        for i, variable in sorted(
            enumerate(variables), key=lambda item: not _is_mostly_frequent(item[1])
        ):
            marginal = variable.marginal
            sample_col = f"_drawn_{i}"
            fields = [struct[name] for name in variable.columns]
            if isinstance(marginal, NumericMarginal):
                if fields[0].name in plan.fresh:
                    draws = RandomDraws(self.seed, table, "_row")
                    rows = with_distinct_measure(
                        NumberedRows(rows, count), marginal, draws, sample_col
                    )
                values = [from_number(sample_col, fields[0].dataType)]
            else:
                scan_twice = _is_mostly_frequent(variable) and not is_shuffled
                rows, category = categorical.with_category(
                    rows, sample_col, self.model.dictionary, marginal, scan_twice
                )
                is_shuffled |= marginal.values is None and not fits_broadcast(
                    marginal.categories, marginal.mean_bytes
                )
                values = categorical.decode(category, fields)
            columns |= zip(variable.columns, values)
        output_exprs = {"_row": "_row"} | columns
        return rows.selectExpr(
            *(f"{expr} AS {quoted(column)}" for column, expr in output_exprs.items())
        )
