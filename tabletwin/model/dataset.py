"""Fit, persist and describe the model of a multi-table dataset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, Literal, get_args

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabletwin.functions.values import get_type_family, get_column_role
from tabletwin.model import (
    anchors,
    arithmetic,
    chronology,
    composite_links,
    cycles,
    forests,
    free_text,
    series,
)
from tabletwin.model.categorical import CategoryMarginal
from tabletwin.model.copula import Variable, fit_variables
from tabletwin.model.dependencies import (
    Conditional,
    Network,
    corrected_covariance,
    fit_network,
)
from tabletwin.model.families import Families, fit_fanout_distributions
from tabletwin.model.hierarchy import Copula, fit_copulas
from tabletwin.model.identifiers import KeyPlan, infer_key_format
from tabletwin.model.inheritance import (
    Inheritance,
    InheritedColumns,
    Provenance,
    resolve_inherited_columns,
)
from tabletwin.model.numeric import NumericMarginal
from tabletwin.model.reshaping import (
    Reshaped,
    Structure,
    deserialize_value,
    serialize_value,
)
from tabletwin.operators.exposure import MAX_RARE_SHARE
from tabletwin.operators.number_rules import NumberRule
from tabletwin.operators.order_rules import OrderRule
from tabletwin.runtime import run_concurrently, for_each, get_session, create_local_df
from tabletwin.schema import Link, RelationalSchema, Tables, levels
from tabletwin.sources.store import TableStore

Method = Literal["hierarchical", "independent"]
TiedColumns = Mapping[str, Sequence[Sequence[str]]]

FORMAT_VERSION = 2
MARGINAL_TYPES = {"numeric": NumericMarginal, "category": CategoryMarginal}
# Record types allowed in a serialized structure.
RECORD_TYPES = {
    record_type.__name__: record_type
    for record_type in (
        *(Link, OrderRule, Families, NumericMarginal, Conditional),
        *(series.SeriesModel, series.Calendar, series.Walk, series.Tally),
        *(composite_links.CompositeLink, cycles.ClosingLink, forests.Forest),
        *(chronology.Chronology, anchors.Anchor, free_text.TextModel),
        *(
            NumberRule,
            arithmetic.Arithmetic,
            arithmetic.Computed,
            arithmetic.Bounded,
            arithmetic.Recipe,
        ),
    )
}


@dataclass(frozen=True)
class Refinements:
    """Optional features beyond marginals, correlations and fan-out. Each requires extra passes over the data.

    Attributes:
        dependencies: Whether to learn how column values and nulls depend on categorical columns.
        dependent_numbers: Whether ``dependencies`` also covers numeric and temporal columns. This weakens their
            correlation with other tables.
        order_rules: Whether to detect ordering constraints between temporal columns and preserve their order and gaps.
        free_text: Per table, the text columns to synthesize instead of sampling from the real values.
        time_series: Per table, the entity column and date column that form its key.
        break_cycles: Whether to allow circular foreign keys between tables.
        number_rules: Whether to detect and preserve inequality, sum and product constraints between numeric columns.
        parent_lags: Whether to detect temporal columns that closely follow one in a parent table and preserve the lag.
    """

    dependencies: bool = False
    dependent_numbers: bool = True
    order_rules: bool = False
    free_text: Mapping[str, Sequence[str]] | None = None
    time_series: Mapping[str, Sequence[str]] | None = None
    break_cycles: bool = False
    number_rules: bool = False
    parent_lags: bool = False


@dataclass(frozen=True)
class TableModel:
    rows: int
    variables: list[Variable]
    key_formats: dict[str, str]
    copula: Copula
    network: Network

    def to_json(self) -> dict[str, Any]:
        kinds = {marginal_type: kind for kind, marginal_type in MARGINAL_TYPES.items()}
        return {
            "rows": self.rows,
            "variables": [
                {"kind": kinds[type(variable.marginal)], **asdict(variable)}
                for variable in self.variables
            ],
            "key_formats": self.key_formats,
            "copula": self.copula.to_json(),
            "conditionals": serialize_value(self.network.conditionals, {}),
            "bounds": self.network.bounds,
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> TableModel:
        variables = [
            Variable(
                tuple(v["columns"]),
                MARGINAL_TYPES[v["kind"]](**v["marginal"]),
                v["always_drawn"],
            )
            for v in data["variables"]
        ]
        conditionals = deserialize_value(data["conditionals"], RECORD_TYPES, {})
        network = Network(
            [variable.marginal for variable in variables], conditionals, data["bounds"]
        )
        return cls(
            data["rows"],
            variables,
            data["key_formats"],
            Copula.from_json(data["copula"]),
            network,
        )


@dataclass(frozen=True)
class DatasetModel:
    """Everything needed to generate data without access to the real tables.

    The model stores the real values of categorical columns, so it is as sensitive as they are. It stores no keys.
    ``schema`` describes the reshaped tables that remain after extracting ``structures`` from the ``declared`` ones.
    """

    method: Method
    schema: RelationalSchema
    tables: dict[str, TableModel]
    families: dict[Link, Families]
    inheritances: list[Inheritance]
    dictionary: DataFrame
    size_histogram: DataFrame
    declared: RelationalSchema
    structures: tuple[Structure, ...]

    @property
    def order_rules(self) -> list[OrderRule]:
        return chronology.get_order_rules(self.structures)

    @property
    def number_rules(self) -> list[NumberRule]:
        return arithmetic.get_number_rules(self.structures)

    @property
    def has_free_text(self) -> bool:
        return any(
            isinstance(structure, free_text.TextModel) for structure in self.structures
        )

    @property
    def revealing_columns(self) -> list[tuple[str, str]]:
        """Columns that pose a disclosure risk because they are sampled from real values, many of which are rare."""
        return [
            (table, column)
            for table, model in self.tables.items()
            for variable in model.variables
            if isinstance(marginal := variable.marginal, CategoryMarginal)
            and marginal.rare_rows > MAX_RARE_SHARE * marginal.filled
            for column in variable.columns
        ]

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model regardless of its method."""
        tables = {"dictionary": self.dictionary, "size_histogram": self.size_histogram}
        metadata = {
            "format": FORMAT_VERSION,
            "method": self.method,
            "schema": self.schema.to_json(),
            "tables": {table: model.to_json() for table, model in self.tables.items()},
            "families": [
                {"link": link, "sizes": asdict(fanout)}
                for link, fanout in self.families.items()
            ],
            "inheritances": [asdict(inheritance) for inheritance in self.inheritances],
            "declared": self.declared.to_json(),
            "structures": serialize_value(self.structures, tables),
        }
        TableStore(self.dictionary.sparkSession, path).replace(tables, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DatasetModel:
        store = TableStore(spark, path)
        if "method" not in store.notes:
            raise FileNotFoundError(f"{path} holds no model")
        if store.notes.get("format") != FORMAT_VERSION:
            raise ValueError(
                f"The model in {path} was saved by another release; train it again."
            )
        tables = store.read_all()
        return cls(
            store.notes["method"],
            RelationalSchema.from_json(store.notes["schema"]),
            {
                table: TableModel.from_json(data)
                for table, data in store.notes["tables"].items()
            },
            {
                Link(*data["link"]): Families(**data["sizes"])
                for data in store.notes["families"]
            },
            [Inheritance.from_json(data) for data in store.notes["inheritances"]],
            tables["dictionary"],
            tables["size_histogram"],
            RelationalSchema.from_json(store.notes["declared"]),
            deserialize_value(store.notes["structures"], RECORD_TYPES, tables),
        )

    def describe(self) -> DataFrame:
        """Return one summary row per modelled column and per foreign key. Fields that don't apply are null."""
        rows = []
        for table, model in self.tables.items():
            for variable in model.variables:
                marginal = variable.marginal
                categories = None
                low = None
                high = None
                if isinstance(marginal, CategoryMarginal):
                    categories = marginal.categories
                elif marginal.counts:
                    low, high = marginal.lows[0], marginal.highs[-1]
                for column in variable.columns:
                    role = get_column_role(self.schema.tables[table][column].dataType)
                    null_rate = None if variable.columns[1:] else marginal.null_rate
                    rows.append(
                        (
                            table,
                            column,
                            role,
                            model.rows,
                            null_rate,
                            categories,
                            low,
                            high,
                            None,
                            None,
                        )
                    )
        for (table, column, _, _), fanout in self.families.items():
            count = self.tables[table].rows
            stats = (fanout.mean_children, fanout.childless_share)
            rows.append(
                (
                    table,
                    column,
                    "link",
                    count,
                    fanout.null_rows / max(1, count),
                    None,
                    None,
                    None,
                    *stats,
                )
            )
        return create_local_df(
            self.dictionary.sparkSession,
            rows,
            "table_name string, column_name string, role string, row_count bigint, null_rate double, "
            "categories bigint, low double, high double, mean_children double, childless_share double",
        )

    def describe_dependencies(self) -> DataFrame:
        """Return one row per conditional distribution, listing the columns it depends on, most informative first."""
        rows = []
        for table, model in self.tables.items():
            names = model.copula.parameters
            for node in model.network.conditionals:
                aspect = model.network.aspect(node)
                parents = ",".join(names[parent] for parent in node.parents)
                rows.append(
                    (table, names[node.variable], aspect, parents, len(node.contexts))
                )
        schema = "table_name string, column_name string, aspect string, depends_on string, contexts bigint"
        return create_local_df(self.dictionary.sparkSession, rows, schema)

    def describe_copulas(self) -> DataFrame:
        """Return one row per table and pair of copula parameters, including the diagonal.

        The means, standard deviations and correlation describe the normal scores of the real rows; ``covariance``
        is the value used for sampling.
        """
        rows = []
        for table, model in self.tables.items():
            names = model.copula.parameters
            observed = model.copula.observed
            covariance = model.copula.covariance
            for i, j in zip(*np.triu_indices(len(names))):
                moments = (
                    observed.mean[i],
                    observed.mean[j],
                    observed.deviation[i],
                    observed.deviation[j],
                )
                pair_stats = (observed.correlation[i, j], covariance[i, j])
                rows.append(
                    (
                        table,
                        names[i],
                        names[j],
                        observed.pair_rows[i, j],
                        *moments,
                        *pair_stats,
                    )
                )
        return create_local_df(
            self.dictionary.sparkSession,
            rows,
            "table_name string, first_parameter string, second_parameter string, pair_rows bigint, first_mean double, "
            "second_mean double, first_sd double, second_sd double, correlation double, covariance double",
        )


def fit_dataset(
    tables: Tables,
    schema: RelationalSchema,
    method: Method = "hierarchical",
    tied_columns: TiedColumns | None = None,
    inherited_columns: InheritedColumns | None = None,
    refinements: Refinements = Refinements(),
) -> DatasetModel:
    """Fit a model to the tables in ``schema``.

    'hierarchical' conditions child tables on their parents; 'independent' fits each table separately. Each group of
    ``tied_columns`` is modelled as one categorical variable, so only observed combinations are generated.
    ``inherited_columns`` maps each ``'table.foreign_key'`` to the columns the child inherits from that parent.

    Composite and self-referencing foreign keys are supported. Cycles that span multiple tables are rejected before
    any data is read, unless ``refinements.break_cycles`` is set.
    """
    if method not in get_args(Method):
        raise ValueError(f"Unknown method {method!r}; choose one of {get_args(Method)}")
    self_links = [
        link for link in schema.links if link.child_table == link.parent_table
    ]
    if not refinements.break_cycles:
        levels(schema.tables, [link for link in schema.links if link not in self_links])
    tied = tied_columns or {}
    inherited = inherited_columns or {}

    dataset = Reshaped({table: tables[table] for table in schema.tables}, schema)
    dataset = free_text.extract_free_text(dataset, refinements.free_text or {})
    dataset = composite_links.with_single_column_links(dataset)
    dataset = series.extract_time_series(dataset, refinements.time_series or {})
    dataset = cycles.without_cycles(forests.extract_self_references(dataset, inherited))
    cross_table = {
        child: columns
        for child, columns in inherited.items()
        if all(child != x.child for x in self_links)
    }
    inherited_by_link = resolve_inherited_columns(dataset.schema, cross_table)
    reserved = {
        (link.child_table, column)
        for link, columns in inherited_by_link.items()
        for column in columns
    }
    reserved |= {
        (table, column)
        for table, groups in tied.items()
        for group in groups
        for column in group
    }
    if refinements.number_rules:
        dataset = arithmetic.with_gaps(
            dataset, reserved | (_columns(dataset.schema) - _columns(schema))
        )
    if refinements.parent_lags:
        dataset = anchors.with_lags(dataset, reserved, refinements.order_rules)
    if refinements.order_rules:
        dataset = chronology.with_gaps(dataset, reserved)
    return _fit_plain_tables(
        dataset, schema, method, tied, inherited_by_link, refinements
    )


def _columns(schema: RelationalSchema) -> set[tuple[str, str]]:
    return {
        (table, column)
        for table, struct in schema.tables.items()
        for column in struct.names
    }


def _fit_plain_tables(
    dataset: Reshaped,
    declared_schema: RelationalSchema,
    method: Method,
    tied: TiedColumns,
    inherited: Mapping[Link, tuple[str, ...]],
    refinements: Refinements,
) -> DatasetModel:
    spark = get_session(dataset.tables)
    tables = dataset.tables
    schema = dataset.schema
    key_plans = {table: KeyPlan.of(schema, table) for table in tables}
    provenances = for_each(
        spark, inherited, lambda link: Provenance(tables, link, inherited[link])
    )
    column_groups = {
        link.label: provenance.variables for link, provenance in provenances.items()
    }
    for table, df in tables.items():
        from_parents = {
            column
            for link, columns in inherited.items()
            if link.child_table == table
            for column in columns
        }
        column_groups[table] = _variable_column_groups(
            df, key_plans[table].columns | from_parents, tied.get(table, ())
        )
    text_keys = [
        (table, column)
        for table, plan in key_plans.items()
        for column in filter(None, [*plan.fresh, plan.line_number])
        if get_type_family(schema.tables[table][column].dataType) == "text"
    ]
    (variables, dictionary), (fanouts, histogram_df), key_formats = run_concurrently(
        spark,
        lambda: fit_variables(
            tables | {link.label: p.rows for link, p in provenances.items()},
            column_groups,
        ),
        lambda: fit_fanout_distributions(
            tables, [link for plan in key_plans.values() for link in plan.links]
        ),
        lambda: for_each(
            spark, text_keys, lambda key: infer_key_format(tables[key[0]], key[1])
        ),
    )
    gap_columns = {
        (rule.table, chronology.gap_column(rule))
        for rule in chronology.get_order_rules(dataset.structures)
    }
    gap_columns |= {
        *arithmetic.get_always_drawn_columns(dataset.structures),
        *anchors.get_lag_columns(dataset.structures),
    }
    for table in tables:
        variables[table] = [
            replace(v, always_drawn=(table, *v.columns) in gap_columns)
            for v in variables[table]
        ]
    network_tables = tables if refinements.dependencies else {}
    numeric = refinements.dependent_numbers
    copulas, networks = run_concurrently(
        spark,
        lambda: fit_copulas(
            tables, variables, dictionary, fanouts if method == "hierarchical" else {}
        ),
        lambda: for_each(
            spark,
            network_tables,
            lambda t: fit_network(tables[t], variables[t], dictionary, numeric),
        ),
    )

    def build_table_model(table: str) -> TableModel:
        row_count = (
            variables[table][0].marginal.rows
            if variables[table]
            else tables[table].count()
        )
        table_formats = {
            column: fmt
            for (key_table, column), fmt in key_formats.items()
            if key_table == table
        }
        empty_network = Network(
            [variable.marginal for variable in variables[table]], [], []
        )
        copula = copulas[table]
        network = networks.get(table, empty_network)
        covariance = corrected_covariance(
            network, copula.covariance, copula.observed.correlation
        )
        return TableModel(
            row_count,
            variables[table],
            table_formats,
            copula._replace(covariance=covariance),
            network,
        )

    models = {table: build_table_model(table) for table in tables}
    inheritances = [
        provenance.fitted(variables[link.label])
        for link, provenance in provenances.items()
    ]
    return DatasetModel(
        method,
        schema,
        models,
        fanouts,
        inheritances,
        dictionary,
        histogram_df,
        declared_schema,
        dataset.structures,
    )


def _variable_column_groups(
    df: DataFrame, excluded: set[str], tied: Sequence[Sequence[str]]
) -> list[tuple[str, ...]]:
    modelled_columns = [column for column in df.columns if column not in excluded]
    column_to_group = {column: tuple(group) for group in tied for column in group}
    if len(column_to_group) != sum(map(len, tied)) or not set(column_to_group) <= set(
        modelled_columns
    ):
        raise ValueError(
            f"Tied columns must be neither keys nor inherited, and each named once: {tied}"
        )
    return list(
        dict.fromkeys(
            column_to_group.get(column, (column,)) for column in modelled_columns
        )
    )
