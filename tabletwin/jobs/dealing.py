"""Synthetic dealing desk tables: time series, composite foreign keys, self-references and cyclic foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabletwin.jobs import datasets
from tabletwin.jobs.datasets import (
    TRADING_KEYS,
    FIXING_SERIES,
    read_columns,
    union_tables,
    save_and_reload,
)
from tabletwin.model.dataset import Refinements, fit_dataset
from tabletwin.model.generation import generate
from tabletwin.operators.ancestry import compute_ancestry
from tabletwin.operators.cleaning import empty_string_to_null
from tabletwin.plans.settings import Settings
from tabletwin.plans.synthesis import Synthesis
from tabletwin.runtime import materialize, scratch_dir, get_session
from tabletwin.schema import Link, RelationalSchema, Tables
from tabletwin.sources.parquet import read_tables

INHERITED_DEAL_COLUMNS = {datasets.DEAL_PREDECESSOR.child: ["deal_type"]}


def generate_time_series(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    scale: float = 2,
    seed: int = 42,
) -> DataFrame:
    """Generate price series that keep the real calendar and fixing intervals, with rates that change incrementally."""
    tables = read_columns(
        spark, data_dir, {"desk_fixings": ["series_id", "fix_date", "rate"]}
    )
    model = fit_dataset(
        tables,
        RelationalSchema.declare(tables),
        refinements=Refinements(time_series=FIXING_SERIES),
    )
    return generate(save_and_reload(model, work_dir), scale, seed)["desk_fixings"]


def generate_self_referencing_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    scale: float = 2,
    seed: int = 42,
) -> DataFrame:
    """Generate deal hierarchies with the real tree shapes, and compute each deal's depth from the generated rows."""
    tables = read_columns(
        spark, data_dir, {"desk_deals": ["deal_id", "rolled_from", "deal_type"]}
    )
    schema = RelationalSchema.declare(
        tables, {"desk_deals": ["deal_id"]}, [datasets.DEAL_PREDECESSOR]
    )
    model = save_and_reload(
        fit_dataset(tables, schema, inherited_columns=INHERITED_DEAL_COLUMNS), work_dir
    )
    deals = materialize(generate(model, scale, seed)["desk_deals"])
    depths = compute_ancestry(deals, "deal_id", "rolled_from").selectExpr(
        "node AS deal_id", "int(depth) AS depth"
    )
    return deals.join(depths, "deal_id").select(
        "deal_id", "rolled_from", "depth", "deal_type"
    )


def _synthesize_and_export(
    tables: Tables,
    links: Sequence[Link],
    refinements: Refinements,
    work_dir: str | None,
    salt: str | None,
    inherited_columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Train, generate, mask, export and validate, then return all exported rows. Orphan foreign keys count as null."""
    spark = get_session(tables)
    settings = Settings(
        work_dir or scratch_dir(spark, "synthesis"),
        primary_keys={table: TRADING_KEYS[table] for table in tables},
        links=links,
        inherited_columns=inherited_columns or {},
        refinements=refinements,
        orphans_as_null=True,
    )
    synthesis = Synthesis(
        spark,
        settings,
        {table: empty_string_to_null(df) for table, df in tables.items()},
        salt,
    )
    synthesis.run(inspect=False)
    exported = synthesis.synthetic_tables()
    return union_tables({table: exported[table] for table in tables})


def synthesize_composite_links(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Export masked fixings and deals, where each deal has a nullable (series, date) foreign key to a fixing."""
    columns = {
        "desk_fixings": ["series_id", "fix_date", "rate"],
        "desk_deals": ["deal_id", "priced_series", "priced_on", "notional"],
    }
    refinements = Refinements(time_series=FIXING_SERIES)
    return _synthesize_and_export(
        read_columns(spark, data_dir, columns),
        [datasets.DEAL_FIXING],
        refinements,
        work_dir,
        salt,
    )


def synthesize_cyclic_links(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Export masked batches and deals with cyclic foreign keys. A batch's control deal usually belongs to it."""
    columns = {
        "desk_batches": ["batch_id", "feed", "control_deal_id"],
        "desk_deals": ["deal_id", "batch_id", "deal_type", "notional"],
    }
    links = [datasets.DEAL_BATCH, datasets.BATCH_CONTROL_DEAL]
    return _synthesize_and_export(
        read_columns(spark, data_dir, columns),
        links,
        Refinements(break_cycles=True),
        work_dir,
        salt,
    )


def synthesize_dealing_desk(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Synthesize, mask and export all three tables with all columns, all five foreign keys and every refinement."""
    refinements = Refinements(
        dependencies=True,
        order_rules=True,
        time_series=FIXING_SERIES,
        break_cycles=True,
    )
    tables = read_tables(spark, data_dir, datasets.TRADING_TABLES)
    return _synthesize_and_export(
        tables,
        datasets.TRADING_LINKS,
        refinements,
        work_dir,
        salt,
        INHERITED_DEAL_COLUMNS,
    )
