"""Time series model for tables keyed by an entity and a date, such as daily prices per series.

The copulas treat such a table as numbered child rows of a parent, so they determine each entity's row count. This
model then assigns dates to each entity's rows and generates its measures sequentially.

A series' start date and cadence are sampled from real series of similar length. Each date gap is sampled from real
gaps with the same cadence and starting weekday, which preserves weekends and weekly patterns. A measure is an AR(1)
process around the series' mean, whose shocks are sampled from the real data and scaled to the series' volatility.

An entity has at most one row per day, so the date range bounds its row count in any window or task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, FractionalType

from tabletwin.functions.draws import RandomDraws, draw_uniforms
from tabletwin.functions.sql import quoted
from tabletwin.functions.values import as_number, finite, from_number
from tabletwin.model.families import BANDS_PER_OCTAVE
from tabletwin.model.numeric import SECONDS_PER_DAY, NumericMarginal, fit_numeric
from tabletwin.model.reshaping import GeneratedTables, Reshaped
from tabletwin.operators.ordering import with_interval_indexes
from tabletwin.runtime import run_concurrently, for_each, materialize
from tabletwin.schema import Link

# Maps each table name to its entity column and date column.
TimeSeries = Mapping[str, Sequence[str]]

GROUPS = 32
CADENCES_PER_OCTAVE = 2
WEEK = 7
# A gap's context is encoded as weekday * WEEKDAY_STRIDE + cadence, so the nearest context has the same weekday.
WEEKDAY_STRIDE = 1_000
ROWS_PER_BATCH = 250_000
# Each series' random sequence is split into streams of this size, one per sampled quantity, indexed by row number.
RANDOM_STREAM_OFFSET = 1 << 32


@dataclass(frozen=True)
class Tally:
    """Observed ``counts`` of ``outcomes`` conditioned on ``contexts``, which are sorted in ascending order."""

    contexts: list[int]
    outcomes: list[list[int]]
    counts: list[int]

    @classmethod
    def of(cls, df: DataFrame, context_expr: str, *outcome_exprs: str) -> Tally:
        rows = sorted(
            df.groupBy(*map(F.expr, (context_expr, *outcome_exprs))).count().collect()
        )
        return cls(
            [row[0] for row in rows],
            [list(row[1:-1]) for row in rows],
            [row[-1] for row in rows],
        )

    def as_arrays(self) -> Tally:
        return Tally(*map(np.array, (self.contexts, self.outcomes, self.counts)))

    def draw(self, contexts: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample outcomes, returning one array row per outcome field. Unseen contexts fall back to the nearest one."""
        known_contexts, start_indexes = np.unique(self.contexts, return_index=True)
        cumulative_counts = np.append(0, np.cumsum(self.counts))
        context_bounds = cumulative_counts[np.append(start_indexes, len(self.counts))]
        nearest = np.searchsorted(
            (known_contexts[1:] + known_contexts[:-1]) / 2, contexts
        )
        positions = context_bounds[nearest] + np.floor(
            uniforms * np.diff(context_bounds)[nearest]
        )
        return np.asarray(self.outcomes)[
            np.searchsorted(cumulative_counts, positions, side="right") - 1
        ].T


def _group_marginal_cells(marginal: NumericMarginal) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent cells into at most ``GROUPS`` groups and return their minimum values and quantile bounds."""
    bounds = np.append(0, np.cumsum(marginal.counts)) / max(1, sum(marginal.counts))
    start_indexes = np.unique(np.floor(bounds[:-1] * GROUPS), return_index=True)[1]
    return np.array(marginal.lows)[start_indexes], np.append(bounds[start_indexes], 1)


def _sample_within_groups(
    marginal: NumericMarginal, groups: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Sample a value from each of ``groups`` using uniform ``draws``. Return zeros if the marginal is empty."""
    bounds = _group_marginal_cells(marginal)[1]
    return (
        marginal.quantiles(bounds[groups] + draws * np.diff(bounds)[groups])
        if marginal.counts
        else 0.0 * draws
    )


class _SeriesLayout:
    """Row indexes for series of the given ``lengths``, concatenated into one flat array."""

    def __init__(self, seeds: np.ndarray, lengths: np.ndarray) -> None:
        self.seeds, self.lengths = seeds, lengths
        self.bands = np.floor(BANDS_PER_OCTAVE * np.log2(lengths + 0.5))
        self.firsts = np.cumsum(lengths) - lengths
        self.series = np.repeat(np.arange(len(lengths)), lengths)
        self.numbers = np.arange(len(self.series)) - self.firsts[self.series]

    def per_series(self, stream: int) -> np.ndarray:
        return draw_uniforms(self.seeds, stream * RANDOM_STREAM_OFFSET)

    def per_line(self, stream: int) -> np.ndarray:
        return draw_uniforms(
            self.seeds[self.series], stream * RANDOM_STREAM_OFFSET + self.numbers
        )

    def steps(self) -> Iterator[np.ndarray]:
        """Iterate over row indexes by time step: every series' second row, then every third row, and so on."""
        sort_order = np.argsort(self.numbers, kind="stable")
        return iter(np.split(sort_order, np.cumsum(np.bincount(self.numbers))[:-1])[1:])


@dataclass(frozen=True)
class Calendar:
    """Model of series start dates and the gaps between consecutive dates.

    Attributes:
        firsts: Distribution of series start dates.
        last_day: Latest date in the real data, in days since the Unix epoch.
        openings: Counts of cadence, start date group and start weekday, conditioned on length band.
        gaps: Counts of days until the next date, conditioned on weekday and cadence.
    """

    firsts: NumericMarginal
    last_day: int
    openings: Tally
    gaps: Tally

    def days(self, layout: _SeriesLayout) -> np.ndarray:
        """Sample epoch days. Series that overrun ``last_day`` shift back by weeks, or else have their tail compressed."""
        cadence, group, weekday = self.openings.draw(layout.bands, layout.per_series(0))
        first_day = round(self.firsts.lows[0] / SECONDS_PER_DAY)
        start = np.rint(
            _sample_within_groups(self.firsts, group, layout.per_series(1))
            / SECONDS_PER_DAY
        ).astype(np.int64)
        start += (weekday - start + WEEK // 2) % WEEK - WEEK // 2
        start += WEEK * (start < first_day)
        days = start[layout.series]
        uniforms = layout.per_line(2)
        gaps = self.gaps.as_arrays()
        for indexes in layout.steps():
            context = (
                days[indexes - 1] % WEEK * WEEKDAY_STRIDE
                + cadence[layout.series[indexes]]
            )
            days[indexes] = days[indexes - 1] + gaps.draw(context, uniforms[indexes])[0]
        overrun = days[layout.firsts + layout.lengths - 1] - self.last_day
        shift_weeks = np.clip(-(-overrun // WEEK), 0, (start - first_day) // WEEK)
        latest_allowed = self.last_day - (
            layout.lengths[layout.series] - 1 - layout.numbers
        )
        return np.minimum(days - WEEK * shift_weeks[layout.series], latest_allowed)


@dataclass(frozen=True)
class Walk:
    """AR(1) model of one measure within a series.

    Attributes:
        column: Name of the measure column.
        values: Distribution of the real values.
        levels: Distribution of per-series means.
        scales: Distribution of per-series root mean squares of first differences.
        traits: Counts of level group and scale group, conditioned on length band.
        shocks: Distribution of first differences, normalized by their series' scale.
        memory: Autoregressive coefficient applied to the deviation from the level; 1 for a random walk.
    """

    column: str
    values: NumericMarginal
    levels: NumericMarginal
    scales: NumericMarginal
    traits: Tally
    shocks: NumericMarginal
    memory: float

    def draw(self, layout: _SeriesLayout, stream: int) -> np.ndarray:
        """Sample a value per row, with NaN for nulls. Uses five random streams starting at ``stream``."""
        if not self.values.counts:
            return np.full(len(layout.series), np.nan)
        level, scale = self.traits.draw(layout.bands, layout.per_series(stream))
        level = _sample_within_groups(self.levels, level, layout.per_series(stream + 1))
        scale = _sample_within_groups(
            self.scales, scale, layout.per_series(stream + 2)
        ) * math.sqrt((1 + self.memory) / 2)
        path = scale[layout.series] * (
            self.shocks.quantiles(layout.per_line(stream + 3))
            if self.shocks.counts
            else 0
        )
        for indexes in layout.steps():
            path[indexes] += self.memory * path[indexes - 1]
        path += (level - np.add.reduceat(path, layout.firsts) / layout.lengths)[
            layout.series
        ]
        return np.where(
            layout.per_line(stream + 4) < self.values.null_rate,
            np.nan,
            self.values.nearest(path),
        )


@dataclass(frozen=True)
class SeriesModel:
    """Model of the dates and measures of one time series table."""

    table: str
    entity: str
    date: str
    calendar: Calendar
    walks: list[Walk]
    types: list[str]

    def restore(self, generated: GeneratedTables) -> DataFrame:
        """Replace the row numbers in the date column with dates, and add the measure columns."""
        df = materialize(generated.tables[self.table].rows)
        entity = quoted(self.entity)
        calendar, walks = self.calendar, self.walks

        def generate_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                split_indexes = (
                    np.flatnonzero(
                        np.diff(np.cumsum(batch["length"]) // ROWS_PER_BATCH)
                    )
                    + 1
                )
                for chunk in map(
                    batch.take, np.split(np.arange(len(batch)), split_indexes)
                ):
                    layout = _SeriesLayout(
                        chunk["seed"].to_numpy().view(np.uint64),
                        chunk["length"].to_numpy(),
                    )
                    keys = [
                        chunk["_entity"].take(layout.series),
                        layout.numbers + 1,
                        calendar.days(layout),
                    ]
                    measures = [
                        walk.draw(layout, 3 + 5 * n) for n, walk in enumerate(walks)
                    ]
                    yield pa.record_batch(
                        [*keys, *measures], ["_entity", "_line", "_day", *names]
                    )

        names = [f"_measure_{n}" for n in range(len(walks))]
        draw = RandomDraws(generated.seed, self.table, "_entity")
        series = df.groupBy(F.expr(f"{entity} AS _entity")).agg(
            F.expr("count(*) AS length")
        )
        key_fields = [
            f"_entity {dict(series.dtypes)['_entity']}",
            "_line bigint",
            "_day bigint",
        ]
        sampled = series.withColumn("seed", F.expr(draw.bits("series"))).mapInArrow(
            generate_rows, ", ".join(key_fields + [f"{name} double" for name in names])
        )
        exprs = {self.date: "date_from_unix_date(int(_day))"}
        exprs |= {
            w.column: f"CAST(nanvl({name}, NULL) AS {dtype})"
            for w, name, dtype in zip(walks, names, self.types)
        }
        joined = df.join(
            sampled.hint("merge"),
            F.expr(f"{entity} = _entity AND {quoted(self.date)} = _line"),
        )
        return joined.withColumns(
            {column: F.expr(sql) for column, sql in exprs.items()}
        ).drop(*sampled.columns)


def _with_step_features(
    df: DataFrame, entity: str, date: str, measures: Sequence[str]
) -> DataFrame:
    """Compute series-level statistics and lag features for each row. ``gap`` is null for a series' first row."""
    lag_window = "OVER (PARTITION BY entity ORDER BY day)"
    full_window = "OVER (PARTITION BY entity ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"

    def per_measure(*templates: str) -> list[str]:
        return [
            template.replace("#", str(n))
            for n in range(len(measures))
            for template in templates
        ]

    value_exprs = (
        f"{as_number(df.schema[column])} AS value_{n}"
        for n, column in enumerate(measures)
    )
    mean_gap = f"try_divide(max(day) {full_window} - min(day) {full_window}, count(*) {full_window} - 1)"
    return (
        df.selectExpr(
            f"{quoted(entity)} AS entity", f"{quoted(date)} AS date", *value_exprs
        )
        .selectExpr("*", "unix_date(date) AS day")
        .selectExpr(
            "*",
            f"day - lag(day) {lag_window} AS gap",
            f"floor({BANDS_PER_OCTAVE} * log2(count(*) {full_window} + 0.5D)) AS band",
            f"int(rint({CADENCES_PER_OCTAVE} * log2(coalesce({mean_gap}, 1)))) AS cadence",
            *per_measure(
                f"avg(value_#) {full_window} AS level_#",
                f"value_# - lag(value_#) {lag_window} AS change_#",
            ),
        )
        .selectExpr(
            "*",
            *per_measure(f"sqrt(avg(change_# * change_#) {full_window}) AS scale_#"),
        )
        .selectExpr(
            "*", *per_measure("nanvl(try_divide(change_#, scale_#), NULL) AS shock_#")
        )
        .selectExpr(
            "*",
            *per_measure(
                f"CAST(shock_# * lag(shock_#) {lag_window} AS DECIMAL(18, 6)) AS echo_#"
            ),
        )
    )


def fit_series(
    df: DataFrame, table: str, entity: str, date: str, measures: Sequence[str]
) -> SeriesModel:
    """Fit a series model to ``df``, whose (``entity``, ``date``) key must be non-null and unique."""
    spark = df.sparkSession
    steps = materialize(_with_step_features(df, entity, date, measures))
    frames = {"steps": steps, "series": steps.filter("gap IS NULL")}
    features = [
        ("steps", "value"),
        ("series", "level"),
        ("series", "scale"),
        ("steps", "shock"),
    ]
    columns = [
        ("series", "date"),
        *(
            (frame, f"{name}_{n}")
            for n in range(len(measures))
            for frame, name in features
        ),
    ]
    autocorrelations = (
        f"struct(double(avg(echo_{n})), count(echo_{n}))" for n in range(len(measures))
    )
    gap_context = f"pmod(day - gap, {WEEK}) * {WEEKDAY_STRIDE} + cadence"
    marginals, gaps, (last_day, *autocorrelations) = run_concurrently(
        spark,
        lambda: {
            column: marginal
            for (_, column), marginal in fit_numeric(frames, columns).items()
        },
        lambda: Tally.of(steps.filter("gap IS NOT NULL"), gap_context, "gap"),
        steps.selectExpr("coalesce(max(day), 0)", *autocorrelations).first,
    )
    series_columns = [column for frame, column in columns if frame == "series"]
    bins = {
        f"{name}_group": (
            _group_marginal_cells(marginals[name])[0],
            as_number(steps.schema[name]),
        )
        for name in series_columns
    }

    def count_by_band(series: DataFrame, *outcome_exprs: str) -> Tally:
        return Tally.of(with_interval_indexes(series, bins), "band", *outcome_exprs)

    def fit_walk(n: int) -> Walk:
        values, levels, scales, shocks = (
            marginals[f"{name}_{n}"] for _, name in features
        )
        groups = count_by_band(
            frames["series"].filter(f"level_{n} IS NOT NULL"),
            f"level_{n}_group",
            f"scale_{n}_group",
        )
        # First differences have lag-1 autocorrelation (phi - 1) / 2. Assume a random walk unless it is clearly negative.
        autocorrelation, pair_count = autocorrelations[n]
        phi = (
            float(np.clip(1 + 2 * (autocorrelation + 3 / math.sqrt(pair_count)), 0, 1))
            if pair_count
            else 1.0
        )
        return Walk(measures[n], values, levels, scales, groups, shocks, phi)

    start_counts, walks = run_concurrently(
        spark,
        lambda: count_by_band(
            frames["series"], "cadence", "date_group", f"pmod(day, {WEEK})"
        ),
        lambda: list(for_each(spark, range(len(measures)), fit_walk).values()),
    )
    types = [df.schema[column].dataType.simpleString() for column in measures]
    return SeriesModel(
        table,
        entity,
        date,
        Calendar(marginals["date"], last_day, start_counts, gaps),
        walks,
        types,
    )


def extract_time_series(dataset: Reshaped, time_series: TimeSeries) -> Reshaped:
    """Fit a series model for each configured table, using its fractional non-key columns as measures.

    Rows with a null entity or date are dropped. The rest are deduplicated by entity and date, taking each column's
    maximum. If the entity column is not a foreign key, a hidden parent table is created for it.
    """
    for table, (entity, date) in time_series.items():
        df, schema = dataset.tables[table], dataset.schema
        entity_links = [
            link for link in schema.links_from(table) if link.child_key == entity
        ]
        parent_keys = {link.parent_key for link in schema.links_to(table)}
        if df.schema[date].dataType != DateType() or date in {
            *parent_keys,
            *(x.child_key for x in schema.links_from(table)),
        }:
            raise ValueError(
                f"The time of a series must be a date, and no end of a link by itself: {table}.{date}"
            )
        ids, value_fields = schema.id_columns(table), [
            field for field in df.schema if field.name not in (entity, date)
        ]
        grouped = df.dropna(subset=[quoted(entity), quoted(date)]).groupBy(
            quoted(entity), quoted(date)
        )
        max_exprs = (
            F.expr(f"max({finite(field)}) AS {quoted(field.name)}")
            for field in value_fields
        )
        deduped = materialize(
            grouped.agg(F.count("*"), *max_exprs).select(*map(quoted, df.columns))
        )
        measures = [
            f.name
            for f in value_fields
            if isinstance(f.dataType, FractionalType) and f.name not in ids
        ]
        tables = {
            table: deduped.drop(*measures).withColumn(
                date, F.unix_date(quoted(date)).cast("long")
            )
        }
        links = list(schema.links)
        hidden_table = f"{table}/{entity}"
        if not entity_links:
            tables[hidden_table] = deduped.select(quoted(entity)).distinct()
            links.insert(0, Link(table, entity, hidden_table, entity))
        dataset = dataset.rewritten(
            [fit_series(deduped, table, entity, date, measures)],
            tables,
            {table: (entity, date)},
            links,
        )
        if len(key := schema.primary_keys[table]) == 1 and key[0] not in (entity, date):
            dataset = dataset.keeping_unique(table, *key)
    return dataset
