"""Marginal distributions of numeric, date and timestamp columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.sql import double_array, double_literal, long_array
from tabletwin.functions.values import as_number, is_ordered, get_column_role
from tabletwin.model import scores
from tabletwin.operators.melting import ColumnName, label_columns, melt
from tabletwin.operators.ordering import running_totals, with_interval_indexes
from tabletwin.schema import Tables

BINS_PER_OCTAVE = 128
MIN_OCTAVE = -1_075
REFINED_BINS = 2_048
MIN_SPLIT = 32
# Approximate maximum fraction of a column in a cell with multiple distinct values. This bounds the CDF error.
MAX_CELL_SHARE = 1 / 128
CELLS_PER_SCORE = 8
MAX_UNMERGED_CELLS = 256
MAX_PRESERVED_GAPS = 16
SECONDS_PER_DAY = 86_400
# Candidate step sizes for a column's values, each a multiple of the next: whole days, then powers of ten.
QUANTIZATION_STEPS = (
    Fraction(SECONDS_PER_DAY),
    *(Fraction(10) ** power for power in range(2, -7, -1)),
)


@dataclass(frozen=True)
class NumericMarginal:
    """A histogram of a few hundred cells, each with its minimum, maximum and row count.

    Frequent values get their own cell. All values are multiples of ``step``, a fraction such as '1/100';
    ``step`` is None if the values are not quantized.
    """

    rows: int
    lows: list[float]
    highs: list[float]
    counts: list[int]
    step: str | None

    @property
    def null_rate(self) -> float:
        return (self.rows - sum(self.counts)) / max(1, self.rows)

    def score(self, value_column: str, cell_index: str) -> str:
        """Return SQL for the integer normal score of ``value_column``, given its ``cell_index``. Preserves nulls."""
        return f"CAST(IF({value_column} IS NULL, NULL, get({long_array(scores.integer_scores(self.counts))}, {cell_index})) AS INT)"

    def quantiles(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the quantiles at ``probabilities``, rounded to ``step`` and clipped to their cell's bounds."""
        counts = np.array(self.counts, float)
        ranks = probabilities * counts.sum()
        cumulative_counts = np.cumsum(counts)
        cell_index = np.searchsorted(cumulative_counts[:-1], ranks, side="right")
        low = np.take(self.lows, cell_index)
        high = np.take(self.highs, cell_index)
        cell_fraction = 1 - (cumulative_counts[cell_index] - ranks) / counts[cell_index]
        if self.step is None:
            return np.clip(low + cell_fraction * (high - low), low, high)
        step = Fraction(self.step)
        steps = np.rint(
            (low + cell_fraction * (high - low + float(step))) / float(step) - 0.5
        )
        return np.clip(steps * step.numerator / step.denominator, low, high) + 0.0

    def nearest(self, values: np.ndarray) -> np.ndarray:
        """Round ``values`` to ``step`` and clip them to the observed range."""
        if self.step is not None:
            step = Fraction(self.step)
            values = np.rint(values / float(step)) * step.numerator / step.denominator
        return np.clip(values, self.lows[0], self.highs[-1]) + 0.0


def ordered_columns(tables: Tables) -> list[ColumnName]:
    return [
        (table, field.name)
        for table, df in tables.items()
        for field in df.schema
        if is_ordered(field.dataType)
    ]


def fit_numeric(
    tables: Tables, columns: Sequence[ColumnName]
) -> dict[ColumnName, NumericMarginal]:
    """Fit all ``columns`` together, usually in one scan that shuffles only bin counts.

    The first scan bins numbers logarithmically and datetimes by day. Each subsequent scan splits the bins that are
    still oversized. Unlike a quantile sketch, this gives the same result regardless of row order.
    """
    if not columns:
        return {}
    values_df = melt(
        tables,
        columns,
        value=as_number,
        is_time=lambda field: get_column_role(field.dataType) == "datetime",
    )
    day_bin = f"floor(value / {SECONDS_PER_DAY})"
    log_bin = f"int(sign(value)) * floor((log2(abs(value)) - {MIN_OCTAVE}) * {BINS_PER_OCTAVE})"
    bin_expr = (
        f"CASE WHEN is_time THEN {day_bin} WHEN value = 0 THEN 0 ELSE {log_bin} END"
    )
    histograms = dict(zip(columns, _count_bins(values_df, bin_expr, len(columns))))
    row_counts = {
        column: int(histogram["rows"].sum()) for column, histogram in histograms.items()
    }
    cells = {column: histogram.dropna() for column, histogram in histograms.items()}
    while cells_to_split := {
        column: oversized
        for column, histogram in cells.items()
        if len(oversized := _find_oversized_cells(histogram))
    }:
        values_df = melt(tables, list(cells_to_split), value=as_number)
        for column, histogram in zip(
            cells_to_split, _split_bins(values_df, list(cells_to_split.values()))
        ):
            unchanged_cells = cells[column].drop(cells_to_split[column].index)
            cells[column] = pd.concat([unchanged_cells, histogram]).sort_values(
                "low", ignore_index=True
            )
    return {
        column: _build_marginal(row_counts[column], histogram)
        for column, histogram in cells.items()
    }


def _count_bins(
    values_df: DataFrame, bin_expr: str, num_columns: int
) -> list[pd.DataFrame]:
    """Collect each column's per-bin min, max, row count and coarsest step. Fixed bins bound the result size."""
    rounded_exprs = (
        f"rint(value / {double_literal(step)}) * {step.numerator} / {step.denominator}"
        for step in QUANTIZATION_STEPS
    )
    step_cases = " ".join(
        f"WHEN {rounded} = value THEN {i}" for i, rounded in enumerate(rounded_exprs)
    )
    stats_df = values_df.groupBy("subject", F.expr(f"{bin_expr} AS bin")).agg(
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("count(*) AS rows"),
        F.expr(f"max(CASE {step_cases} ELSE {len(QUANTIZATION_STEPS)} END) AS step"),
    )
    stats_pdf = stats_df.drop("bin").toArrow().to_pandas().sort_values("low")
    return [
        stats_pdf[stats_pdf["subject"] == i].reset_index(drop=True)
        for i in range(num_columns)
    ]


def _find_oversized_cells(cells: pd.DataFrame) -> pd.DataFrame:
    share = cells["rows"] / cells["rows"].sum()
    return cells.assign(share=share)[
        (share > MAX_CELL_SHARE) & (cells["low"] < cells["high"])
    ]


def _split_bins(
    values_df: DataFrame, oversized_cells: Sequence[pd.DataFrame]
) -> list[pd.DataFrame]:
    """Split each column's ``oversized_cells`` into equal-width bins and recount. Cells with more rows get more bins."""
    offsets = long_array(np.cumsum([0, *map(len, oversized_cells)]))
    lookups = {
        f"cell_{i}": (cells["low"], "value") for i, cells in enumerate(oversized_cells)
    }
    all_cells = pd.concat(oversized_cells)
    low, high = (f"{double_array(all_cells[bound])}[cell]" for bound in ("low", "high"))
    split_counts = double_array(
        np.maximum(MIN_SPLIT, np.ceil(all_cells["share"] * REFINED_BINS))
    )
    cell_cases = " ".join(f"WHEN {i} THEN {name}" for i, name in enumerate(lookups))
    indexed_df = with_interval_indexes(values_df, lookups)
    indexed_df = indexed_df.withColumn(
        "cell", F.expr(f"int({offsets}[subject]) + CASE subject {cell_cases} END")
    )
    bin_expr = f"cell * {2 * REFINED_BINS} + floor((value - {low}) / ({high} - {low}) * {split_counts}[cell])"
    binned_df = indexed_df.selectExpr(
        "subject", f"IF(value BETWEEN {low} AND {high}, value, NULL) AS value", "cell"
    )
    return [
        histogram.dropna()
        for histogram in _count_bins(binned_df, bin_expr, len(oversized_cells))
    ]


def _build_marginal(row_count: int, cells: pd.DataFrame) -> NumericMarginal:
    """Merge adjacent cells, keeping finer tails and preserving the widest gaps to avoid distorting means."""
    if len(cells) > MAX_UNMERGED_CELLS:
        share = cells["rows"] / cells["rows"].sum()
        scaled_cdf = (share.cumsum() - share / 2) / MAX_CELL_SHARE
        bucket = np.floor(
            scaled_cdf + CELLS_PER_SCORE * scores.midpoint_scores(cells["rows"])
        )
        is_large = share > MAX_CELL_SHARE / 2
        starts_group = (
            (bucket.diff() != 0)
            | is_large
            | is_large.shift(fill_value=True)
            | (np.sign(cells["low"]).diff() != 0)
        )
        starts_group |= (cells["low"] - cells["high"].shift()).rank(
            method="max", ascending=False
        ) <= MAX_PRESERVED_GAPS
        cells = cells.groupby(starts_group.cumsum()).agg(
            {"low": "min", "high": "max", "rows": "sum", "step": "max"}
        )
    step_index = max(cells["step"].tolist(), default=len(QUANTIZATION_STEPS))
    lows, highs, counts = (cells[column].tolist() for column in ("low", "high", "rows"))
    return NumericMarginal(
        row_count,
        lows,
        highs,
        counts,
        (
            str(QUANTIZATION_STEPS[step_index])
            if step_index < len(QUANTIZATION_STEPS)
            else None
        ),
    )


def exact_percentiles(tables: Tables, columns: Sequence[ColumnName]) -> DataFrame:
    """Compute each column's ``null_rate`` and its interpolated ``quantile`` at every integer ``percent``.

    Distinct values are ranked across the cluster, then filtered to the 202 positions needed for interpolation.
    """
    counts_df = (
        melt(tables, columns, value=as_number).groupBy("subject", "value").count()
    )
    weighted_df = counts_df.selectExpr(
        "subject", "value", "IF(value IS NULL, 0, count) AS filled", "count AS rows"
    )
    ranked_df = running_totals(
        weighted_df, ["value"], ["filled", "rows"], by=["subject"]
    )
    # Positions are scaled by 100. A value is used for each percentile whose position is within 1 of its rank range.
    max_rank = "greatest(filled_total - 1, 1)"
    first_percent = (
        f"IF(filled_before = 0, 0, (100 * (filled_before - 1)) DIV {max_rank} + 1)"
    )
    last_percent = f"IF(filled_before + filled = filled_total, 100, (100 * (filled_before + filled) - 1) DIV {max_rank})"
    fraction = "((filled_total - 1) * percent % 100) / 100"
    return (
        ranked_df.where(f"filled > 0 AND {first_percent} <= {last_percent}")
        .selectExpr(
            "*", f"explode(sequence({first_percent}, {last_percent})) AS percent"
        )
        .groupBy("subject", "percent", "filled_total", "rows_total")
        .agg(F.expr("min(value) AS below"), F.expr("max(value) AS above"))
        .selectExpr(
            *label_columns(columns, "table_name", "column_name"),
            "CAST(percent AS INT) AS percent",
            f"least(above, below + (above - below) * ({fraction})) AS quantile",
            "(rows_total - filled_total) / rows_total AS null_rate",
        )
    )


def approx_percentiles(
    tables: Tables, columns: Sequence[ColumnName], rank_error: float = 0.001
) -> DataFrame:
    """Return an observed value within ``rank_error`` of each integer ``percent`` per column. Min and max are exact."""
    inner_percentiles = f"percentile_approx(value, {double_array(np.arange(1, 100) / 100)}, {round(2 / rank_error)})"
    return (
        melt(tables, columns, value=as_number)
        .dropna()
        .groupBy("subject")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr(
                f"concat(array(min(value)), {inner_percentiles}, array(max(value))) AS grid"
            ),
        )
        .selectExpr("subject", "value_count", "posexplode(grid) AS (percent, quantile)")
        .selectExpr(
            *label_columns(columns, "table_name", "column_name"),
            "percent",
            "value_count",
            "quantile",
        )
    )
