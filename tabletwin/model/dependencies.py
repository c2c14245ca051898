"""Model how column values and nulls depend on the categorical columns of the same row.

A copula only captures monotonic association. It can't express that a category in the middle of the ordering has much
higher amounts, that a code determines a name, or that a column is null for exactly one type. A Bayesian network is
layered on top of it to cover these cases.

Every variable has a discrete *state*: either null or its category. All non-null numeric values share one state, as
do the rare categories of a high-cardinality column. States are connected by a Chow-Liu tree, the maximum spanning
tree over mutual information (Chow and Liu, 1968), with numeric and temporal values attached as leaves. Parents are
then added greedily to each node for as long as they provide more information about it.

Sampling uses quantile mapping within each *context*, or combination of parent states: a generated row keeps its rank
in its context and gets the value at that rank among the real rows in the same context. This has no effect where the
copula already fits. Elsewhere, the part of a numeric value explained by the categories no longer correlates with
other tables.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.draws import draw_uniforms
from tabletwin.functions.sql import long_array, explode_records
from tabletwin.functions.values import as_number
from tabletwin.model import categorical, copula, scores
from tabletwin.model.categorical import CategoryMarginal
from tabletwin.model.copula import Variable
from tabletwin.model.numeric import NumericMarginal
from tabletwin.operators.exposure import MIN_VALUE_FREQUENCY
from tabletwin.operators.ordering import with_interval_indexes
from tabletwin.runtime import for_each, materialize, spread

MAX_PARENTS = 4
MAX_CONTEXTS = 512
# A parent's likelihood gain must exceed chance by this many standard deviations, plus a minimum gain per row.
SIGNIFICANCE = 3.0
MIN_NATS_PER_ROW = 1e-5
# A pair whose mutual information reaches this fraction of the smaller entropy is linked regardless of sample size.
STRONG_SHARE = 0.5
# Numeric values are binned by normal score to measure dependence.
GROUP_EDGES = np.linspace(-2.4, 2.4, 9)
# A context is encoded with one digit (state + 1) per parent, so fewer parents give a shorter code.
STATE_RADIX = categorical.MAX_INLINE_CATEGORIES + 2
# In a high-cardinality column, a category needs this fraction of the rows to get its own state.
MIN_STATE_SHARE = 1e-3
RANK_BINS = 256
EDGE_ROWS = 1e-3
BATCHES_PER_COUNT = 16
SIMULATED_ROWS = 20_000
CORRECTION_ITERATIONS = 5
CORRECTION_GAIN = 1.5

Marginal = NumericMarginal | CategoryMarginal


@dataclass(frozen=True)
class Conditional:
    """The distribution of a variable's state, or else of its numbers, in each context of its parents' states.

    Attributes:
        variable: The variable's place in its table.
        of_state: Whether this decides the category and whether there is a value, rather than which number it is.
        parents: The variables that it depends on, the most telling first.
        contexts: The ascending real contexts of all the parents, of all but the last, and so on down to none.
        rows: The real rows of each context.
        filled: Those of them that have a value.
        cells: The histograms of all contexts, end to end.
    """

    variable: int
    of_state: bool
    parents: list[int]
    contexts: list[int]
    rows: list[int]
    filled: list[int]
    cells: NumericMarginal

    def context_of(self, states: Iterable[np.ndarray]) -> np.ndarray:
        """Return, for each row, the index of the longest known context that is a prefix of its parent ``states``."""
        known_codes = np.array(self.contexts)
        matches = 0
        code = 0
        for digit, state in enumerate(states):
            code = code + (state + 1) * STATE_RADIX**digit
            index = np.searchsorted(known_codes[:-1], code)
            matches = np.where(known_codes[index] == code, index, matches)
        return matches

    def quantiles(self, contexts: np.ndarray, probs: np.ndarray) -> np.ndarray:
        counts = np.array(self.filled)
        offsets = np.clip(
            probs * counts[contexts], EDGE_ROWS, counts[contexts] - EDGE_ROWS
        )
        return self.cells.quantiles(
            ((np.cumsum(counts) - counts)[contexts] + offsets) / counts.sum()
        )


class Network(NamedTuple):
    """A table's marginals, plus the topologically ordered conditionals that override some of them.

    ``bounds`` splits each marginal's quantiles into non-null states. It is empty for a variable with only one.
    """

    marginals: list[Marginal]
    conditionals: list[Conditional]
    bounds: list[list[int]]

    def draw(
        self,
        probs: np.ndarray,
        null_draws: np.ndarray,
        filled: np.ndarray,
        rankings: Mapping[int, np.ndarray],
    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Map ``probs`` to values per variable and row, with NaN where ``null_draws`` is not below ``filled``.

        ``filled`` holds the non-null rates. Each conditional ranks rows within their context using its entry in
        ``rankings``, a per-context histogram of ``probs`` over all generated rows. If an entry is missing and the
        parents are resolved, this batch's partial histogram is also returned. The values are final once no
        histograms are returned.
        """
        values = np.zeros(probs.shape)
        has_value = null_draws < filled
        for i, marginal in enumerate(self.marginals):
            if marginal.counts:
                values[i] = marginal.quantiles(probs[i])
            else:
                has_value[i] = False

        def get_state(i: int) -> np.ndarray:
            return has_value[i] * (
                1 + np.searchsorted(self.bounds[i][1:-1], values[i], side="right")
            )

        unresolved, histograms = set(), {}
        for node_id, node in enumerate(self.conditionals):
            i = node.variable
            if not unresolved.isdisjoint([i, *node.parents]):
                unresolved |= {i} if node.of_state else set()
                continue
            contexts = node.context_of(map(get_state, node.parents))
            if node.of_state:
                has_value[i] = (
                    null_draws[i] < np.divide(node.filled, node.rows)[contexts]
                )
                if self.aspect(node) == "nulls":
                    continue
            contexts = contexts[has_value[i]]
            positions = _rank_bin_positions(probs[i, has_value[i]])
            if node_id in rankings:
                values[i, has_value[i]] = node.quantiles(
                    contexts, _conditional_ranks(rankings[node_id], contexts, positions)
                )
            else:
                bins = np.bincount(
                    contexts * RANK_BINS + positions.astype(int),
                    minlength=len(node.contexts) * RANK_BINS,
                )
                histograms[node_id] = bins.reshape(-1, RANK_BINS)
                unresolved |= {i} if node.of_state else set()
        return np.where(has_value, values, np.nan), histograms

    def aspect(self, node: Conditional) -> str:
        """Return what a conditional models: 'category', 'nulls' or 'numbers'."""
        if not node.of_state:
            return "numbers"
        return "category" if self.bounds[node.variable] else "nulls"

    def next_to_rank(self, rankings: Mapping[int, np.ndarray]) -> dict[int, np.ndarray]:
        """Return an empty histogram for each conditional whose ranking :meth:`draw` needs next."""
        return self.draw(*np.empty((3, len(self.marginals), 0)), rankings)[1]


def corrected_covariance(
    network: Network, covariance: np.ndarray, real_correlation: np.ndarray
) -> np.ndarray:
    """Adjust the copula ``covariance`` to exclude the numeric correlation that the network already induces.

    Each iteration simulates rows and shifts every entry in proportion to the real minus the simulated correlation.
    """
    marginals = network.marginals
    numeric_ids = [
        i
        for i, marginal in enumerate(marginals)
        if isinstance(marginal, NumericMarginal)
    ]
    if len(numeric_ids) < 2 or all(node.of_state for node in network.conditionals):
        return covariance
    dim = len(marginals)
    covariance = covariance.copy()
    pairs = np.ix_(numeric_ids, numeric_ids)
    draws = draw_uniforms(
        np.arange(SIMULATED_ROWS, dtype=np.uint64), np.arange(2 * dim)[:, None]
    )
    normals = scores.normal_quantile(draws[:dim])
    non_null_rates = np.array([[1 - m.null_rate] for m in marginals])
    for _ in range(CORRECTION_ITERATIONS):
        probs = scores.normal_cdf(
            copula.covariance_factor(covariance[:dim, :dim]) @ normals
        )
        rankings = {}
        pending = True
        while pending:
            values, pending = network.draw(probs, draws[dim:], non_null_rates, rankings)
            rankings |= pending
        simulated = (
            pd.DataFrame(
                {i: _normal_scores(marginals[i], values[i]) for i in numeric_ids}
            )
            .corr()
            .to_numpy()
        )
        covariance[pairs] += CORRECTION_GAIN * np.nan_to_num(
            real_correlation[pairs] - simulated
        )
        covariance[:dim, :dim] = copula.nearest_correlation(covariance[:dim, :dim])
    return covariance


def _normal_scores(marginal: NumericMarginal, values: np.ndarray) -> np.ndarray:
    bins = np.searchsorted([*marginal.lows, np.inf], values, side="right") - 1
    return np.append(scores.midpoint_scores(marginal.counts), np.nan)[bins]


def _rank_bin_positions(probs: np.ndarray) -> np.ndarray:
    """Map probabilities to a 0 to ``RANK_BINS`` scale that is finer in the tails, where rare contexts concentrate."""
    return (
        0.5
        + np.arctan(scores.normal_quantile(probs.clip(1e-12, 1 - 1e-12)) / 2) / np.pi
    ) * RANK_BINS


def _conditional_ranks(
    histograms: np.ndarray, contexts: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    cumulative = histograms.cumsum(axis=1)
    bins = positions.astype(int)
    rows_below = (
        cumulative[contexts, bins] - (bins + 1 - positions) * histograms[contexts, bins]
    )
    return rows_below / np.maximum(cumulative[contexts, -1], 1)


class _ContingencyTable(NamedTuple):
    """A contingency table summary. Only the cell count and the sum of n log n are collected to the driver."""

    cells: int
    log_sum: float


class _LikelihoodRatioTests:
    """Likelihood-ratio tests of independence between the integer columns of ``codes_df``."""

    def __init__(self, codes_df: DataFrame, rows: int) -> None:
        self._codes, self._rows = codes_df, rows
        self._tables = {frozenset(): _ContingencyTable(1, rows * math.log(rows))}

    def measure(self, tests: Iterable[tuple[str, str, Collection[str]]]) -> None:
        """Compute and cache, in one pass, the contingency tables needed for each ``(a, b, given)`` test."""
        required = {
            frozenset([*given, *extra])
            for a, b, given in tests
            for extra in ([], [a], [b], [a, b])
        }
        subsets = sorted(map(sorted, required - self._tables.keys()))
        if not subsets:
            return

        def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in map(pa.concat_batches, batched(batches, BATCHES_PER_COUNT)):
                codes = {
                    name: batch[name].to_numpy().astype(np.int64)
                    for name in batch.schema.names
                }
                keys = (
                    sum(
                        codes[name] * STATE_RADIX**digit
                        for digit, name in enumerate(names)
                    )
                    for names in subsets
                )
                cells, counts = zip(
                    *(np.unique(key, return_counts=True) for key in keys)
                )
                subset_ids = np.repeat(np.arange(len(subsets)), list(map(len, cells)))
                yield pa.record_batch(
                    {
                        "subject": subset_ids,
                        "cell": np.hstack(cells),
                        "rows": np.hstack(counts),
                    }
                )

        partial_counts_df = self._codes.mapInArrow(
            count_cells, "subject bigint, cell bigint, rows bigint"
        )
        cells_df = partial_counts_df.groupBy("subject", "cell").agg(
            F.expr("sum(rows) AS rows")
        )
        stats_df = cells_df.groupBy("subject").agg(
            F.count("*"), F.expr("sum(CAST(rows * ln(rows) AS DECIMAL(28, 4)))")
        )
        self._tables |= {
            frozenset(subsets[i]): _ContingencyTable(size, float(total))
            for i, size, total in stats_df.collect()
        }

    def table(self, *columns: str) -> _ContingencyTable:
        return self._tables[frozenset(columns)]

    def information(self, a: str, b: str, given: Collection[str] = ()) -> float:
        """Return the conditional mutual information of two columns, summed over all rows."""
        joint, a_only, b_only, baseline = (
            self.table(*given, *extra).log_sum for extra in ([a, b], [a], [b], [])
        )
        return joint + baseline - a_only - b_only

    def surplus(self, a: str, b: str, given: Collection[str]) -> float:
        """Return the margin by which the G statistic (twice the information) exceeds the significance threshold."""
        num_contexts = self.table(*given).cells
        dof = (
            math.prod(
                self.table(*given, column).cells - num_contexts for column in (a, b)
            )
            / num_contexts
        )
        critical_value = dof + SIGNIFICANCE * (1 + math.sqrt(2 * dof))
        return (
            2 * (self.information(a, b, given) - MIN_NATS_PER_ROW * self._rows)
            - critical_value
        )

    def are_linked(self, a: str, b: str) -> bool:
        entropy = min(self.information(a, a), self.information(b, b))
        return (
            self.surplus(a, b, ()) > 0
            or self.information(a, b) >= STRONG_SHARE * entropy
        )


def _spanning_tree_order(
    states: Sequence[str], tests: _LikelihoodRatioTests
) -> list[str]:
    """Order the states as Prim's algorithm adds them to the Chow-Liu tree, starting from the highest entropy."""
    order = [max(states, key=lambda state: tests.information(state, state))]
    best_weights = {state: -math.inf for state in states if state not in order}
    while best_weights:
        best_weights = {
            state: max(best, tests.information(state, order[-1]))
            for state, best in best_weights.items()
        }
        order.append(max(best_weights, key=best_weights.get))
        del best_weights[order[-1]]
    return order


def _learn_parents(
    states: Sequence[str],
    categories: Collection[str],
    numeric_nodes: Mapping[str, list[str]],
    tests: _LikelihoodRatioTests,
) -> dict[str, list[str]]:
    """Greedily select each node's parents, one per pass. ``numeric_nodes`` maps numeric nodes to their null indicators.

    A categorical node also accepts associated categorical parents even if its other parents already explain the
    association, to avoid generating combinations that never occur.
    """
    pairs = [(a, b, ()) for a in states for b in states]
    tests.measure(
        pairs
        + [
            (node, state, indicators)
            for node, indicators in numeric_nodes.items()
            for state in states
        ]
    )
    order = _spanning_tree_order(states, tests)
    parents = {node: [] for node in [*order, *numeric_nodes]}
    candidates = {state: order[:i] for i, state in enumerate(order)} | dict.fromkeys(
        numeric_nodes, order
    )
    for _ in range(MAX_PARENTS):
        given = {
            node: [*numeric_nodes.get(node, []), *parents[node]] for node in candidates
        }
        candidates = {
            node: [state for state in pool if state not in given[node]]
            for node, pool in candidates.items()
        }
        tests.measure(
            (node, state, given[node])
            for node, pool in candidates.items()
            for state in pool
        )
        for node, pool in list(candidates.items()):
            eligible = (
                state
                for state in pool
                if tests.table(*given[node], state).cells <= MAX_CONTEXTS
            )
            gains = {
                state: tests.information(node, state, given[node])
                for state in eligible
                if tests.surplus(node, state, given[node]) > 0
                or (
                    node in categories
                    and state in categories
                    and tests.are_linked(node, state)
                )
            }
            if max(gains.values(), default=0) > 1:
                parents[node].append(max(gains, key=gains.get))
            else:
                del candidates[node]
    return {node: selected for node, selected in parents.items() if selected}


def _category_states(
    category: str, marginal: CategoryMarginal, dictionary: DataFrame
) -> tuple[str, list[int]]:
    """Return a SQL expression for the state of a non-null ``category``, and the variable's state bounds."""
    if marginal.values is not None:
        state_sql = f"{categorical.category_index_sql(category, marginal)} + 1"
        bounds = list(range(marginal.categories + 1))
    else:
        limit = categorical.MAX_INLINE_CATEGORIES - 1
        min_count = (
            1
            if marginal.categories <= limit
            else max(MIN_VALUE_FREQUENCY, MIN_STATE_SHARE * marginal.filled)
        )
        frequent_df = dictionary.where(
            f"subject = {marginal.subject} AND frequency >= {min_count}"
        )
        top_rows = (
            frequent_df.selectExpr(
                "start + frequency AS end", "xxhash64(category) AS digest"
            )
            .orderBy("end")
            .take(limit)
        )
        position_sql = f"int(array_position({long_array(row.digest for row in top_rows)}, xxhash64({category})))"
        state_sql = f"coalesce(nullif({position_sql}, 0), {len(top_rows) + 1})"
        bounds = sorted({0, *(row.end for row in top_rows), marginal.filled})
    return state_sql, bounds if len(bounds) > 2 else []


def _with_codes(
    df: DataFrame, variables: Sequence[Variable], state_exprs: Mapping[int, str]
) -> DataFrame:
    """Encode each variable as ``state_i`` (0 for null), plus ``value_i``, ``cell_i`` and ``group_i`` if numeric."""
    exprs, bin_lookups, group_exprs = [], {}, []
    for i, variable in enumerate(variables):
        marginal = variable.marginal
        fields = [df.schema[column] for column in variable.columns]
        if isinstance(marginal, NumericMarginal):
            exprs += [
                f"{as_number(*fields)} AS value_{i}",
                f"int({as_number(*fields)} IS NOT NULL) AS state_{i}",
            ]
            bin_lookups[f"cell_{i}"] = (marginal.lows, f"value_{i}")
            group_array = long_array(
                1
                + np.searchsorted(GROUP_EDGES, scores.midpoint_scores(marginal.counts))
            )
            group_exprs.append(
                f"int(IF(value_{i} IS NULL, 0, get({group_array}, cell_{i}))) AS group_{i}"
            )
        else:
            exprs.append(
                f"IF({categorical.encode(*fields)} IS NULL, 0, {state_exprs[i]}) AS state_{i}"
            )
    return with_interval_indexes(spread(df.selectExpr(*exprs)), bin_lookups).selectExpr(
        "*", *group_exprs
    )


def _place(code_column: str) -> int:
    return int(code_column.partition("_")[2])


def fit_network(
    df: DataFrame,
    variables: Sequence[Variable],
    dictionary: DataFrame,
    include_numeric: bool,
) -> Network:
    """Learn the network structure and conditionals from all rows, covering numeric values if ``include_numeric``.

    Each pass shuffles only counts. Rows collected per node are bounded by ``MAX_CONTEXTS`` times its marginal's bins.
    """
    marginals = [variable.marginal for variable in variables]

    def encode_category(i: int) -> tuple[str, list[int]]:
        category = categorical.encode(
            *(df.schema[column] for column in variables[i].columns)
        )
        return _category_states(category, marginals[i], dictionary)

    categorical_ids = [
        i
        for i, marginal in enumerate(marginals)
        if isinstance(marginal, CategoryMarginal)
    ]
    encodings = for_each(df.sparkSession, categorical_ids, encode_category)
    network = Network(
        marginals,
        [],
        [encodings[i][1] if i in encodings else [] for i in range(len(variables))],
    )
    states = []
    categories = {f"state_{i}" for i in encodings if network.bounds[i]}
    numeric_nodes = {}
    for i, (variable, marginal) in enumerate(zip(variables, marginals)):
        if f"state_{i}" in categories or (
            0 < marginal.null_rate < 1 and not variable.always_drawn
        ):
            states.append(f"state_{i}")
        if (
            include_numeric
            and isinstance(marginal, NumericMarginal)
            and len(marginal.counts) > 1
        ):
            numeric_nodes[f"group_{i}"] = [f"state_{i}"]
    if not states or len(variables) < 2:
        return network
    encoded_df = _with_codes(
        df, variables, {i: state_sql for i, (state_sql, _) in encodings.items()}
    )
    state_columns = [f"state_{i}" for i in range(len(variables))]
    encoded_df = materialize(
        encoded_df if numeric_nodes else encoded_df.select(*state_columns)
    )
    codes_df = encoded_df.select(*state_columns, *numeric_nodes)
    tests = _LikelihoodRatioTests(codes_df, marginals[0].rows)
    parents = _learn_parents(states, categories, numeric_nodes, tests)
    if not parents:
        return network

    def build_record(node_id: int, node: str) -> dict[str, object]:
        i = _place(node)
        context = " + ".join(
            f"({parent} + 1) * {STATE_RADIX**digit}L"
            for digit, parent in enumerate(parents[node])
        )
        cell, value = (
            (f"cell_{i}", f"value_{i}")
            if node in numeric_nodes
            else (f"{node} - 1", "0D")
        )
        return {
            "subject": node_id,
            "context": context,
            "cell": f"IF(state_{i} = 0, -1, {cell})",
            "value": value,
        }

    melted_df = encoded_df.selectExpr(
        explode_records(build_record(*item) for item in enumerate(parents))
    )
    counts_df = melted_df.groupBy("subject", "context", "cell").agg(
        F.expr("count(*) AS rows"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )
    by_node = counts_df.toArrow().to_pandas().groupby("subject")
    conditionals = [
        _fit_conditional(
            _place(node),
            node not in numeric_nodes,
            list(map(_place, given)),
            by_node.get_group(node_id),
            network,
        )
        for node_id, (node, given) in enumerate(parents.items())
    ]
    return network._replace(conditionals=conditionals)


def _fit_conditional(
    variable: int,
    is_state: bool,
    parents: list[int],
    counts_pdf: pd.DataFrame,
    network: Network,
) -> Conditional:
    """Build a conditional from counts per full context and cell (-1 for nulls), rolled up to every context prefix.

    Numeric values are never sampled from a context, or a range within one, that covers fewer than
    ``MIN_VALUE_FREQUENCY`` real rows.
    """
    marginal = network.marginals[variable]
    aggregations = {"rows": "sum", "low": "min", "high": "max"}
    counts_pdf = counts_pdf if is_state else counts_pdf[counts_pdf.cell >= 0]
    prefixes = pd.concat(
        counts_pdf.assign(context=counts_pdf.context % STATE_RADIX**n)
        for n in range(len(parents) + 1)
    )
    cells = prefixes.groupby(["context", "cell"], as_index=False).agg(aggregations)
    if is_state:
        bounds = np.array(network.bounds[variable] or [0, 1])
        cells["low"], cells["high"] = bounds[cells.cell], bounds[cells.cell + 1] - 1
    else:
        context_stats = cells[["context"]].join(
            cells.groupby("context").agg(aggregations), on="context"
        )
        is_rare = cells.rows < MIN_VALUE_FREQUENCY
        cells["low"] = cells.low.mask(
            is_rare, np.maximum(np.take(marginal.lows, cells.cell), context_stats.low)
        )
        cells["high"] = cells.high.mask(
            is_rare, np.minimum(np.take(marginal.highs, cells.cell), context_stats.high)
        )
        cells = cells[
            (context_stats.rows >= MIN_VALUE_FREQUENCY) | (cells.context == 0)
        ]
    sizes = (
        cells.assign(filled=cells.rows * (cells.cell >= 0))
        .groupby("context")[["rows", "filled"]]
        .sum()
    )
    lows, highs, counts = (
        cells[column][cells.cell >= 0].tolist() for column in ("low", "high", "rows")
    )
    histograms = NumericMarginal(
        sum(counts), lows, highs, counts, "1" if is_state else marginal.step
    )
    contexts = sizes.index.tolist()
    row_counts = sizes.rows.tolist()
    non_null_counts = sizes.filled.tolist()
    return Conditional(
        variable, is_state, parents, contexts, row_counts, non_null_counts, histograms
    )
