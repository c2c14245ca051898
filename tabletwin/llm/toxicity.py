"""Score documents for toxicity with a chain of linear classifiers.

Each category has a logistic regression model over a text's words and word stems and the probabilities of the
preceding categories (Read et al., "Classifier Chains for Multi-label Classification", 2011). Later models are
trained on out-of-fold probabilities from earlier ones, so they learn how reliable those are on unseen text.

Weights are non-negative, so a long non-toxic text could accumulate a high score by chance. Texts are therefore
scored in wide windows, and also in narrow ones that avoid diluting a short passage. A text gets the odds of its
highest-scoring window, discounted by the number of windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.sql import quoted
from tabletwin.llm import arrays
from tabletwin.runtime import materialize, union_all

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 4_000
NUM_FOLDS = 3
THRESHOLD = 0.5
WINDOW_WORDS = (500, 200)
# A window's odds are divided by the number of windows raised to this power.
WINDOW_DISCOUNT = 0.75
STEM_BYTES = (4, 5, 6, 7, 8)
MIN_LIFT = 3.0
MIN_LIKELIHOOD_RATIO = 12.0
SPARSITY = 0.3
CHAIN_RIDGE = 1e-4
TRAINING_STEPS = 300
# A feature is a term hash with a flag in its lowest bits: the term is present, repeated or dense in the text.
MARK_BITS = 2
REPEATED, DENSE = 1, 2
DENSE_SHARE = 0.01

# Unicode blocks containing non-ASCII spaces and punctuation.
UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# Byte classes are whitespace (0), word characters (1) and symbols (2); a term is a run of class 1 or of class 2.
_BYTE_CLASS = np.array(
    [0 if b <= 32 else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)],
    np.uint8,
)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the position and 32-bit hash of each lowercased word, stem and symbol run, and each text's word count."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), UNICODE_PUNCTUATION, " "
    )
    data, offsets = arrays.utf8_bytes(normalized)
    starts, lengths = arrays.find_runs(_BYTE_CLASS[data], offsets)
    word_counts = np.diff(np.searchsorted(starts, offsets))
    positions = [np.arange(len(starts))]
    hashes = [arrays.hash_spans(data, starts, lengths)]
    prefixes = arrays.sliding_uint64(data)[starts]
    for stem_size in STEM_BYTES:
        is_longer = lengths > stem_size
        prefixes = prefixes[is_longer]
        lengths = lengths[is_longer]
        positions.append(positions[-1][is_longer])
        hashes.append(arrays.mix64(prefixes << (64 - 8 * stem_size)))
    return (
        np.concatenate(positions),
        np.concatenate(hashes).astype(np.uint32) << MARK_BITS,
        word_counts,
    )


def _extract_features(
    positions: np.ndarray, terms: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distinct features of consecutive passages with the given ``word_counts``."""
    rows = np.repeat(np.arange(len(word_counts)), word_counts)[positions]
    pairs, counts = np.unique(rows << 32 | terms, return_counts=True)
    is_dense = counts >= DENSE_SHARE * word_counts[pairs >> 32]
    pairs = np.sort(
        np.concatenate([pairs, pairs[counts > 1] | REPEATED, pairs[is_dense] | DENSE])
    )
    return pairs >> 32, pairs.astype(np.uint32)


def _plan_windows(
    word_counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into the fewest windows of at most ``window_size`` words; return their counts and lengths."""
    window_counts = np.maximum(1, -(-word_counts // window_size))
    return window_counts, (
        word_counts.repeat(window_counts) + arrays.ranges(0, window_counts)
    ) // window_counts.repeat(window_counts)


def _prefilter_terms(
    rows: np.ndarray, terms: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the terms whose upper 20 bits occur in ``vocabulary``, a much cheaper check than a binary search."""
    has_prefix = np.zeros(1 << 20, bool)
    has_prefix[vocabulary >> 12] = True
    candidates = np.flatnonzero(has_prefix[terms >> 12])
    return rows[candidates], terms[candidates]


def _held(
    rows: np.ndarray, terms: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each feature found in the sorted ``vocabulary``."""
    rows, terms = _prefilter_terms(rows, terms, vocabulary)
    term_indices = np.searchsorted(vocabulary, terms)
    in_vocabulary = vocabulary.take(term_indices, mode="clip") == terms
    return rows[in_vocabulary], term_indices[in_vocabulary]


class _Vocabulary(NamedTuple):
    """Sorted terms and the strength of each term's association with a category."""

    terms: np.ndarray
    evidence: np.ndarray


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LinearModel:
    """One classifier in the chain, with weights for the sorted ``terms`` and the preceding categories' probabilities."""

    terms: np.ndarray
    term_weights: np.ndarray
    chain_weights: np.ndarray
    bias: float

    def predict(
        self, rows: np.ndarray, terms: np.ndarray, chain_probs: np.ndarray
    ) -> np.ndarray:
        rows, term_indices = _held(rows, terms, self.terms)
        term_scores = np.bincount(
            rows, self.term_weights[term_indices], len(chain_probs)
        )
        return _sigmoid(self.bias + term_scores + chain_probs @ self.chain_weights)


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in the order in which they are applied."""

    categories: tuple[str, ...]
    models: tuple[LinearModel, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return one row of category probabilities per text."""
        positions, terms, word_counts = _extract_terms(texts)
        positions, terms = _prefilter_terms(
            positions, terms, np.concatenate([model.terms for model in self.models])
        )
        probabilities = np.max(
            [
                self._worst_window(positions, terms, word_counts, size)
                for size in WINDOW_WORDS
            ],
            axis=0,
        )
        has_text = (
            pc.match_substring_regex(texts, r"\S")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return probabilities * has_text[:, None]

    def _worst_window(
        self,
        positions: np.ndarray,
        terms: np.ndarray,
        word_counts: np.ndarray,
        window_size: int,
    ) -> np.ndarray:
        window_counts, lengths = _plan_windows(word_counts, window_size)
        features = _extract_features(positions, terms, lengths)
        window_probs = np.empty((len(lengths), len(self.models)))
        for i, model in enumerate(self.models):
            window_probs[:, i] = model.predict(*features, window_probs[:, :i])
        max_probs = np.maximum.reduceat(
            window_probs, arrays.offsets_of(window_counts)[:-1]
        )
        return max_probs / (
            max_probs + window_counts[:, None] ** WINDOW_DISCOUNT * (1 - max_probs)
        )

    def probabilities(self, text: Column) -> Column:
        """Return a struct with each category's probability. All are 0 for null or blank text."""

        @F.arrow_udf(
            ", ".join(f"{quoted(category)} double" for category in self.categories)
        )
        def classify(texts: pa.Array) -> pa.Array:
            scores = np.vstack(
                [self.predict(texts[chunk]) for chunk in arrays.iter_chunks(texts)]
            )
            return pa.StructArray.from_arrays(list(scores.T), self.categories)

        return classify(text)


def _fit_model(
    features: tuple[np.ndarray, np.ndarray],
    chain_probs: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    vocabulary: _Vocabulary,
) -> LinearModel:
    """Fit a sparse logistic regression with projected Adam. Rows with a sample weight of 0 have no effect.

    Coefficients are constrained to be non-negative, so harmless text around a toxic passage can't outweigh it. The L1
    penalty decreases with a term's evidence, so a clear insult scores on its own even if the training examples only
    contain it alongside others.
    """
    rows, term_indices = _held(*features, vocabulary.terms)
    penalties = SPARSITY * (MIN_LIKELIHOOD_RATIO / vocabulary.evidence) ** 3
    dense_features = np.column_stack([chain_probs, np.ones(len(labels))])
    num_terms = len(penalties)
    parameters, momentum, variance = np.zeros((3, num_terms + dense_features.shape[1]))
    parameters[-1] = np.log(
        (sample_weights @ labels + 0.1) / (sample_weights @ (1 - labels) + 1)
    )
    for step in range(1, TRAINING_STEPS + 1):
        logits = (
            np.bincount(rows, parameters[term_indices], len(labels))
            + dense_features @ parameters[num_terms:]
        )
        errors = sample_weights * (_sigmoid(logits) - labels)
        gradient = np.concatenate(
            [
                np.bincount(term_indices, errors[rows], num_terms) + penalties,
                errors @ dense_features,
            ]
        )
        gradient[num_terms:-1] += CHAIN_RIDGE * parameters[num_terms:-1]
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.95 * variance + 0.05 * gradient**2
        parameters -= (
            0.5 * (1 - step / TRAINING_STEPS) * momentum / (np.sqrt(variance) + 1e-8)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    nonzero = np.flatnonzero(parameters[:num_terms])
    return LinearModel(
        vocabulary.terms[nonzero],
        parameters[nonzero],
        parameters[num_terms:-1],
        float(parameters[-1]),
    )


def _term_lists(texts: pa.Array) -> pa.Array:
    def featurize_chunk(chunk: pa.Array) -> pa.Array:
        rows, terms = _extract_features(*_extract_terms(chunk))
        return arrays.list_array(
            terms.view(np.int32), np.searchsorted(rows, np.arange(len(chunk) + 1))
        )

    return pa.concat_arrays(
        [featurize_chunk(texts[chunk]) for chunk in arrays.iter_chunks(texts)]
    )


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    num_folds: int,
) -> DataFrame:
    """Sample up to ``max_rows`` distinct labelled texts and return their ``terms``, ``labels``, ``fold`` and ``weight``.

    The sample is stratified: half of it is reserved for positives of the last category, which are usually rare, and
    the weights correct for this. Missing labels are -1.
    """
    label_columns = [
        F.coalesce(F.max((F.col(quoted(name)).cast("int") > 0).cast("int")), F.lit(-1))
        for name in categories
    ]
    labelled = (
        labels.groupBy("doc_id")
        .agg(F.array(*label_columns).alias("labels"))
        .filter(F.array_max("labels") >= 0)
    )
    labelled = labelled.join(docs.select("doc_id").distinct(), "doc_id")
    labelled = materialize(labelled.withColumn("rare", F.element_at("labels", -1) == 1))
    class_counts = dict(labelled.groupBy("rare").count().collect())
    max_per_class = max(1, max_rows // 2)
    sample = union_all(
        labelled.filter(F.col("rare") == is_rare)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        .select(
            "doc_id",
            "labels",
            F.lit(max(1.0, class_counts.get(is_rare, 0) / max_per_class)).alias(
                "weight"
            ),
        )
        for is_rare in (True, False)
    )
    texts = (
        docs.select("doc_id", "text")
        .filter(F.col("text") != "")
        .join(F.broadcast(sample), "doc_id")
    )
    unique_docs = texts.groupBy("doc_id", "labels", "weight").agg(
        F.max("text").alias("text")
    )
    unique_texts = unique_docs.groupBy(F.xxhash64("text").alias("draw")).agg(
        F.expr("max(struct(labels, weight, text)) AS row")
    )
    terms = F.arrow_udf(_term_lists, "array<int>")("row.text").alias("terms")
    repartitioned = unique_texts.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "draw"
    )
    fold = F.pmod("draw", F.lit(num_folds)).alias("fold")
    return materialize(
        repartitioned.select("draw", fold, "row.labels", "row.weight", terms)
    )


def _select_vocabularies(
    examples: DataFrame, fits: Sequence[tuple[int, int]], max_terms: int
) -> list[_Vocabulary]:
    """For each category and held-out fold, select the terms most associated with the category in the training folds.

    Terms are ranked by a likelihood-ratio statistic that compares their documents with the category's base rate.
    """
    count_exprs = [
        F.expr(
            f"count_if(labels[{category}] = {label} AND fold != {fold}) AS {name}_{fit_id}"
        )
        for fit_id, (category, fold) in enumerate(fits)
        for name, label in (("hits", 1), ("misses", 0))
    ]
    totals = examples.agg(*count_exprs).first()

    def score_terms(fit_id: int) -> Column:
        hits = F.col(f"hits_{fit_id}")
        misses = F.col(f"misses_{fit_id}")
        base_rate = (totals[f"hits_{fit_id}"] + 0.5) / (
            totals[f"hits_{fit_id}"] + totals[f"misses_{fit_id}"] + 1
        )
        log_ratios = [
            n * F.log((n + 1e-9) / ((hits + misses) * p + 1e-9))
            for n, p in ((hits, base_rate), (misses, 1 - base_rate))
        ]
        return F.when(
            hits / base_rate >= MIN_LIFT * misses / (1 - base_rate),
            2 * (log_ratios[0] + log_ratios[1]),
        )

    term_counts = (
        examples.select("labels", "fold", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*count_exprs)
    )
    scored = term_counts.select(
        "term",
        F.posexplode(F.array(*map(score_terms, range(len(fits))))).alias(
            "fit", "evidence"
        ),
    )
    significant = materialize(scored.filter(F.col("evidence") >= MIN_LIKELIHOOD_RATIO))
    top_terms = [
        significant.filter(f"fit = {n}")
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        for n in range(len(fits))
    ]
    selected = (
        union_all(top_terms)
        .selectExpr("fit", f"pmod(term, {1 << 32}) AS term", "evidence")
        .toArrow()
        .sort_by("term")
    )
    fit_ids, terms, scores = (column.to_numpy() for column in selected.columns)
    return [
        _Vocabulary(terms[fit_ids == n].astype(np.uint32), scores[fit_ids == n])
        for n in range(len(fits))
    ]


def _collect_examples(examples: DataFrame, vocabulary: np.ndarray) -> pa.Table:
    """Collect the examples in a deterministic order, keeping only terms in ``vocabulary`` to bound the row size."""

    @F.arrow_udf("array<int>")
    def filter_to_vocabulary(term_lists: pa.Array) -> pa.Array:
        rows, term_indices = _held(*_flatten_term_lists(term_lists), vocabulary)
        return arrays.list_array(
            vocabulary[term_indices].view(np.int32),
            np.searchsorted(rows, np.arange(len(term_lists) + 1)),
        )

    return (
        examples.withColumn("terms", filter_to_vocabulary("terms"))
        .toArrow()
        .sort_by("draw")
    )


def _flatten_term_lists(
    term_lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(
        np.arange(len(term_lists)), pc.list_value_length(term_lists).to_numpy()
    )
    return rows, pc.list_flatten(term_lists).to_numpy().view(np.uint32)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    num_folds: int = NUM_FOLDS,
) -> ClassifierChain:
    """Train a classifier chain on ``labels``, which has a ``doc_id`` and a 0/1 column for each of ``categories``.

    The overall toxicity label should be the last category. Training uses the full text of at most ``max_rows``
    labelled documents, sampled by a hash of their id. Each model uses at most ``max_terms`` terms.

    A null label excludes the document from that category only. Ids and texts are deduplicated, and the positive
    label takes precedence in a conflict. Labels without a text are ignored. A category with no positive examples,
    for instance when the input is empty, gets a model that flags nothing.
    """
    examples = _sample_examples(docs, labels, categories, max_rows, num_folds)
    last_category = len(categories) - 1
    # No row is in fold ``num_folds``, so holding it out trains on all examples and produces the final model.
    fits = [
        (category, fold)
        for category in range(last_category)
        for fold in range(num_folds + 1)
    ] + [(last_category, num_folds)]
    vocabularies = _select_vocabularies(examples, fits, max_terms)
    sample = _collect_examples(
        examples,
        arrays.sorted_distinct(np.concatenate([terms for terms, _ in vocabularies])),
    )
    features = _flatten_term_lists(sample["terms"])
    targets = (
        pc.list_flatten(sample["labels"])
        .to_numpy()
        .reshape(len(sample), len(categories))
    )
    fold_ids = sample["fold"].to_numpy()
    sample_weights = sample["weight"].to_numpy()
    out_of_fold_probs = np.zeros(targets.shape)
    models = []
    for (category, fold), vocabulary in zip(fits, vocabularies):
        chain_probs = out_of_fold_probs[:, :category]
        is_held_out = fold_ids == fold
        train_weights = sample_weights * (~is_held_out & (targets[:, category] >= 0))
        model = _fit_model(
            features,
            chain_probs,
            targets[:, category].clip(0),
            train_weights,
            vocabulary,
        )
        out_of_fold_probs[is_held_out, category] = model.predict(
            *features, chain_probs
        )[is_held_out]
        if fold == num_folds:
            models.append(model)
    return ClassifierChain(tuple(categories), tuple(models))


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, a ``probabilities`` struct and a ``rejected`` flag based on the last category.

    A probability at or above ``threshold`` rejects the row. Long texts are never truncated, and null or blank texts
    are never rejected. Duplicate rows and rows with a null id each get their own result. Other columns are ignored.
    """
    scored = docs.select(
        "doc_id", chain.probabilities(F.col("text")).alias("probabilities")
    )
    return scored.withColumn(
        "rejected", F.col("probabilities")[chain.categories[-1]] >= threshold
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` rejects, leaving the rest unchanged."""
    return docs.filter(
        chain.probabilities(F.col("text"))[chain.categories[-1]] < threshold
    )
