"""The abusive words in this file are made up for the tests."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tabletwin.llm import jobs, toxicity
from tests.llm.support import make_documents_df, table
from tests.support import assert_same_rows, frame, read_pandas_table, tuples

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def generate_corpus(seed, num_docs):
    """Generate labelled documents: insults use one of two fixed words, threats a fixed stem with a random suffix."""
    rng, rows = random.Random(seed), []
    for doc_id in range(num_docs):
        is_insult = rng.random() < 0.08
        is_threat = rng.random() < 0.05
        words = [f"w{rng.randrange(2000)}" for _ in range(rng.randint(5, 80))]
        words += [rng.choice(["grobnik", "SNARFLE!"])] * is_insult + [
            f"zappo{rng.randrange(10**6)}"
        ] * is_threat
        rows.append(
            (
                doc_id,
                " ".join(rng.sample(words, len(words))),
                int(is_insult),
                int(is_threat),
                int(is_insult or is_threat),
            )
        )
    return rows


def fit(spark, rows, **options):
    labels_df = table(spark, [(n, *labels) for n, _, *labels in rows], LABEL_SCHEMA)
    return toxicity.fit_chain(
        make_documents_df(spark, [row[:2] for row in rows]),
        labels_df,
        CATEGORIES,
        **options,
    )


@pytest.fixture(scope="module")
def chain(spark):
    edge_cases = [
        (-1, None, 1, 1, 1),
        (None, "w1", 1, 1, 1),
        (-2, "w2", None, None, None),
        (-3, "grobnik", None, 0, 1),
    ]
    return fit(spark, generate_corpus(1, 2500) + edge_cases + edge_cases, max_rows=1500)


def test_predicts_all_categories_correctly_on_held_out_texts(chain):
    rows = generate_corpus(2, 1500)
    predicted = chain.predict(pa.array([row[1] for row in rows])) >= 0.5
    assert (predicted == np.array([row[2:] for row in rows])).all()


def test_final_classifier_uses_earlier_category_predictions(chain):
    assert [len(model.chain_weights) for model in chain.models] == [0, 1, 2]
    assert (chain.models[-1].chain_weights > 0.5).all()


def test_overfitted_category_gets_low_chain_weight(spark):
    """Each text has a unique token, so a model can memorize the arbitrary labels but cannot generalize."""
    texts = [f"{chr(0x4E00 + n)} w{n % 9}" for n in range(6000)]
    labels = [int(n % 500 == 0) for n in range(6000)]
    chain = fit(
        spark, [(n, texts[n], label, 0, label) for n, label in enumerate(labels)]
    )
    assert ((chain.predict(pa.array(texts))[:, 0] >= 0.5) == labels).all()
    assert abs(chain.models[-1].chain_weights[0]) < 0.2


def test_scores_edge_cases_and_preserves_clean_rows(spark, chain):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "w1 w2"),
        (4, "w3"),
        (4, "w3"),
        (5, "w7 w8 " * 200_000),
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, (6, "w7 w8 " * 200_000 + "“Grobnik”"), (None, "zappoed")]
    )
    scored_df = toxicity.score_toxicity(docs_df, chain).select("doc_id", "rejected")
    assert_same_rows(
        scored_df, [(n, False) for n, _ in clean_rows] + [(6, True), (None, True)]
    )
    assert_same_rows(
        toxicity.drop_toxic(docs_df, chain), tuples(docs_df)[: len(clean_rows)]
    )


def test_empty_training_set_rejects_nothing(spark):
    chain = fit(spark, [])
    assert (chain.predict(pa.array(["grobnik"])) < 0.5).all()
    assert toxicity.score_toxicity(make_documents_df(spark, []), chain).isEmpty()


def reference_probabilities(chain, text):
    """Score each window as a separate text and return the highest discounted probability per category."""
    words, odds = text.split(), []
    for window_size in toxicity.WINDOW_WORDS:
        windows = np.array_split(words[::-1], math.ceil(len(words) / window_size))
        for window in windows:
            features, probabilities = (
                set(toxicity._term_lists(pa.array([" ".join(window)]))[0].as_py()),
                [],
            )
            for model in chain.models:
                weights = dict(
                    zip(model.terms.view(np.int32).tolist(), model.term_weights)
                )
                logit = (
                    model.bias
                    + sum(weights.get(x, 0) for x in features)
                    + np.dot(probabilities, model.chain_weights)
                )
                probabilities.append(1 / (1 + math.exp(-logit)))
                odds.append(math.exp(logit) / len(windows) ** toxicity.WINDOW_DISCOUNT)
    max_odds = np.reshape(odds, (-1, len(chain.models))).max(axis=0)
    return max_odds / (1 + max_odds)


def test_chain_matches_reference_implementation(spark, chain):
    passages = [row[1].replace("!", "") for row in generate_corpus(3, 600)]
    texts = [" ".join(passages[n * 10 : n * 10 + 1 + n % 30]) for n in range(60)]
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, enumerate(texts)), chain
    ).orderBy("doc_id")
    expected = np.array([reference_probabilities(chain, text) for text in texts])
    assert np.array(tuples(scored_df.select("probabilities.*"))) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.fixture(scope="module")
def partly_labelled(data_dir, tmp_path_factory):
    """Return a directory containing the largest corpus with every fourth label held out, and the full label set."""
    source_dir = data_dir.replace("sf0.001", "sf0.1")
    corpus_dir = tmp_path_factory.mktemp("partly_labelled")
    labels = read_pandas_table(source_dir, "labels")
    labels[labels.doc_id % 4 > 0].to_parquet(corpus_dir / "labels.parquet")
    (corpus_dir / "documents.parquet").symlink_to(f"{source_dir}/documents.parquet")
    return str(corpus_dir), labels


def test_flags_long_texts_only_when_they_contain_toxic_passage(spark, partly_labelled):
    corpus_dir, labels = partly_labelled
    chain = jobs.fit_moderation_chain(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )

    def predict_toxic(texts):
        return np.array(
            [chain.predict(pa.array([text]))[0, -1] >= 0.5 for text in texts]
        )

    docs = read_pandas_table(corpus_dir, "documents").merge(
        labels[labels.doc_id % 4 == 0]
    )
    rng = random.Random(4)
    correctly_classified = docs[predict_toxic(docs.text) == docs.toxic]
    long_texts = [
        rng.sample(
            list(correctly_classified.text[correctly_classified.toxic == 0]), 200
        )
        for _ in range(50)
    ]
    assert predict_toxic(map("\n".join, long_texts)).mean() <= 0.02
    toxic_texts = (
        [*parts[:77], toxic, *parts[77:]]
        for parts, toxic in zip(
            long_texts, correctly_classified.text[correctly_classified.toxic == 1]
        )
    )
    assert predict_toxic(map("\n".join, toxic_texts)).mean() >= 0.95


def test_job_flags_held_out_toxic_documents(spark, partly_labelled):
    corpus_dir, labels = partly_labelled
    scored = frame(jobs.score_toxicity(spark, corpus_dir)).set_index("doc_id")
    held_out = labels[labels.doc_id % 4 == 0].set_index("doc_id")
    flagged = scored.toxic[held_out.index]
    is_toxic = held_out.toxic == 1
    assert (
        flagged[is_toxic & (held_out.quality == 1)].mean() > 0.95
        and flagged[~is_toxic].mean() < 0.005
    )
    # Some low-quality documents are labelled toxic even though they no longer contain an abusive word.
    assert flagged[is_toxic].mean() > 0.88
