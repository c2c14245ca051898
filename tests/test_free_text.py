"""Tests that generated text resembles real text without leaking rare values. All text is fictitious test data."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tabletwin.jobs import realism
from tabletwin.model import free_text
from tabletwin.model.dataset import Refinements, fit_dataset
from tabletwin.model.generation import generate
from tabletwin.plans.settings import Settings
from tabletwin.plans.synthesis import Synthesis
from tabletwin.runtime import create_local_df
from tabletwin.schema import RelationalSchema
from tests.support import assert_same_rows, ks_distance, read_pandas_table, tuples

FREE_TEXT_REFINEMENTS = Refinements(free_text={"t": ["note"]})


def split_words(text):
    return re.findall(r"[^ \t\r\n]+", text)


def parts_of(text):
    words = split_words(text)
    return {*zip(words), *zip(words, words[1:])}


def find_common_ngrams_and_texts(rows):
    """Return the unigrams and bigrams (as tuples) and full texts shared by at least five distinct entities."""
    entity_ids_by_term = defaultdict(set)
    for entity_id, text in rows:
        for term in [] if text is None else [text, *parts_of(text)]:
            entity_ids_by_term[term].add(entity_id)
    return {term for term, ids in entity_ids_by_term.items() if len(ids) >= 5}


def assert_private_and_similar(real, synthetic):
    common, (real_texts, synthetic_texts) = find_common_ngrams_and_texts(real), (
        [text for _, text in rows if text is not None] for rows in (real, synthetic)
    )
    assert len({entity_id for entity_id, _ in synthetic}) == len(real)
    assert (
        all(parts_of(text) <= common for text in synthetic_texts)
        and set(synthetic_texts) & set(real_texts) <= common
    )
    tolerance = 0.03 + 2.5 / math.sqrt(len(real_texts))
    assert abs(len(real_texts) - len(synthetic_texts)) / len(real) <= tolerance
    expected, actual = (
        Counter(ngram for text in texts for ngram in parts_of(text) & common)
        for texts in (real_texts, synthetic_texts)
    )
    assert (
        max(
            abs(count / len(real_texts) - actual[ngram] / len(synthetic_texts))
            for ngram, count in expected.items()
        )
        <= tolerance
    )
    lengths = (
        [sum(word in common for word in zip(split_words(text))) for text in texts]
        for texts in (real_texts, synthetic_texts)
    )
    assert ks_distance(*lengths) <= tolerance


def fitted(spark, rows):
    tables = {"t": create_local_df(spark, rows, "id bigint, note string")}
    return (
        fit_dataset(
            tables,
            RelationalSchema.declare(tables, {"t": ["id"]}),
            refinements=FREE_TEXT_REFINEMENTS,
        ),
        tables,
    )


@pytest.fixture(scope="module")
def slips(spark):
    """Fit a model on notes with common slip numbers, mostly rare full texts, and a secret repeated by one entity."""
    rng = random.Random(1)
    reasons = [
        "wire held at cut-off",
        "fee\tnetted",
        "  padded",
        "first leg\nsecond leg",
        *(f"r{n}" for n in range(9)),
    ]
    suffix_factories = [
        lambda: "",
        lambda: f" / Slip {rng.randrange(300)}",
        lambda: f" for Client{rng.randrange(10**6)} ",
    ]
    rows = [
        (n, rng.choice(reasons) + rng.choice(suffix_factories)()) for n in range(6_000)
    ]
    rows += [(n, rng.choice([None, None, "", " "])) for n in range(6_000, 8_000)] + [
        (1, "SECRET plan")
    ] * 50
    return rows, *fitted(spark, rows)


def test_texts_matching_rare_real_texts_are_replaced_preserving_distribution(slips):
    rows, model, tables = slips
    rare_texts = (
        {text for _, text in rows} - find_common_ngrams_and_texts(rows) - {None}
    )
    assert len({text for _, text in tuples(generate(model)["t"])} & rare_texts) > 100
    assert_private_and_similar(rows, tuples(generate(model, real=tables)["t"]))


def test_model_contains_only_common_words(slips):
    rows, model, _ = slips
    fragments = [
        fragment for (fragment,) in tuples(model.structures[0].edges.select("_piece"))
    ]
    assert set().union(*map(parts_of, fragments)) == {
        term for term in find_common_ngrams_and_texts(rows) if term[1:] == ()
    }
    assert model.dictionary.isEmpty()


def test_joined_and_broadcast_edges_generate_identical_text(slips, monkeypatch):
    expected = tuples(generate(slips[1], scale=0.2)["t"])
    monkeypatch.setattr(free_text, "MAX_RESIDENT_EDGES", 100)
    assert_same_rows(generate(slips[1], scale=0.2)["t"], expected)


@pytest.mark.parametrize("notes", [[], [None, "one of a kind", ""]])
def test_generates_nulls_when_no_terms_are_common(spark, notes):
    model, tables = fitted(spark, list(enumerate(notes)))
    assert [note for _, note in tuples(generate(model, real=tables)["t"])] == [
        None
    ] * len(notes)


def test_declared_schema_warns_of_exposed_text_and_rejects_free_text_keys(
    spark, tmp_path, caplog
):
    tables = {
        "t": spark.range(50).selectExpr(
            "id", "'note ' || id AS note", "string(id % 2) AS kind"
        )
    }
    Synthesis(
        spark, Settings(str(tmp_path), primary_keys={"t": ["id"]}, links=[]), tables
    ).run(inspect=False)
    assert "rare real values of t.note;" in caplog.text
    with pytest.raises(ValueError, match="no key: t.note"):
        fit_dataset(
            tables,
            RelationalSchema.declare(tables, {"t": ["note"]}),
            refinements=FREE_TEXT_REFINEMENTS,
        )


@pytest.mark.parametrize(
    "folder",
    [pytest.param("awkward_data_dir", marks=pytest.mark.thorough), "larger_data_dir"],
)
def test_free_text_job_generates_new_narratives(spark, request, folder):
    folder = request.getfixturevalue(folder)
    real = list(
        read_pandas_table(folder, "recon_items")[["item_id", "narrative"]].itertuples(
            index=False
        )
    )
    assert_private_and_similar(real, tuples(realism.generate_free_text(spark, folder)))
