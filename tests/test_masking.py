"""Tests for masking, redaction and security scans. All salts, keys and addresses are fictitious test data."""

import hmac
import itertools
import math
import string
import unicodedata
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabletwin.functions import masks
from tabletwin.functions.siphash import siphash
from tabletwin.functions.text import redact
from tabletwin.jobs import privacy, streams
from tabletwin.jobs.datasets import DESK_KEY_COLUMNS, RECON
from tabletwin.operators.masking import PrivacyRules, mask_tables
from tabletwin.operators.scanning import DenyList, run_security_check
from tabletwin.runtime import create_local_df
from tabletwin.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    frame,
    physical_plan,
    rank_correlation,
    read_pandas_table,
    tuples,
)

MASK_FUNCTIONS = [masks.mask, masks.mask_one_to_one, masks.mask_compatible]


def shape(text, ascii_only=False):
    def classify_char(character):
        category = (
            ""
            if ascii_only and not character.isascii()
            else unicodedata.category(character)
        )
        return {"Lu": "A", "Nd": "9"}.get(
            category, "a" if category.startswith("L") else character
        )

    return text and "".join(map(classify_char, text))


def reference_compatible_mask(text, salt):
    """Compute the expected compatible mask using NumPy's Mersenne Twister and explicit rejection sampling."""
    high, low = divmod(
        int.from_bytes(hmac.digest(salt.encode(), text.encode(), "sha256")[:8], "big"),
        2**32,
    )
    rng = np.random.MT19937()
    rng.state = np.random.RandomState([low, high] if high else [low]).get_state(
        legacy=False
    )
    alphabets = {
        "A": string.ascii_uppercase,
        "a": string.ascii_lowercase,
        "9": string.digits,
    }

    def mask_char(character):
        alphabet = alphabets.get("9" if character.isdigit() else shape(character))
        while alphabet:
            index = rng.random_raw() >> (32 - len(alphabet).bit_length())
            if index < len(alphabet):
                return alphabet[index]
        return character

    return "".join(map(mask_char, text))


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.none() | st.text(max_size=60), min_size=20, max_size=60))
def test_masks_preserve_format_of_arbitrary_text(spark, texts):
    df = create_local_df(
        spark, [(text,) for text in [*texts, "", "--", "Ab-12é²ǅ٤"]], "text string"
    )
    for text, standard, one_to_one, compatible in tuples(
        df.select("text", *(method("text", "s") for method in MASK_FUNCTIONS))
    ):
        assert shape(standard, ascii_only=True) == shape(text)
        assert shape(one_to_one, ascii_only=True) == shape(text, ascii_only=True)
        assert compatible == (text and reference_compatible_mask(text, "s"))


def test_siphash_matches_published_test_vector():
    key = np.frombuffer(bytes(range(16)), "<u8")[:, None]
    message = np.frombuffer(bytes(range(8)), "<u8")
    assert siphash(key, message).tolist() == [0x93F5F5799A932462]


def test_one_to_one_mask_permutes_the_key_space_of_each_format(spark):
    mixed_format = [
        string.ascii_uppercase,
        ["-", "é", "." * 30],
        string.ascii_lowercase,
        string.digits,
    ]
    formats = [[string.digits], [string.digits] * 4, mixed_format]
    keys = [
        "".join(key) for alphabets in formats for key in itertools.product(*alphabets)
    ]
    masked_df = create_local_df(spark, [(key,) for key in keys], "key string").select(
        masks.mask_one_to_one("key", "s")
    )
    assert sorted(key for (key,) in tuples(masked_df)) == sorted(keys)


@pytest.mark.parametrize("method", MASK_FUNCTIONS)
def test_masks_are_uniform_and_independent_of_batching(spark, configure, method):
    keys_df = spark.range(20_000).selectExpr("format_string('K-%08d', id) AS key")
    masked = frame(
        keys_df.select(
            "key", method("key", "a").alias("a"), method("key", "b").alias("b")
        )
    )
    for position in (0, 2, 9):
        proportions = masked.a.str[position].value_counts(normalize=True)
        assert (
            len(proportions) == (10 if position else 26)
            and proportions.max() - proportions.min() < 0.015
        )
    assert (
        abs(rank_correlation(masked.key, masked.a)) < 0.03
        and not (masked.a == masked.b).any()
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 333})
    assert_same_rows(
        keys_df.repartition(3).select("key", method("key", "a")),
        list(zip(masked.key, masked.a)),
    )


def test_long_texts_are_fully_masked(spark):
    texts = ["a" * 700_000 + "b", "a" * 700_000 + "c", "a" * 700_000 + "b"]
    df = create_local_df(spark, [(text,) for text in texts], "text string").coalesce(1)
    first, second, third = (
        text for (text,) in tuples(df.select(masks.mask("text", "s")))
    )
    assert first == third and len(second) == 700_001 and first[:20] != second[:20]
    assert first.count("a") == pytest.approx(700_001 / 26, rel=0.03)


@pytest.mark.parametrize("method", MASK_FUNCTIONS)
def test_salt_is_required_and_not_leaked_in_query_plans(spark, method):
    for missing_salt in (None, ""):
        with pytest.raises(masks.MissingSaltError):
            method("key", missing_salt)
    plan = physical_plan(
        spark.range(1).selectExpr("string(id) AS key").select(method("key", "pepper"))
    )
    assert (
        "pepper" not in plan
        and b"pepper".hex() not in plan.lower()
        and "Exchange" not in plan
    )


def test_rules_read_salt_from_environment_and_preserve_joins_across_types(
    spark, monkeypatch
):
    tables = {
        "parent": create_local_df(spark, [(1234567, "x")], "`the.id` int, name string"),
        "child": create_local_df(spark, [(1234567.0,), (math.nan,)], "ref double"),
    }
    rules = PrivacyRules(
        {"parent": ("the.id", "Name"), "child": ("ref",), "gone": ("x",)},
        frozenset({"the.id", "ref"}),
        "SALT",
    )
    monkeypatch.delenv("SALT", raising=False)
    with pytest.raises(masks.MissingSaltError, match="SALT"):
        mask_tables(tables, rules)
    monkeypatch.setenv("SALT", "s")
    masked = mask_tables(tables, rules)
    ((key, name),) = tuples(masked["parent"])
    assert (
        name == "x"
        and key != "1234567"
        and tuples(masked["child"]) == [(key,), (None,)]
    )
    assert PrivacyRules.from_json(rules.to_json()) == rules


def test_narratives_are_masked_consistently(spark, any_data_dir):
    rows = tuples(privacy.mask_column(spark, any_data_dir))
    items = read_pandas_table(any_data_dir, "recon_items")
    assert_same_rows(
        [row[:2] for row in rows], list(zip(items.item_id, items.narrative))
    )
    assert len({row[1:] for row in rows}) == len({row[1] for row in rows})
    assert all(
        shape(text) == shape(a, True) == shape(b, True) for _, text, a, b in rows
    )


def test_compatible_masks_match_reference_implementation(spark, any_data_dir):
    accounts = read_pandas_table(any_data_dir, "recon_accounts")
    values = [
        (column, value)
        for column in ("account_number", "client")
        for value in set(accounts[column].dropna())
    ]
    expected = [
        (column, value, reference_compatible_mask(value, "test-salt"))
        for column, value in values
    ]
    assert_same_rows(privacy.mask_column_compatible(spark, any_data_dir), expected)


def test_dense_keys_remain_unique_after_masking(spark, larger_data_dir):
    keys = frame(privacy.mask_keys_one_to_one(spark, larger_data_dir))
    assert keys.masked.is_unique and keys.masked_other.is_unique
    assert (keys.original.map(shape) == keys.masked.map(shape)).all()
    assert (
        (keys.original == keys.masked).mean()
        < 0.002
        > (keys.masked == keys.masked_other).mean()
    )


def test_tables_are_masked_according_to_privacy_rules(spark, any_data_dir, tmp_path):
    mapping = frame(privacy.mask_tables(spark, any_data_dir, str(tmp_path)))
    rules = read_pandas_table(any_data_dir, "mask_rules").explode("column_names")
    assert mapping.masked.notna().all()
    assert (mapping.groupby(["column_name", "original"]).masked.nunique() == 1).all()
    keys = mapping[mapping.column_name.isin(DESK_KEY_COLUMNS)]
    assert keys.masked.nunique() == keys.original.nunique()
    for table in RECON:
        real_df = spark.read.parquet(f"{any_data_dir}/{table}.parquet")
        masked_columns = set(rules.column_names[rules.table_name == table])
        entries = mapping[mapping.table_name == table]
        mask_lookup = dict(
            zip(zip(entries.column_name, entries.original), entries.masked)
        )
        cells = [list(zip(real_df.columns, row)) for row in tuples(real_df)]
        expected = [
            tuple(
                mask_lookup[c, str(v)] if c in masked_columns and v is not None else v
                for c, v in row
            )
            for row in cells
        ]
        assert_same_rows(TableStore(spark, str(tmp_path)).read(table), expected)
        counts = Counter(
            (c, str(v))
            for row in cells
            for c, v in row
            if c in masked_columns and v is not None
        )
        assert counts == dict(zip(mask_lookup, entries.row_count))


def test_collision_counts_match_expected_values(spark, any_data_dir):
    audit_rows = tuples(privacy.mask_collision_audit(spark, any_data_dir))
    assert len(audit_rows) == 4
    for table, column, distinct_count, expected, observed in audit_rows:
        format_counts = Counter(
            shape(str(value))
            for value in set(read_pandas_table(any_data_dir, table)[column])
        )
        domain_sizes = {
            fmt: 26 ** (fmt.count("A") + fmt.count("a")) * 10 ** fmt.count("9")
            for fmt in format_counts
        }
        assert distinct_count == format_counts.total() >= observed
        assert expected == pytest.approx(
            sum(
                -domain_sizes[fmt] * math.expm1(n * math.log1p(-1 / domain_sizes[fmt]))
                for fmt, n in format_counts.items()
            )
        )
        assert abs(observed - expected) <= 5 + 5 * math.sqrt(
            max(0, distinct_count - expected)
        )


def test_streamed_keys_join_with_parents_masked_in_batch(spark, any_data_dir):
    masked = frame(streams.stream_mask_items(spark, any_data_dir))
    items = read_pandas_table(any_data_dir, "recon_items")
    known_accounts = set(
        read_pandas_table(any_data_dir, "recon_accounts").account_number
    )
    expected = [
        (item, account or None, (account or None) in known_accounts)
        for item, account in zip(items.item_id, items.account_number)
    ]
    assert_same_rows(
        list(zip(masked.item_id, masked.account_number, masked.account_known)), expected
    )
    for key in ("item_id", "account_number"):
        pairs = set(zip(masked[key], masked[f"masked_{key}"]))
        assert len(pairs) == len(set(masked[key])) == len(set(masked[f"masked_{key}"]))
        assert all(
            shape(original, True) == shape(masked_value, True)
            for original, masked_value in pairs
        )


@pytest.mark.parametrize(
    ("names", "message", "expected"),
    [
        (["id"], "id = 7, my_id=8 ID=9", "id = <redacted>, my_id=<redacted> ID=9"),
        (
            ["a.b", "${x}\\E"],
            "aXb=1 a.b=2 ${x}\\E=3",
            "aXb=1 a.b=<redacted> ${x}\\E=<redacted>",
        ),
        (["", None], "id=7", "id=7"),
        (
            [f"column_{n}" for n in range(3_000)],
            "column_2999=7",
            "column_2999=<redacted>",
        ),
    ],
    ids=["no boundary", "literal names", "no names", "many names"],
)
def test_redaction(spark, names, message, expected):
    assert tuples(
        create_local_df(spark, [(message,)], "m string").select(redact("m", names))
    ) == [(expected,)]


def test_security_check_passes_only_without_findings(spark):
    scripts = create_local_df(
        spark,
        [(1, "import requests_mock\nimport ftplib"), (2, None)],
        "id int, text string",
    )
    assert run_security_check(scripts, "text").passed
    result = run_security_check(
        scripts, "text", DenyList(modules=("ftplib",), markers=("lib",))
    )
    assert not result.passed
    assert_same_rows(
        result.findings,
        [(1, 2, "import", "import ftplib"), (1, 2, "lib", "import ftplib")],
    )
