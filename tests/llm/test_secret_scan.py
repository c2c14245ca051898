"""All credentials in this file are fake test values."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabletwin.llm import jobs, pii, trigrams
from tabletwin.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from tests.llm.support import (
    assert_no_python_udfs,
    make_documents_df,
    build_span_report,
)
from tests.llm.test_pii import reference_redact
from tests.support import assert_same_rows, read_pandas_table, tuples

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *"password PASSWD Secret token api_key ApiKey toKen paſſword = = : ' \" AKIA AKIAMADEUP0123 QRSTUVWX".split(),
    *[
        "0123456789abcdef",
        "abcdef012",
        "x1",
        "hunter22",
        " ",
        " ",
        "\n",
        "é",
        "😀",
        "İ",
        "g",
    ],
]


def brute_force(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def collect_spans(*args, **kwargs):
    results = tuples(find_secrets(*args, **kwargs))
    return [
        (doc_id, [tuple(span.values()) for span in spans]) for doc_id, spans in results
    ]


def holds(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.every else any)(holds(term, text) for term in query.terms)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(600)]
    edge_cases = [
        (1000, None),
        (1001, ""),
        (None, "token=madeup1"),
        (0, "clean"),
        *[(7, "secret: madeup2")] * 2,
    ]
    return [
        *enumerate(texts, -300),
        *edge_cases,
        (2**63 - 1, "token=token: abcdefgh apikey=madeup3"),
    ]


def test_spans_match_brute_force(spark, rows, as_if_large):
    expected = [(doc_id, brute_force(text)) for doc_id, text in rows]
    assert {span[2] for _, spans in expected for span in spans} == set(REFERENCE_RULES)
    assert_same_rows(collect_spans(make_documents_df(spark, rows)), expected)


def test_redacts_secrets_and_pii_in_one_step(spark, rows):
    rows = [
        *rows,
        (8, "abcdef4111111111111111abcdef, token=made.up@example.org and a@b.c"),
    ]
    redacted_df = redact_secrets(
        make_documents_df(spark, rows), also=pii.personal_spans
    )
    assert_same_rows(
        redacted_df,
        tuples(
            make_documents_df(
                spark,
                [(n, reference_redact(text, brute_force(text))) for n, text in rows],
            )
        ),
    )
    assert_no_python_udfs(redacted_df)


def test_prebuilt_full_index_supports_new_rules_without_broadcast(
    spark, rows, monkeypatch
):
    monkeypatch.setattr("tabletwin.llm.secret_scan.MAX_BROADCAST_BIT_SETS", 0)
    docs_df = make_documents_df(spark, rows)
    pattern = "hunter2+(?:x1|g)"
    actual = collect_spans(
        docs_df, [SecretRule("own", pattern)], index=trigrams.build_index(docs_df)
    )
    assert_same_rows(
        actual,
        [
            (n, [(*m.span(), "own") for m in re.finditer(pattern, text or "")])
            for n, text in rows
        ],
    )


def test_index_returns_only_documents_with_all_trigrams(spark):
    docs_df = make_documents_df(
        spark,
        [
            (0, "xAKIAx"),
            (1, "aki only"),
            (2, "kia and aki"),
            (3, "nothing"),
            (65, "akia"),
        ],
    )
    candidates_df = trigrams.search_index(
        trigrams.build_index(docs_df), [trigrams.query_for("AKIA[A-Z]+")]
    )
    assert_same_rows(candidates_df, [(0, [0b101]), (1, [0b10])])


def test_only_rules_without_required_trigrams_use_full_scan():
    assert [
        rule.kind
        for rule in RULES
        if trigrams.query_for(rule.pattern) == trigrams.MATCH_ALL
    ] == ["hex"]
    for pattern in (
        "abc|x",
        "(abc)?",
        r"\p{L}abc",
        "[a-c&&[^b]]xyz",
        r"ab\vc",
        "(?iu)pass",
    ):
        assert trigrams.query_for(pattern) == trigrams.MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[a-c]", "[^a]", ".", r"\d"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map(lambda pair: "({}|{})".format(*pair)),
        st.tuples(inner, st.sampled_from(["?", "{2}", "{0,2}", "{1,2}"])).map(
            lambda pair: "(?:{}){}".format(*pair)
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.data(), PATTERNS)
def test_trigram_query_has_no_false_negatives(data, pattern):
    assert holds(
        trigrams.query_for(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_detects_known_credential_formats(spark):
    texts = {
        "github_token": "ghp_" + "Madeup" * 6,
        "slack_token": "xoxb-MADE-UP-TOKEN",
        "web_token": "eyJmadeup.eyJmadeup." + "madeup" * 3,
        "url_login": "://user:madeup@",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP\n-----END RSA PRIVATE KEY-----",
    }
    actual = collect_spans(
        make_documents_df(spark, enumerate(f"é {text} " for text in texts.values()))
    )
    assert_same_rows(
        actual,
        [
            (n, [(2, 2 + len(text), kind)])
            for n, (kind, text) in enumerate(texts.items())
        ],
    )


def test_scans_long_texts_without_truncation(spark):
    rows = [
        (1, "é token=madeup1 " * 30_000),
        (2, "a" * 1_000_000),
        (3, "token" + " " * 500_000 + "=madeup"),
    ]
    assert_same_rows(
        collect_spans(make_documents_df(spark, rows)),
        [(n, brute_force(text)) for n, text in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_spans(make_documents_df(spark, [])) == []


def test_job_reports_counts_and_digests_without_python_udfs(spark, larger_data_dir):
    docs = read_pandas_table(larger_data_dir, "documents")
    report_df = jobs.scan_secrets(spark, larger_data_dir)
    assert_same_rows(
        report_df,
        [
            build_span_report(doc.doc_id, brute_force(doc.text), REFERENCE_RULES)
            for doc in docs.itertuples()
        ],
    )
    assert_no_python_udfs(report_df)
