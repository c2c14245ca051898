"""All addresses and numbers in this file are synthetic test data or published examples."""

import random
import re

import pytest

from tabletwin.llm import jobs
from tabletwin.llm.pii import find_personal_data, redact_personal_data
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    assert_no_python_udfs,
    make_documents_df,
    build_span_report,
)
from tests.support import assert_same_rows, read_pandas_table, tuples

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"a.b _x @ @ example.org mail . . - + +1 (555) 010-0199 255 256 10.0.0.1 007 1.2 4111111111111111 0000".split(),
    *[CARD_NUMBER, "version ", "order ", " ", " ", "\n", "é", "😀", "٣"],
]


def extract_digits(value):
    return [int(character) for character in value if character in "0123456789"]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def reference_redact(text, extra_spans=()):
    parts, offset = [], 0
    for start, end, kind in sorted(
        [*extra_spans, *brute_force(text)], key=lambda span: span[0]
    ):
        parts += [text[offset:start], f"[{kind.upper()}]"] if start >= offset else []
        offset = max(offset, end)
    return text and "".join(parts) + text[offset:]


def get_scored_spans(spark, *texts):
    spans_by_id = dict(
        tuples(find_personal_data(make_documents_df(spark, enumerate(texts))))
    )
    return [
        [(text[s["start"] : s["end"]], s["kind"], s["score"]) for s in spans_by_id[n]]
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 30 + "1.2.3.4",
        "😀" * 511 + " a@b.c " * 200,
        None,
        "",
    ]
    return [*enumerate(texts), (None, CARD_NUMBER), (5, "a@b.c"), (5, "a@b.c")]


def test_spans_match_brute_force(spark, rows):
    actual = tuples(find_personal_data(make_documents_df(spark, rows)))
    expected = [(doc_id, brute_force(text)) for doc_id, text in rows]
    assert {span[2] for _, spans in expected for span in spans} == set(REFERENCE_RULES)
    assert_same_rows(
        [
            (n, [(s["start"], s["end"], s["kind"]) for s in spans])
            for n, spans in actual
        ],
        expected,
    )


def test_redaction_replaces_only_detected_spans(spark, rows):
    expected = [
        (doc_id, reference_redact(text), *["kept"] * len(CONFLICTING_COLUMN_NAMES))
        for doc_id, text in rows
    ]
    assert_same_rows(redact_personal_data(make_documents_df(spark, rows)), expected)


def test_iban_requires_valid_checksum(spark):
    spaced = "GB82 WEST 1234 5698 7654 32"
    compact = "DE89370400440532013000"
    actual = get_scored_spans(
        spark, f"{spaced} BIC", compact, spaced.replace("82", "83")
    )
    assert actual == [[(spaced, "iban", 0.85)], [(compact, "iban", 0.85)], []]


def test_context_words_adjust_score(spark):
    actual = get_scored_spans(
        spark,
        CARD_NUMBER,
        f"Visa: {CARD_NUMBER}",
        f"{CARD_NUMBER} is the order",
        f"visa{' ' * 50}{CARD_NUMBER}",
        f"discard {CARD_NUMBER}",
    )
    assert [spans[0][2] for spans in actual] == [0.75, 1.0, 0.55, 0.75, 0.75]


def test_low_confidence_patterns_require_context_words(spark):
    actual = get_scored_spans(
        spark,
        "SSN 123-45-6789",
        "123-45-6789",
        "SSN 000-45-6789",
        "call 202-555-0143",
        "202-555-0143",
    )
    assert [[span[1] for span in spans] for spans in actual] == [
        ["ssn"],
        [],
        [],
        ["local_phone"],
        [],
    ]


def test_redacts_long_texts_without_truncation(spark):
    texts = [
        "é a@b.org " * 30_000,
        "1" * 500_000,
        "a" * 500_000 + " @",
        "x@" + "a." * 200_000 + "b",
        "1 " * 200_000,
    ]
    expected = ["é [EMAIL] " * 30_000, *texts[1:3], "[EMAIL]", texts[4]]
    redacted_df = redact_personal_data(
        make_documents_df(spark, enumerate(texts))
    ).select("doc_id", "text")
    assert [text == expected[n] for n, text in tuples(redacted_df)] == [True] * len(
        texts
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_personal_data(make_documents_df(spark, [])).isEmpty()
        and redact_personal_data(make_documents_df(spark, [])).isEmpty()
    )


def test_job_reports_counts_and_digests_without_python_udfs(spark, larger_data_dir):
    docs = read_pandas_table(larger_data_dir, "documents")
    report_df = jobs.scan_personal_data(spark, larger_data_dir)
    assert_same_rows(
        report_df,
        [
            build_span_report(doc.doc_id, brute_force(doc.text), REFERENCE_RULES)
            for doc in docs.itertuples()
        ],
    )
    assert_no_python_udfs(report_df)
