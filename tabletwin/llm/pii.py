"""Detect and redact personal data (PII) using regex patterns, validators and context-based confidence scores."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.llm import spans

MIN_SCORE = 0.5
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def is_card_number(value: Column) -> Column:
    """Check whether ``value`` has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.when(has_digits(12, 19)(value), checksum % 10 == 0).otherwise(False)


def is_iban(value: Column) -> Column:
    """Check whether ``value`` has a valid IBAN mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.translate(value, " ", ""), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII.

    Matches of the Java regular expression ``pattern`` that pass ``validator`` get the base ``score``. A nearby
    keyword from ``supporting`` raises the score, and one from ``doubting`` lowers it. Every match must contain
    ``marker``, or a digit if no marker is set; texts without it are skipped.
    """

    kind: str
    pattern: str
    score: float
    validator: Callable[[Column], Column] | None = None
    supporting: tuple[str, ...] = ()
    doubting: tuple[str, ...] = ()
    marker: str | None = None


# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows without changing the matches.
# A validated email, IP address, card or phone number stays above MIN_SCORE even with the context penalty.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        supporting=("email", "e-mail", "mail", "contact"),
        marker="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        is_ip_address,
        supporting=("ip", "address", "host", "server", "client"),
        doubting=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.75,
        is_card_number,
        supporting=("card", "credit", "debit", "visa", "mastercard", "amex"),
        doubting=("order", "tracking", "isbn", "serial"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        has_digits(9, 15),
        supporting=("phone", "tel", "call", "mobile", "fax"),
        marker="+",
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        0.85,
        is_iban,
        supporting=("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        is_social_security_number,
        supporting=("ssn", "social security", "taxpayer"),
        doubting=("order", "part", "serial"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        supporting=("phone", "tel", "call", "mobile", "fax"),
        doubting=("order", "part", "serial"),
    ),
)


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    if not words:
        return F.lit(0)
    return context.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
    ).cast("int")


def _find_scored_spans(
    text: Column, has_digit: Column, recognizer: Recognizer
) -> Column:
    def score_match(match: Column) -> Column:
        boost = CONTEXT_BOOST * _contains_any_word(
            match["context"], recognizer.supporting
        )
        penalty = CONTEXT_PENALTY * _contains_any_word(
            match["context"], recognizer.doubting
        )
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            F.round(F.least(recognizer.score + boost - penalty, F.lit(1.0)), 4).alias(
                "score"
            ),
        )

    matches = spans.find_matches(text, recognizer.pattern)
    if recognizer.validator:
        matches = F.filter(matches, lambda match: recognizer.validator(match["value"]))
    may_match = text.contains(recognizer.marker) if recognizer.marker else has_digit
    return F.when(may_match, F.transform(matches, score_match)).otherwise(F.array())


def personal_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans ``(start, end, kind, score)`` in ``text`` that score at least ``min_score``.

    Spans are sorted by start and kind. Recognizers run independently, so their spans may overlap. A match that
    fails validation is dropped and its text isn't rescanned. Null and empty texts have no spans, and texts are
    never truncated.
    """

    def run_recognizers(has_digit: Column) -> Column:
        return spans.merge_by_start(
            [
                _find_scored_spans(text, has_digit, recognizer)
                for recognizer in recognizers
            ]
        )

    return F.filter(
        spans.let(text.rlike("[0-9]"), run_recognizers),
        lambda span: span["score"] >= min_score,
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicates and null ids; see :func:`personal_spans`."""
    return docs.select(
        "doc_id", personal_spans(F.col("text"), recognizers, min_score).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the personal data in ``text`` by marks such as ``[EMAIL]``. Rows, nulls and other columns stay."""
    text = F.col("text")
    return docs.withColumn(
        "text", spans.redact_spans(text, personal_spans(text, recognizers, min_score))
    )
