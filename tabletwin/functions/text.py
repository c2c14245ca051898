"""Column expressions for log messages and source code."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabletwin.functions.sql import string_array

WHITESPACE = r"\p{IsWhite_Space}"
REDACTED = "<redacted>"


def regex_literal(text: str) -> str:
    """Escape ``text`` so that it matches literally in a Java regex."""
    return "".join(
        character if character.isalnum() else rf"\x{{{ord(character):x}}}"
        for character in text
    )


def redact(message: Column | str, names: Iterable[str]) -> Column:
    """Redact the value of every ``name=value`` pair for the given names.

    A value ends at a comma or whitespace. Names are applied sequentially in code-point order, so the
    result does not depend on their input order.
    """
    names = sorted({name for name in names if name})
    patterns = [
        f"({regex_literal(name)}{WHITESPACE}*+={WHITESPACE}*+)[^,{WHITESPACE}]+"
        for name in names
    ]
    rules = F.arrays_zip(
        F.expr(string_array(names)).alias("name"),
        F.expr(string_array(patterns)).alias("pattern"),
    )

    def apply_rule(text: Column, rule: Column) -> Column:
        redacted = F.regexp_replace(text, rule["pattern"], "$1" + REDACTED)
        return F.when(text.contains(rule["name"]), redacted).otherwise(text)

    return F.aggregate(rules, message, apply_rule)


def split_lines(text: Column | str) -> Column:
    """Split text into lines on any mix of LF, CRLF and CR."""
    return F.split(text, r"\r\n?|\n")


def strip_trailing_whitespace(text: Column | str) -> Column:
    """Remove trailing Unicode whitespace."""
    return F.regexp_replace(text, rf"(?<!{WHITESPACE}){WHITESPACE}++\z", "")
