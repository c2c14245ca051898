"""Safe building blocks for Spark SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence


def quoted(column: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + column.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Build a string literal. ``$`` is escaped to prevent Spark's ``${...}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(value: float) -> str:
    return f"({float(value)!r}D)"


def double_array(values: Iterable[float]) -> str:
    """Build an array of doubles that the optimizer constant-folds into a single literal."""
    return f"from_json('{json.dumps([float(value) for value in values])}', 'array<double>')"


def long_array(values: Iterable[int]) -> str:
    return (
        f"from_json('{json.dumps([int(value) for value in values])}', 'array<bigint>')"
    )


def string_array(values: Iterable[str | None]) -> str:
    return f"from_json({string_literal(json.dumps(list(values)))}, 'array<string>')"


def interval_search_steps(
    starts: Sequence[float], value: str, index_col: str
) -> list[str]:
    """Build a 4-ary search for the index of the last entry <= ``value`` in the ascending ``starts``, or 0 if none.

    Each expression computes the next value of ``index_col``. As successive projections they compile to plain
    comparisons, whereas a loop in a lambda would be interpreted. Don't filter on the result in the same stage:
    predicate pushdown would inline the steps into each other.
    """
    starts, steps = list(starts), []
    for shift in reversed(range(0, max(0, len(starts) - 1).bit_length(), 2)):
        pivot_lists, prefix = (starts[i << shift :: 4 << shift] for i in (1, 2, 3)), (
            index_col if steps else "0"
        )
        terms = (
            f"IF(get({double_array(pivots)}, {prefix}) <= {value}, 1, 0)"
            for pivots in pivot_lists
            if pivots
        )
        steps.append(f"shiftleft({prefix}, 2) + {' + '.join(terms)}")
    return steps or ["0"]


def explode_records(records: Iterable[dict[str, object]]) -> str:
    """Build a SQL generator that explodes each input row into one row per ``{column: expression}`` record."""
    structs = (
        ", ".join(f"'{name}', {value}" for name, value in record.items())
        for record in records
    )
    return (
        "inline(array("
        + ", ".join(f"named_struct({struct})" for struct in structs)
        + "))"
    )
