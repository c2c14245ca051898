"""Deterministic random draws derived from a seed, a stream name and a row identifier.

``rand()`` depends on partitioning, so a recomputed parent table could be inconsistent with its child tables.
Hash-based draws produce the same rows regardless of partitioning or task retries.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tabletwin.functions.sql import string_array

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN_GAMMA, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def draw_uniforms(seeds: np.ndarray, counters: int | np.ndarray) -> np.ndarray:
    """Return the uniform draws in (0, 1) at positions ``counters`` for uint64 ``seeds``. For use inside tasks."""
    bits = seeds + np.array(counters, np.uint64, ndmin=1) * _GOLDEN_GAMMA
    bits = (bits ^ (bits >> 30)) * _FIRST_MIX
    bits = (bits ^ (bits >> 27)) * _SECOND_MIX
    return (((bits ^ (bits >> 31)) >> 12) + 0.5) / 2**52


@dataclass(frozen=True)
class RandomDraws:
    """Builds SQL for random draws keyed by the row identifier expression ``row``. Named streams are independent."""

    seed: int
    scope: str
    row: str

    def per(self, row_expr: str) -> RandomDraws:
        """Return the same streams keyed by a different row identifier expression."""
        return RandomDraws(self.seed, self.scope, row_expr)

    def constant(self, stream: str) -> int:
        """Return a random 63-bit integer that is the same for every row."""
        digest = hashlib.sha256(repr((self.seed, self.scope, stream)).encode()).digest()
        return int.from_bytes(digest[:8], "big") >> 1

    def bits(self, stream: str) -> str:
        return f"xxhash64({self.constant(stream)}L, {self.row})"

    def uniform(self, stream: str) -> str:
        """Draw a double strictly between 0 and 1."""
        return f"((shiftrightunsigned({self.bits(stream)}, 12) + 0.5D) / {2**52}D)"

    def integer(self, stream: str, low: int, high: int) -> str:
        """Draw an integer between ``low`` and ``high``, inclusive."""
        return f"({low} + pmod({self.bits(stream)}, {high - low + 1}))"

    def choice(self, stream: str, options: Sequence[str | None]) -> str:
        """Draw one of ``options``. Lists of equal length get the same index from the same stream."""
        return f"{string_array(options)}[CAST({self.integer(stream, 0, len(options) - 1)} AS INT)]"

    def day(self, stream: str, start: dt.date, end: dt.date) -> str:
        """Draw a date between ``start`` and ``end``, inclusive."""
        return f"date_add(DATE '{start}', CAST({self.integer(stream, 0, (end - start).days)} AS INT))"
