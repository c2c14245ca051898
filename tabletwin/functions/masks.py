"""Salted, deterministic, format-preserving masking.

Letters map to letters of the same case, digits map to digits and other characters are unchanged. The masks run as
Arrow UDFs on purpose: a salt inside a SQL expression would leak into every query plan and event log.
"""

from __future__ import annotations

import hashlib
import hmac
import itertools
import random
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, TimestampType

from tabletwin.functions.siphash import siphash
from tabletwin.functions.sql import quoted
from tabletwin.functions.values import (
    EPOCH,
    LAST_MICROSECOND,
    MICROS_PER_DAY,
    MICROSECOND,
    epoch_micros,
)

# An alphabet is a (first code point, size) pair.
Alphabet = tuple[int, int]
UPPERCASE_LETTERS: Alphabet = (ord("A"), 26)
LOWERCASE_LETTERS: Alphabet = (ord("a"), 26)
DIGITS: Alphabet = (ord("0"), 10)

FEISTEL_ROUNDS = 8
MAX_SHORT_KEY_LENGTH = 20
CHUNK_BYTES = 1 << 20
# Years 1 to 9999, as offsets from the Unix epoch.
VALID_DAYS = range(-719_162, LAST_MICROSECOND // MICROS_PER_DAY + 1)
VALID_MICROS = range(VALID_DAYS.start * MICROS_PER_DAY, LAST_MICROSECOND + 1)


class MissingSaltError(ValueError):
    """Raised when masking is requested without a salt."""


def mask(column: Column | str, salt: str | None) -> Column:
    """Replace letters and digits of any script with uniform draws keyed by the whole value.

    Equal values get equal masks. Distinct values can collide, so use :func:`mask_one_to_one` for key columns.
    """
    return _map_distinct_values(
        partial(_substitute_characters, key=_derive_key(salt, b"redraw")), column
    )


def mask_one_to_one(column: Column | str, salt: str | None) -> Column:
    """Permute the values within each format, so distinct keys never collide. Only ASCII characters are replaced."""
    return _map_distinct_values(
        partial(_permute, key=_derive_key(salt, b"permute")), column
    )


def mask_time_key(field: StructField, salt: str | None) -> Column:
    """Permute dates or timestamps within years 1 to 9999. Ordering and intervals are not preserved.

    An out-of-range value fails the job instead of passing through unmasked.
    """
    key = _derive_key(salt, b"time")
    is_date = isinstance(field.dataType, DateType)
    name = field.name
    valid_range = VALID_DAYS if is_date else VALID_MICROS

    @F.arrow_udf(LongType())
    def permute_offsets(column: pa.Array) -> pa.Array:
        offsets = column.fill_null(0).to_numpy().astype(np.int64)
        if ((offsets < valid_range.start) | (offsets >= valid_range.stop)).any():
            raise ValueError(
                f"{name} holds a key outside the years 1 to 9999, which has no mask."
            )
        masked = (
            _permute_with_cycle_walking(
                offsets - valid_range.start, key, len(valid_range)
            )
            + valid_range.start
        )
        return pa.array(masked, mask=column.is_null().to_numpy(zero_copy_only=False))

    if is_date:
        return F.date_from_unix_date(
            permute_offsets(F.unix_date(quoted(name))).cast("int")
        )
    micros = permute_offsets(F.expr(epoch_micros(field)))
    has_timezone = isinstance(field.dataType, TimestampType)
    return (
        F.timestamp_micros(micros)
        if has_timezone
        else F.expr(EPOCH) + F.expr(MICROSECOND) * micros
    )


def mask_compatible(column: Column | str, salt: str | None) -> Column:
    """Apply the legacy mask, for extracts that must join with those delivered by earlier releases.

    Characters come from a Mersenne Twister seeded with 64 bits of the value's HMAC-SHA256.
    """
    return _map_distinct_values(
        partial(_apply_chained_shifts, key=_encode_salt(salt)), column
    )


def format_pattern(column: Column | str) -> Column:
    """Return the format that masking preserves: 'A' for uppercase letters, 'a' for other letters, '9' for digits."""
    lower_masked = F.regexp_replace(column, r"[\p{L}&&[^\p{Lu}]]", "a")
    unicode_pattern = F.regexp_replace(
        F.regexp_replace(lower_masked, r"\p{Lu}", "A"), r"\p{Nd}", "9"
    )
    is_ascii = F.length(column) == F.octet_length(column)
    return F.when(
        is_ascii, F.mask(column, F.lit("A"), F.lit("a"), F.lit("9"))
    ).otherwise(unicode_pattern)


def _encode_salt(salt: str | None) -> bytes:
    if not salt:
        raise MissingSaltError("Masking needs a salt that is not empty.")
    return salt.encode()


def _derive_key(salt: str | None, purpose: bytes) -> bytes:
    return hmac.digest(_encode_salt(salt), purpose, "sha256")


def _map_distinct_values(
    transform: Callable[[list[str]], list[str]], column: Column | str
) -> Column:
    """Apply ``transform`` once to each distinct value in an Arrow batch, in chunks of bounded size."""

    def mask_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        texts = encoded.dictionary.to_pylist()
        chunk_ids = (
            np.cumsum(pc.binary_length(encoded.dictionary).to_numpy()) // CHUNK_BYTES
        )
        bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
        results = [
            text
            for start, end in zip(bounds, bounds[1:])
            for text in transform(texts[start:end])
        ]
        return pa.array(results, values.type).take(encoded.indices)

    return F.arrow_udf(mask_batch, StringType())(column)


def _get_alphabet(
    character: str, is_digit: Callable[[str], bool] = str.isdecimal
) -> Alphabet:
    """Return the replacement alphabet for ``character``. An unmasked character gets an alphabet of just itself."""
    if is_digit(character):
        return DIGITS
    if not character.isalpha():
        return ord(character), 1
    return UPPERCASE_LETTERS if character.isupper() else LOWERCASE_LETTERS


def _get_ascii_alphabet(character: str) -> Alphabet:
    return _get_alphabet(character) if character.isascii() else (ord(character), 1)


class _EncodedTexts:
    """Concatenated strings, encoded as a format plus the alphabet position of each maskable character."""

    def __init__(
        self, texts: list[str], get_alphabet: Callable[[str], Alphabet]
    ) -> None:
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        code_counts = np.bincount(codes, minlength=1)
        first_codes, sizes = np.ones((2, len(code_counts)), "<u4")
        for code in np.flatnonzero(code_counts):
            first_codes[code], sizes[code] = get_alphabet(chr(code))
        self._format = first_codes.take(codes)
        self._places = np.flatnonzero(sizes.take(codes) > 1)
        self._bounds = list(itertools.accumulate(map(len, texts), initial=0))
        self.counts = np.diff(np.searchsorted(self._places, self._bounds))
        self.sizes, self.positions = (
            sizes.take(codes[self._places]),
            (codes - self._format)[self._places],
        )

    def earlier(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``values`` over the maskable characters of each string."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[:-1] - np.repeat(
            prefix_sums[np.cumsum(self.counts) - self.counts], self.counts
        )

    def texts(self, positions: np.ndarray | int) -> list[str]:
        """Decode the strings using the given alphabet positions. All-zero positions yield the format patterns."""
        codes = self._format.copy()
        codes[self._places] += np.asarray(positions, "<u4")
        joined = codes.tobytes().decode("utf-32-le")
        return [joined[start:end] for start, end in itertools.pairwise(self._bounds)]

    def draws(self, key: bytes, texts: list[str]) -> np.ndarray:
        """Draw an alphabet position per maskable character from a keyed hash of the matching entry in ``texts``."""
        pairs = zip(texts, self.counts.tolist())
        stream = b"".join(
            [
                hashlib.shake_256(key + text.encode()).digest(4 * count)
                for text, count in pairs
            ]
        )
        return np.frombuffer(stream, "<u4") % self.sizes


def _substitute_characters(texts: list[str], key: bytes) -> list[str]:
    encoded = _EncodedTexts(texts, _get_alphabet)
    return encoded.texts(encoded.draws(key, texts))


def _permute(texts: list[str], key: bytes) -> list[str]:
    """Permute strings with a Feistel network (Bellare et al., "Format-Preserving Encryption", 2009).

    Each round shifts one half of the characters by a keyed hash of the other half and the format. Every round is
    invertible, so the mapping is one-to-one.
    """
    if max(map(len, texts), default=0) <= MAX_SHORT_KEY_LENGTH:
        return _permute_as_numbers(texts, key)
    short_results = iter(
        _permute_as_numbers(
            [text for text in texts if len(text) <= MAX_SHORT_KEY_LENGTH], key
        )
    )
    long_results = iter(
        _permute_as_text(
            [text for text in texts if len(text) > MAX_SHORT_KEY_LENGTH], key
        )
    )
    return [
        next(short_results if len(text) <= MAX_SHORT_KEY_LENGTH else long_results)
        for text in texts
    ]


def _permute_as_text(texts: list[str], key: bytes) -> list[str]:
    encoded = _EncodedTexts(texts, _get_ascii_alphabet)
    positions = encoded.positions
    half = encoded.earlier(encoded.sizes > 1) % 2
    for round_index in range(FEISTEL_ROUNDS):
        shifts = encoded.draws(
            key + bytes([round_index]),
            encoded.texts(positions * (half != round_index % 2)),
        )
        positions = (positions + shifts * (half == round_index % 2)) % encoded.sizes
    return encoded.texts(positions)


def _permute_as_numbers(texts: list[str], key: bytes) -> list[str]:
    """Permute short keys. Each half fits in one integer, so a Feistel round takes only a few vectorized operations."""
    encoded = _EncodedTexts(texts, _get_ascii_alphabet)
    formats = encoded.texts(0)
    key_by_format = {
        fmt: hashlib.blake2b(fmt.encode(), key=key, digest_size=16).digest()
        for fmt in set(formats)
    }
    keys = (
        np.frombuffer(b"".join(map(key_by_format.get, formats)), "<u8")
        .reshape(-1, 2)
        .T.copy()
    )

    num_pairs = (encoded.counts.max(initial=0) + 1) // 2
    is_used = (np.arange(2 * num_pairs) < encoded.counts[:, None]).reshape(
        len(texts), num_pairs, 2
    )
    digits = np.zeros(is_used.shape, np.uint8)
    bases = np.ones(is_used.shape, np.uint8)
    digits[is_used], bases[is_used] = encoded.positions, encoded.sizes
    halves = np.zeros((2, len(texts)), np.uint64)
    moduli = np.ones((2, len(texts)), np.uint64)
    for pair in range(num_pairs):
        halves = halves * bases[:, pair].T + digits[:, pair].T
        moduli = moduli * bases[:, pair].T
    for round_index in range(FEISTEL_ROUNDS):
        half = round_index % 2
        shifts = siphash(keys, halves[1 - half] << 8 | round_index) >> 1
        halves[half] = (halves[half] + shifts) % moduli[half]
    for pair in reversed(range(num_pairs)):
        halves, digits[:, pair].T[:] = np.divmod(halves, bases[:, pair].T)
    return encoded.texts(digits[is_used])


def _permute_with_cycle_walking(
    values: np.ndarray, key: bytes, domain_size: int
) -> np.ndarray:
    """Permute integers in ``[0, domain_size)`` with a Feistel network, re-encrypting results until they're in range."""
    values = values.astype(np.uint64)
    half_bits = (domain_size.bit_length() + 1) // 2
    pending = np.arange(len(values))
    low_mask = (1 << half_bits) - 1
    while len(pending):
        keys = np.frombuffer(key[:16], "<u8")[:, None].repeat(len(pending), axis=1)
        left = values[pending] >> half_bits
        right = values[pending] & low_mask
        for round_index in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                siphash(keys, right << 8 | round_index) & low_mask
            )
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= domain_size]
    return values.view(np.int64)


def _apply_chained_shifts(texts: list[str], key: bytes) -> list[str]:
    encoded = _EncodedTexts(texts, partial(_get_alphabet, is_digit=str.isdigit))
    sizes = iter(encoded.sizes.tolist())
    rng, positions = random.Random(), []
    for text, count in zip(texts, encoded.counts):
        rng.seed(int.from_bytes(hmac.digest(key, text.encode(), "sha256")[:8], "big"))
        positions += [rng.randrange(next(sizes)) for _ in range(count)]
    return encoded.texts(np.array(positions))
