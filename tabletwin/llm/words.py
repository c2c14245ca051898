"""Vectorized word tokenization of Arrow string arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabletwin.llm import arrays


class Words(NamedTuple):
    """The words of a batch of texts, stored in flat arrays.

    Attributes:
        data: The concatenated UTF-8 bytes of the texts.
        offsets: The start offset of each text in ``data``, followed by the end offset of the last text.
        starts: The start offset of each word in ``data``.
        lengths: The length of each word in bytes.
        spelled: Each word with its ASCII letters lowercased.
        firsts: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    spelled: pa.Array
    firsts: np.ndarray

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word in ``word_indices``."""
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def code_points_before(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert ``byte_offsets`` in ``data`` to code point offsets within the texts at ``text_indices``."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        byte_ranges = np.stack([self.offsets[text_indices], byte_offsets])
        return np.diff(
            byte_ranges - np.searchsorted(continuation_offsets, byte_ranges), axis=0
        )[0]


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split ``texts`` into words on the ASCII ``separators``. A null text has no words."""
    data, offsets = arrays.utf8_bytes(texts)
    starts, lengths = arrays.find_runs(~is_in_byte_set(data, separators), offsets)
    word_buffer = pa.py_buffer(data.tobytes().translate(None, separators).lower())
    lowercased = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(arrays.offsets_of(lengths)), word_buffer
    )
    return Words(
        data, offsets, starts, lengths, lowercased, np.searchsorted(starts, offsets)
    )
