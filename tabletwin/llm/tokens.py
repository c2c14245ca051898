"""Tokenize batches of texts with a byte-level BPE tokenizer, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tabletwin.llm import arrays

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The regex that a byte-level tokenizer uses to split text before applying BPE merges.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary; the rest map to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
THREE_BYTE_LEAD = 0xE0
MAX_PLAIN_BYTES = 256


def read_tokenizer_json(path: str | None = None) -> str:
    """Read and validate a byte-level BPE ``tokenizer.json``; defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_standard_splits = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_cross_word_tokens = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in config["added_tokens"]
    )
    if (
        config["model"].get("type", "BPE") != "BPE"
        or config["normalizer"]
        or not has_standard_splits
        or has_cross_word_tokens
    ):
        raise ValueError(
            "The tokenizer must be a byte-level BPE that doesn't normalize text or add or strip spaces."
        )
    return tokenizer_json


class WordwiseTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)`` at a fraction of the cost.

    No token crosses the boundary before a space that is followed by a visible character. Texts are split at these
    boundaries, and a batch's distinct words are encoded in one call to ``tiktoken`` with the same vocabulary. Words
    fall back to ``tokenizers`` when the two libraries could disagree: those containing added tokens or characters
    that newer Unicode versions may classify differently.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable_bytes)}
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"].items()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocabulary
            if token not in self._added
        }
        self._merger = tiktoken.Encoding(
            "wordwise",
            pat_str=PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [*UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in self._added)]
        ] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them. Null is treated as empty."""
        data, offsets = arrays.utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._opens_word[data[spaces + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = self._are_plain(words)
        data, offsets = arrays.utf8_bytes(words.filter(is_plain))
        ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        plain_ids = arrays.list_array(
            ids, np.searchsorted(arrays.offsets_of(self._token_bytes[ids]), offsets)
        )
        fallback_ids = [
            self._tokenizer.encode(w, add_special_tokens=False).ids
            for w in words.filter(~is_plain).tolist()
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [plain_ids, pa.array(fallback_ids, plain_ids.type)]
        ).take(indices)

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words eligible for the ``tiktoken`` fast path.

        They are short, contain only one- and two-byte characters and no added tokens, and start at a split boundary,
        so they don't merge when concatenated.
        """
        data, offsets = arrays.utf8_bytes(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_plain = (data[starts] == ord(" ")) & self._opens_word[
            data.take(starts + 1, mode="clip")
        ]
        is_plain &= (
            (lengths > 1)
            & (lengths <= MAX_PLAIN_BYTES)
            & (np.maximum.reduceat(data, starts) < THREE_BYTE_LEAD)
        )
        for token in self._added:
            is_plain &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        return is_plain
