"""Vectorized SipHash-2-4 (Aumasson and Bernstein, 2012) for messages of a single 64-bit word."""

from __future__ import annotations

import numpy as np

# Initialization constants from the SipHash specification.
INITIAL_STATE = np.frombuffer(b"somepseudorandomlygeneratedbytes", ">u8").astype(
    np.uint64
)
LENGTH_WORD = np.uint64(8 << 56)


def siphash(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the keyed hash of each word. The two rows of ``keys`` hold the halves of each word's 128-bit key."""
    state = [keys[i % 2] ^ INITIAL_STATE[i] for i in range(4)]
    for word in (words, LENGTH_WORD):
        state[3] ^= word
        _sip_rounds(*state, times=2)
        state[0] ^= word
    state[2] ^= 0xFF
    _sip_rounds(*state, times=4)
    return state[0] ^ state[1] ^ state[2] ^ state[3]


def _sip_rounds(
    v0: np.ndarray, v1: np.ndarray, v2: np.ndarray, v3: np.ndarray, times: int
) -> None:
    for _ in range(times):
        for acc, addend, addend_rot, acc_rot in (
            (v0, v1, 13, 32),
            (v2, v3, 16, 0),
            (v0, v3, 21, 0),
            (v2, v1, 17, 32),
        ):
            acc += addend
            _rotate_left(addend, addend_rot)
            addend ^= acc
            _rotate_left(acc, acc_rot)


def _rotate_left(words: np.ndarray, bits: int) -> None:
    if bits:
        np.bitwise_or(words << bits, words >> (64 - bits), out=words)
