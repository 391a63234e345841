"""XXH64 over numpy arrays, for choices inside tasks that must agree with those made in SQL."""

from __future__ import annotations

import numpy as np

_SEED = 42
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def xxhash64(*columns: np.ndarray | str) -> np.ndarray:
    """Like SQL's ``xxhash64``, for arrays of 64-bit integers and for constant texts of under 8 bytes."""
    state = np.array([_SEED], np.uint64)
    for column in columns:
        state = (
            _hash_text(state, column.encode())
            if isinstance(column, str)
            else _hash_integers(state, column)
        )
        state = (state ^ state >> 33) * _P2
        state = (state ^ state >> 29) * _P3
        state ^= state >> 32
    return state.view(np.int64)


def _hash_integers(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (
        _rotate_left(
            (state + _P5 + 8) ^ (_rotate_left(values.view(np.uint64) * _P2, 31) * _P1),
            27,
        )
        * _P1
        + _P4
    )


def _hash_text(state: np.ndarray, text: bytes) -> np.ndarray:
    if len(text) >= 8:
        raise ValueError("a text must have fewer than 8 bytes")
    state = state + _P5 + len(text)
    in_words = len(text) // 4 * 4
    for word in np.frombuffer(text[:in_words], "<u4").astype(np.uint64) * _P1:
        state = _rotate_left(state ^ word, 23) * _P2 + _P3
    for byte in np.frombuffer(text[in_words:], np.uint8).astype(np.uint64) * _P5:
        state = _rotate_left(state ^ byte, 11) * _P1
    return state


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
