"""Hashed n-gram indicator features of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from pricewave.llm.text_arrays import padded

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS
PAD = 4

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D

_BYTES = np.arange(256)
# Random 64-bit codes of the byte values.
_BYTE_CODES = np.random.default_rng(3).integers(0, 2**64, 256, dtype=np.uint64)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_LETTER = ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
# Bytes of words without punctuation; bytes above ASCII belong to letters.
WORD = _LETTER | _DIGIT
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
# Character classes: letters and digits lose their identity, marks keep theirs.
CLASS = np.where(_LETTER, np.where((_BYTES >= 65) & (_BYTES <= 90), 65, 97), np.where(_DIGIT, 48, _BYTES)).astype(np.uint64)


def mixed(codes: np.ndarray, family: int) -> np.ndarray:
    """Spread 64-bit codes of one feature family over the feature numbers."""
    with np.errstate(over="ignore"):
        x = (codes + np.uint64(family)) * _MIX
        x ^= x >> np.uint64(32)
        x *= _MIX
    return (x >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(n, _BASE, np.uint64), np.full(n, inverse, np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def byte_hashes(data: np.ndarray) -> Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]:
    """A function that gives the 64-bit hashes of the byte strings from ``starts`` to ``ends`` (positions or slices)."""
    up, down = _powers(len(data) + 1)
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * up[:-1])])

    def hashes(starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        code = (prefix[ends] - prefix[starts]) * down[starts]
        code = (code ^ (code >> np.uint64(32))) * _MIX
        return code ^ (code >> np.uint64(29))

    return hashes


@dataclass
class Words:
    """The words of a block of texts: positions, owning text and hashes of any part of them."""

    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    _prefix: np.ndarray
    _down: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, owner: np.ndarray, inside: np.ndarray) -> Words:
        """Words are the runs of bytes for which ``inside`` (one flag per byte value) holds."""
        flags = np.concatenate([[False], inside[data], [False]])
        edges = np.flatnonzero(flags[1:] != flags[:-1])
        up, down = _powers(len(data))
        hashed = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up)])
        return cls(edges[::2], edges[1::2], owner[edges[::2]], hashed, down)

    def hashes(self, length: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first ``length`` bytes."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return (self._prefix[ends] - self._prefix[self.starts]) * self._down[self.starts]

    def pair_codes(self) -> np.ndarray:
        """Hash of each word with the next one, also across texts; one fewer than there are words."""
        hashes = self.hashes()
        return hashes[:-1] * _MIX + hashes[1:]


def distinct_by_text(features: list[np.ndarray], owners: list[np.ndarray], n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features: bounds per text and feature numbers, ascending."""
    keys = np.concatenate([f + (o << FEATURE_BITS) for f, o in zip(features, owners, strict=True)])
    keys = np.unique(keys)
    bounds = np.searchsorted(keys, np.arange(n_texts + 1) << FEATURE_BITS)
    return bounds, keys & (N_FEATURES - 1)


def style_features(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indicators of word unigrams and bigrams, character-class 4-grams and patterns of repeated words."""
    data, owner = padded(flat, bounds, PAD)
    classes = CLASS[data]
    shape = classes.copy()
    for back in (1, 2, 3):
        shape[back:] |= classes[:-back] << np.uint64(8 * back)
    words = Words.of(LOWER[data], owner, ~IS_SPACE)
    hashes = words.hashes()
    pairs = hashes[1:] * _MIX + hashes[:-1]
    same_text = words.owner[1:] == words.owner[:-1]
    repeat = (hashes[1:] == hashes[:-1]) & same_text
    pattern = repeat.astype(np.uint64)
    for back in (1, 2, 3):
        pattern[back:] |= repeat[:-back].astype(np.uint64) << np.uint64(back)
    features = [mixed(shape, 1), mixed(hashes, 2), mixed(pairs[same_text], 3), mixed(pattern, 4)]
    owners = [owner, words.owner, words.owner[1:][same_text], words.owner[1:]]
    return distinct_by_text(features, owners, len(bounds) - 1)


def term_features(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indicators of lower-case words without punctuation and of their first 4, 5 and 6 bytes."""
    data, owner = padded(flat, bounds, PAD)
    words = Words.of(LOWER[data], owner, WORD)
    features, owners = [mixed(words.hashes(), 5)], [words.owner]
    for length in (4, 5, 6):
        long_enough = words.ends - words.starts >= length
        features.append(mixed(words.hashes(length)[long_enough], 5 + length))
        owners.append(words.owner[long_enough])
    return distinct_by_text(features, owners, len(bounds) - 1)


def text_sums(weights: np.ndarray, bounds: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Sum of the weights of each text's features."""
    total = np.concatenate([[0.0], np.cumsum(weights[features])])
    return total[bounds[1:]] - total[bounds[:-1]]
