"""Vectorized tokenization, shingling and MinHash signatures for batches of texts."""

import hashlib
import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from rolescout.llm.batches import find_run_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB

_LETTER_CODE_POINT_LIMIT = 0x40000
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class SpanHasher:
    """Polynomial rolling hash that computes a 64-bit hash of any span of symbols in constant time."""

    def __init__(self, symbols: np.ndarray):
        powers, self._inverse_powers = _powers(1 << max(18, len(symbols).bit_length()))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[: len(symbols)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix_bits(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``width`` symbols."""
        window_sums = self._sums[width:] - self._sums[:-width]
        window_sums *= self._inverse_powers[: len(window_sums)]
        return _mix_bits(window_sums)


class Words(NamedTuple):
    """Concatenated words of a batch of texts. Text ``i`` spans words ``borders[i]`` to ``borders[i + 1]``."""

    hasher: SpanHasher
    borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Anchors(NamedTuple):
    """Minimizer positions. Each represents the windows of its text that start from ``first`` through ``last``."""

    text: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray


def normalize_code_points(text: str) -> np.ndarray:
    """Return lowercased code points, with 0 for any character that is not a letter, mark or digit."""
    return _build_case_folding_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )


def split_words(texts: Sequence[str]) -> Words:
    """Tokenize into case-insensitive alphanumeric words. Offsets are code point indices into the space-joined texts."""
    code_points = normalize_code_points(" ".join(texts))
    boundaries = np.flatnonzero(np.diff(code_points != 0, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    text_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    return Words(
        SpanHasher(SpanHasher(code_points).spans(starts, ends)),
        text_offsets,
        starts,
        ends,
    )


def shingle_sets(
    words: Words, width: int, text_indices: Sequence[int]
) -> list[np.ndarray]:
    """Return each selected text's sorted, distinct shingle hashes. A text under ``width`` words is one shingle."""
    shingles, sets = words.hasher.windows(width), []
    text_hashes = words.hasher.spans(words.borders[:-1], words.borders[1:])
    for text_idx in text_indices:
        start = words.borders[text_idx]
        end = words.borders[text_idx + 1] - width + 1
        sorted_hashes = np.sort(
            shingles[start:end] if start < end else text_hashes[text_idx : text_idx + 1]
        )
        sets.append(sorted_hashes[find_run_offsets(sorted_hashes)[:-1]])
    return sets


def digest(content: bytes | np.ndarray, size: int = 16) -> bytes:
    return hashlib.blake2b(content, digest_size=size).digest()


def min_hashes(sets: Sequence[np.ndarray], count: int) -> np.ndarray:
    """Return MinHash signatures of length ``count``, one row per set. The sets must be non-empty."""
    signatures = np.empty((count, len(sets)), np.uint32)
    if sets:
        values = np.concatenate(sets).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[:-1])])
        permuted = np.empty_like(values)
        multipliers = (
            _mix_bits(
                np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_BASE)
            ).astype(np.uint32)
            | 1
        )
        for multiplier, minima in zip(multipliers, signatures, strict=True):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=minima
            )
    return np.ascontiguousarray(signatures.T)


def collision_probability(
    similarity: float, rows_per_band: int, num_bands: int
) -> float:
    """Return the probability that two sets have identical MinHash values in at least one LSH band."""
    return 1 - (1 - similarity**rows_per_band) ** num_bands


def minimizers(
    hasher: SpanHasher, text_offsets: np.ndarray, ngram_size: int, window_size: int
) -> Anchors:
    """Find the minimizer of each sliding window of a text: the leftmost n-gram with the lowest hash.

    A minimizer depends only on the contents of its window, so identical windows select the same n-gram at the same
    relative offset. Adjacent windows usually share a minimizer, which keeps the sample sparse.
    """
    keys = hasher.windows(ngram_size) & ~_LOW_32_BITS_MASK
    keys |= np.arange(len(keys), dtype=np.uint64)
    covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step

    runs = find_run_offsets(keys)
    positions = (keys[runs[:-1]] & _LOW_32_BITS_MASK).astype(np.int64)
    text_idx = np.searchsorted(text_offsets, positions, side="right") - 1
    first = np.maximum(runs[:-1], text_offsets[text_idx])
    last = np.minimum(runs[1:] - 1, text_offsets[text_idx + 1] - window_size)
    return Anchors(
        *(values[first <= last] for values in (text_idx, positions, first, last))
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in ((30, _FIRST_MIXER), (27, _SECOND_MIXER)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )


@cache
def _build_case_folding_table() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[:_LETTER_CODE_POINT_LIMIT] = [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
        for character in map(chr, range(_LETTER_CODE_POINT_LIMIT))
    ]
    return table
