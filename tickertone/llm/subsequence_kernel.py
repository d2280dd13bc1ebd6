"""Gap-weighted subsequence kernel (Lodhi et al., 2002) on text windows, with Nystrom features.

The similarity of two windows is based on their shared three-symbol subsequences. An occurrence may
skip up to `MAX_GAP` symbols, and its weight decays with each one skipped. This makes the kernel
robust to letters, spaces or punctuation inserted into a word. Windows are normalized by a norm that
depends only on their length, so a linear function can be evaluated on all windows of a text using
prefix sums.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

from tickertone.llm.text_blocks import concat_ranges, run_starts

GAP_DECAY = 0.75
MAX_GAP = 3

# A window has at most `MAX_WORDS` words. Words longer than `_MAX_WORD_LETTERS` count as several.
MAX_WORDS = 2
_MAX_WORD_LETTERS = 24
_MIN_SPACED_LETTERS = 4

# Each run of non-letters is encoded as one word break. The letters a-z take the next 26 symbols,
# and all other letters are hashed into the following 100.
_N_SYMBOLS = 128
_BREAK, _N_ASCII, _N_SHARED = 0, 26, 100

# Offsets of a subsequence's second and third symbols, relative to the first.
_GAP_PATTERNS = list(combinations(range(1, MAX_GAP + 3), 2))
_WINDOWS_PER_BATCH = 256


@dataclass(frozen=True)
class Windows:
    """Sliding word windows over a batch of encoded texts.

    Window `i` is in text `owners[i]` and spans `symbols[starts[i]]` through `symbols[ends[i]]`.
    """

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Self:
        """Build windows of up to `MAX_WORDS` words, including the surrounding word breaks.

        Spaced-out letters are joined into a single word.
        """
        symbols, text_ids = _encode_texts(texts)
        boundaries = _find_window_boundaries(symbols)
        pairs = [(boundaries[:-n], boundaries[n:]) for n in range(1, MAX_WORDS + 1)]
        starts, ends = map(np.concatenate, zip(*pairs))
        is_valid = (text_ids[starts] == text_ids[ends]) & (
            ends - starts <= _MAX_WORD_LETTERS + 1
        )
        return cls(
            symbols, starts[is_valid], ends[is_valid], text_ids[starts[is_valid]]
        )

    def spellings(self, indices: np.ndarray) -> list[bytes]:
        """Return the encoded symbols of the windows at `indices`."""
        encoded = self.symbols.tobytes()
        ends = (self.ends[indices] + 1).tolist()
        return [
            encoded[start:end]
            for start, end in zip(self.starts[indices].tolist(), ends)
        ]

    def evaluate(self, weights: np.ndarray) -> np.ndarray:
        """Score each window using the subsequence weights from `Landmarks.folded`.

        The cost is independent of the number of landmarks.
        """
        weights_by_gap = np.zeros((MAX_GAP + 1, len(self.symbols) + 1), np.float32)
        for last_offset, subseq_ids in _iter_subsequences(self.symbols):
            weights_by_gap[last_offset - 2, 1 : len(subseq_ids) + 1] += weights.take(
                subseq_ids
            )
        totals = np.zeros(len(self.starts))
        for gap, values in enumerate(weights_by_gap):
            prefix_sums = np.cumsum(values, dtype=float)
            stops = np.maximum(self.ends - gap - 1, self.starts)
            totals += GAP_DECAY**gap * (prefix_sums[stops] - prefix_sums[self.starts])
        return totals / _kernel_norms(self.ends - self.starts + 1)

    def best(self, scores: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window among `candidates`."""
        ranked = candidates[np.lexsort((-scores[candidates], self.owners[candidates]))]
        return ranked[run_starts(self.owners[ranked])]

    def clear_of(self, best: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` that do not overlap their text's `best` window."""
        best_in_text = best[np.searchsorted(self.owners[best], self.owners[candidates])]
        is_before = self.ends[candidates] <= self.starts[best_in_text]
        return candidates[
            is_before | (self.starts[candidates] >= self.ends[best_in_text])
        ]


class Landmarks:
    """Nystrom landmarks: encoded windows whose span approximates the kernel's feature space."""

    def __init__(self, sequences: Sequence[bytes]):
        rows, subseq_ids, weights = _subsequence_occurrences(sequences)
        unique_ids = np.unique(subseq_ids)
        self._lines = np.zeros(_N_SYMBOLS**3, np.int32)
        self._lines[unique_ids] = 1 + np.arange(len(unique_ids))
        profiles = np.zeros((1 + len(unique_ids), len(sequences)))
        np.add.at(profiles, (self._lines[subseq_ids], rows), weights)
        eigvals, eigvecs = np.linalg.eigh(profiles.T @ profiles)
        whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        self._basis = (profiles @ whitening).astype(np.float32)

    def features(self, sequences: Sequence[bytes]) -> np.ndarray:
        """Return the Nystrom features: whitened kernel values against the landmarks.

        Inner products of these features approximate the kernel.
        """
        result = np.zeros((len(sequences), self._basis.shape[1]), np.float32)
        for start in range(0, len(sequences), _WINDOWS_PER_BATCH):
            batch = sequences[start : start + _WINDOWS_PER_BATCH]
            rows, subseq_ids, weights = _subsequence_occurrences(batch)
            basis_rows, columns = np.unique(
                self._lines[subseq_ids], return_inverse=True
            )
            profiles = np.bincount(
                rows * len(basis_rows) + columns, weights, len(batch) * len(basis_rows)
            )
            profiles = profiles.reshape(len(batch), -1).astype(np.float32)
            result[start : start + len(batch)] = profiles @ self._basis[basis_rows]
        return result

    def folded(self, weights: np.ndarray) -> np.ndarray:
        """Convert linear weights over `features` into one weight per subsequence."""
        return (self._basis @ weights.astype(np.float32))[self._lines]


def _encode_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts, each padded with word breaks, and return the symbols and their text indices."""
    codepoints = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<i4"
    )
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    lookup = np.zeros(codepoints.max(initial=0) + 1, np.uint8)
    lookup[unique_codepoints] = list(
        map(_encode_character, map(chr, unique_codepoints))
    )
    symbols = lookup[codepoints]
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) + 2 for text in texts]
    )
    keep_mask = (symbols != _BREAK) | run_starts(symbols, text_ids)
    symbols = symbols[keep_mask]
    text_ids = text_ids[keep_mask]

    breaks = np.flatnonzero(symbols == _BREAK)
    single_letters = np.flatnonzero(np.diff(breaks) == 2)
    starts = np.flatnonzero(run_starts(single_letters - np.arange(len(single_letters))))
    lengths = np.diff(starts, append=len(single_letters))
    is_spaced = lengths >= _MIN_SPACED_LETTERS
    inner_breaks = breaks[
        concat_ranges(single_letters[starts[is_spaced]] + 1, lengths[is_spaced] - 1)
    ]
    return np.delete(symbols, inner_breaks), np.delete(text_ids, inner_breaks)


def _encode_character(character: str) -> int:
    lower = character.lower()[0]
    if not lower.isalpha():
        return _BREAK
    return 1 + (
        ord(lower) - ord("a") if lower.isascii() else _N_ASCII + ord(lower) % _N_SHARED
    )


def _find_window_boundaries(symbols: np.ndarray) -> np.ndarray:
    """Return the positions of word breaks, plus evenly spaced split points in overlong words."""
    breaks = np.flatnonzero(symbols == _BREAK)
    step = _MAX_WORD_LETTERS // 2
    lengths = np.diff(breaks) - 1
    long_words = np.flatnonzero(lengths > _MAX_WORD_LETTERS)
    n_splits = (lengths[long_words] - 1) // step
    splits = np.repeat(breaks[long_words], n_splits) + step * concat_ranges(1, n_splits)
    return np.insert(breaks, np.repeat(long_words + 1, n_splits), splits).astype(
        np.int32
    )


def _iter_subsequences(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each gap pattern's last offset and its subsequence id at every start position."""
    third = symbols.astype(np.int32)
    second = third * _N_SYMBOLS
    first = third * _N_SYMBOLS**2
    for middle, last in _GAP_PATTERNS:
        n = max(len(symbols) - last, 0)
        yield last, first[:n] + second[middle : middle + n] + third[last : last + n]


def _subsequence_occurrences(sequences: Sequence[bytes]) -> tuple[np.ndarray, ...]:
    """Return (sequence index, subsequence id, weight) arrays with one element per occurrence."""
    lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
    rows = np.repeat(np.arange(len(sequences)), lengths)
    scales = 1 / _kernel_norms(lengths)
    chunks = []
    for last_offset, subseq_ids in _iter_subsequences(
        np.frombuffer(b"".join(sequences), np.uint8)
    ):
        starts = np.flatnonzero(rows[: len(subseq_ids)] == rows[last_offset:])
        chunks.append(
            (
                rows[starts],
                subseq_ids[starts],
                GAP_DECAY ** (last_offset - 2) * scales[rows[starts]],
            )
        )
    return tuple(map(np.concatenate, zip(*chunks)))


def _kernel_norms(lengths: np.ndarray) -> np.ndarray:
    """Return sqrt(K(x, x)) for each window length, assuming all symbols are distinct."""
    sizes = np.arange(lengths.max(initial=0) + 1)
    squares = sum(
        GAP_DECAY ** (2 * r - 4) * np.maximum(sizes - r, 0) for _, r in _GAP_PATTERNS
    )
    return np.sqrt(np.maximum(squares, 1))[lengths]
