"""Task-local text utilities: size-bounded blocks, word offsets and rolling hashes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 3 * 2**20

_BYTES_PER_LANE = 8
_LANES_PER_BATCH = 2**14
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(symbols: np.ndarray, width: int, base: int) -> np.ndarray:
    """Return the Rabin-Karp hash of each window of `width` symbols, modulo the dtype's range.

    The polynomial is evaluated by doubling, so the cost is logarithmic in the width.
    """
    if len(symbols) < width:
        return symbols[:0]
    dtype = symbols.dtype.type
    modulus = 2 ** (8 * symbols.itemsize)
    hashes, span = symbols, 1
    for bit in bin(width)[3:]:
        hashes = hashes[:-span] * dtype(pow(base, span, modulus)) + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * dtype(base % modulus) + symbols[span:]
            span += 1
    return hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    order = np.argsort(values)
    run_lengths = np.diff(np.flatnonzero(run_starts(values[order])), append=len(values))
    counts = np.empty(len(values), np.int32)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. An oversized item gets its own."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        limit = ends[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class WordOffsets:
    """Byte ranges of the words in a block, with each text's first word index and word count."""

    starts: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class TextBlock:
    """The UTF-8 bytes of consecutive texts. Text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    ids: pa.Array
    data: np.ndarray
    bounds: np.ndarray

    @property
    def doc_ids(self) -> np.ndarray:
        """The ids as a NumPy integer array. Requires non-null ids."""
        return self.ids.to_numpy()

    def lowered(self) -> "TextBlock":
        """Return a copy of the block with ASCII letters lowercased."""
        data = np.frombuffer(self.data.tobytes().lower(), np.uint8)
        return TextBlock(self.ids, data, self.bounds)

    def words(self) -> WordOffsets:
        """Return word offsets, splitting on ASCII whitespace and at text boundaries."""
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        first_word_indices = np.searchsorted(starts, self.bounds)
        return WordOffsets(
            starts, lengths, first_word_indices[:-1], np.diff(first_word_indices)
        )

    def hashes(
        self, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(_BYTES_PER_LANE, np.uint8)])
        lanes = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        masks = np.array(
            [2 ** (8 * size) - 1 for size in range(_BYTES_PER_LANE + 1)], np.uint64
        )

        def hash_lanes(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            salt = (n_remaining + (seed << 32)).astype(np.uint64) * _GOLDEN_RATIO
            return mix64(
                mix64(lanes[positions] & masks.take(n_remaining, mode="clip")) + salt
            )

        hashes = hash_lanes(starts, lengths)
        multi_lane_indices = np.flatnonzero(lengths > _BYTES_PER_LANE)
        n_extra_lanes = (lengths[multi_lane_indices] - 1) // _BYTES_PER_LANE
        for batch_slice in slices_by_size(n_extra_lanes, _LANES_PER_BATCH):
            range_ids = np.repeat(
                multi_lane_indices[batch_slice], n_extra_lanes[batch_slice]
            )
            offsets = concat_ranges(1, n_extra_lanes[batch_slice]) * _BYTES_PER_LANE
            extra_hashes = hash_lanes(
                starts[range_ids] + offsets, lengths[range_ids] - offsets
            )
            np.add.at(hashes, range_ids, extra_hashes)
        return hashes


def small_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most `n_bytes` of `text`. An oversized text gets its own batch."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), n_bytes
        ):
            yield batch[row_slice]


def group_batches_by(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group consecutive rows by an integer column, yielding one iterator of batches per group."""
    sub_batches = (
        batch[start:end]
        for batch in batches
        for group_starts in [
            np.flatnonzero(run_starts(batch[column].to_numpy())).tolist()
        ]
        for start, end in pairwise([*group_starts, len(batch)])
    )
    return (
        group
        for _, group in groupby(sub_batches, lambda batch: batch[column][0].as_py())
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    try:
        return texts.to_numpy(zero_copy_only=False).tolist()
    except (UnicodeDecodeError, pa.ArrowException):
        return [
            data.decode(errors="replace")
            for data in texts.cast(pa.large_binary()).to_pylist()
        ]


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TextBlock]:
    """Convert (doc_id, text) batches to size-bounded blocks. Texts must be non-null."""
    return map(text_block, small_batches(batches))


def text_block(batch: pa.RecordBatch) -> TextBlock:
    """Wrap a (doc_id, text) batch in a `TextBlock` without copying the text bytes."""
    texts = batch["text"].cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return TextBlock(batch["doc_id"], data, bounds - bounds[0])
