"""Token counting with a finite-state transducer, vectorized across the chunks of all texts.

Each text is split into fixed-width chunks, regardless of word boundaries. Each chunk becomes a map
from its possible entry states to an exit state and the number of tokens emitted. These maps
compose associatively, so a parallel prefix scan computes the cumulative count after every chunk in
a logarithmic number of steps. Throughput per byte is the same for one long text as for many short
ones.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickertone.llm.corpus import text_or_empty
from tickertone.llm.text_blocks import decode_texts, small_batches
from tickertone.llm.tokenizer_files import cache_per_worker, read_tokenizer
from tickertone.llm.transducer import SPACE, START, Transducer, parse_tokenizer_settings

CHUNK_WIDTH = 64
_CHUNKS_PER_SCAN = 2**12


def count_tokens(
    documents_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for every row, in one pass and without a shuffle.

    Counts match the `tokenizers` library with no special tokens added, no truncation and no
    padding. A special token's string in the text counts as that token. The tokenizer must be
    supported by the `transducer` module.

    Null texts are treated as empty, and texts of any length are counted in full. Rows are
    independent, so null and duplicate ids pass through. Other columns are ignored, and empty input
    produces empty output.
    """
    spark = documents_df.sparkSession
    definition = read_tokenizer(spark, tokenizer_path)
    parse_tokenizer_settings(definition)
    get_transducer = cache_per_worker(spark, definition, Transducer)

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = token_counts(get_transducer(), decode_texts(batch["text"]))
            yield pa.record_batch(
                {"doc_id": batch[0], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    texts_df = documents_df.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(
        count_partition_tokens, "doc_id LONG, n_bytes LONG, n_tokens LONG"
    )


def token_counts(
    transducer: Transducer, texts: list[str], width: int = CHUNK_WIDTH
) -> np.ndarray:
    """Count the tokens in each text. Space padding fills its last chunk and ends its last word."""
    inputs = [transducer.prepared(text) for text in texts]
    n_chunks = [len(text) // width + 1 for text in inputs]
    padded = "".join(text.ljust(n * width) for text, n in zip(inputs, n_chunks))
    totals = [np.zeros(1, np.int64)]
    for _, _, cumulative_counts in _scan_chunks(transducer, padded, width):
        totals.append(totals[-1][-1] + cumulative_counts)
    return np.diff(np.concatenate(totals)[np.cumsum([0, *n_chunks])])


def word_ids(transducer: Transducer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated token ids and each word's end offset. Words must not contain spaces."""
    text = transducer.prepared(" ".join(words))
    padded = text.ljust((len(text) // CHUNK_WIDTH + 1) * CHUNK_WIDTH)
    token_ids, end_offsets = [], []
    for chunks, entry_states, _ in _scan_chunks(transducer, padded, CHUNK_WIDTH):
        emitted_ids, counts = transducer.emit(entry_states, chunks)
        end_offsets.append(
            sum(map(len, token_ids)) + np.cumsum(counts)[chunks.ravel() == SPACE]
        )
        token_ids.append(emitted_ids)
    return np.concatenate(token_ids), np.concatenate(end_offsets)[: len(words)]


def _scan_chunks(
    transducer: Transducer, padded: str, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (chunks, resolved entry states, cumulative token counts) for each input segment."""
    state, step = START, _CHUNKS_PER_SCAN * width
    for start in range(0, len(padded), step):
        symbols = padded[start : start + step].encode("utf-32-le", "surrogatepass")
        chunks = np.frombuffer(symbols, "<i4").reshape(-1, width)
        maps = ChunkMaps.of(transducer, chunks, transducer.trimmed(state))
        exit_slots, cumulative_counts = maps.prefix_scan()
        states = maps.states[np.arange(len(chunks) + 1), np.append(0, exit_slots)]
        yield chunks, states[:-1], cumulative_counts
        state = states[-1]


@dataclass(frozen=True)
class ChunkMaps:
    """Per-chunk transition maps. From entry state `states[c, s]`, chunk `c` emits `emitted[c, s]`
    tokens and exits in state `states[c + 1, exits[c, s]]`. Unused slots hold the state -1.
    """

    states: np.ndarray
    exits: np.ndarray
    emitted: np.ndarray

    @classmethod
    def of(
        cls, transducer: Transducer, chunks: np.ndarray, initial_state: int
    ) -> "ChunkMaps":
        """Run each chunk from the start state, then from every exit state of the previous chunk,
        until no new states appear. Runs converge within a word, so two passes usually suffice.
        """
        states = np.full((len(chunks) + 1, 1), START)
        states[0] = initial_state
        exits = np.zeros_like(states[1:])
        emitted = np.zeros_like(states[1:])
        rows = np.arange(len(chunks))
        slots = np.zeros(len(chunks), np.int64)
        while len(rows):
            exit_states, emitted[rows, slots] = transducer.run(
                states[rows, slots], chunks[rows]
            )
            matches = states[rows + 1] == exit_states[:, None]
            is_new = ~matches.any(axis=1)
            exit_slots = np.where(
                is_new, (states[rows + 1] >= 0).sum(axis=1), matches.argmax(axis=1)
            )
            if exit_slots.max() == states.shape[1]:
                pad_width = ((0, 0), (0, 1))
                states = np.pad(states, pad_width, constant_values=-1)
                exits = np.pad(exits, pad_width)
                emitted = np.pad(emitted, pad_width)
            exits[rows, slots], states[rows + 1, exit_slots] = exit_slots, exit_states
            should_propagate = is_new & (rows + 1 < len(chunks))
            rows = rows[should_propagate] + 1
            slots = exit_slots[should_propagate]
        return cls(states, exits, emitted)

    def prefix_scan(self) -> tuple[np.ndarray, np.ndarray]:
        """Return (exit slot, cumulative token count) per chunk, using a Hillis-Steele scan."""
        exits = self.exits.copy()
        emitted = self.emitted.copy()
        span = 1
        while span < len(exits):
            mid_slots = exits[:-span].copy()
            emitted[span:] = emitted[:-span] + np.take_along_axis(
                emitted[span:], mid_slots, axis=1
            )
            exits[span:] = np.take_along_axis(exits[span:], mid_slots, axis=1)
            span *= 2
        return exits[:, 0], emitted[:, 0]
