"""Pack tokenized documents into training sequences, splitting only those longer than a sequence.

`chunk_documents` tokenizes and splits, `pack_chunks` assigns chunks to sequences, and
`assemble_sequences` concatenates each sequence's chunks. Token ids are stored as little-endian
unsigned 32-bit integers in a binary column.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    length,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tickertone.llm.bin_completion import SEARCH_STEPS_PER_ITEM, lower_bound, pack_bins
from tickertone.llm.corpus import Corpus
from tickertone.llm.text_blocks import decode_texts, small_batches
from tickertone.llm.token_counts import word_ids
from tickertone.llm.tokenizer_files import cache_per_worker, read_tokenizer
from tickertone.llm.transducer import Transducer, is_compilable
from tickertone.workspace import checkpoint_with_metrics

SEQUENCE_TOKENS = 4096
END_ID = 1

# Target number of chunks per bin-packing search.
CHUNKS_PER_SHARD = 2**15

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PLACEMENT_COLUMNS = ("doc_id", "piece", "sequence_id", "offset")


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents, append `end_id` and return chunks as (doc_id, piece, start, length, ids).

    A document is split only if it exceeds `capacity` tokens. All chunks but its last are full.

    Null or empty text produces only `end_id`, and text is never truncated. See `Corpus.of` for
    null and duplicate id handling. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    get_encoder = cache_per_worker(
        spark, read_tokenizer(spark, tokenizer_path), Encoder
    )
    end_token = np.array([end_id], _TOKEN_ID_DTYPE).tobytes()
    chunk_bytes = capacity * _TOKEN_ID_DTYPE.itemsize

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            encoded = (ids + end_token for ids in get_encoder().encode(batch["text"]))
            chunks = [
                [ids[i : i + chunk_bytes] for i in range(0, len(ids), chunk_bytes)]
                for ids in encoded
            ]
            chunk_lists = pa.array(chunks, pa.list_(pa.binary()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "pieces": chunk_lists})

    chunked = Corpus.of(documents).texts.mapInArrow(
        tokenize_and_chunk, "doc_id LONG, pieces ARRAY<BINARY>"
    )
    return chunked.select("doc_id", posexplode("pieces").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (length("ids") / _TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack_chunks(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
    steps_per_item: int | None = SEARCH_STEPS_PER_ITEM,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, replacing any columns with those names.
    Rows must be unique on (doc_id, piece) and have a `length` from 1 to `capacity`.

    Chunks are hash-partitioned into shards, so each shard reflects the corpus's length distribution
    regardless of source. Each shard is packed by bin completion using only the lengths, then the
    least-filled sequences from the shards are repacked together. Ties are broken by id, so the
    result does not depend on input partitioning.

    A search stops at the lower bound or when its `steps_per_item` budget runs out. Pass None for an
    exact search with no limit. `compute_packing_gap` bounds how much a better packing could save.
    """
    pieces, metrics = checkpoint_with_metrics(
        pieces.drop("sequence_id", "offset"),
        n=count("*"),
        n_fitting=count_if(col("length").between(1, capacity)),
    )
    if metrics["n_fitting"] < metrics["n"]:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    lengths = pieces.select(
        col("doc_id").cast("long"), col("piece").cast("int"), "length"
    )
    packer = _Packer(capacity, pieces_per_shard, steps_per_item)
    placements, _ = packer.places(
        lengths, max(1, math.ceil(metrics["n"] / pieces_per_shard))
    )
    return pieces.join(placements, ["doc_id", "piece"])


def compute_packing_gap(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> tuple[int, int]:
    """Return the number of sequences used and a lower bound for any packing of the same chunks."""
    histogram = dict(packed.groupBy("length").count().collect())
    return packed.filter(col("offset") == 0).count(), lower_bound(histogram, capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate chunks into training sequences: (sequence_id, n_tokens, offsets, ids).
    `offsets` holds each chunk's start position, for masking attention between documents.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    offsets = col("parts.offset").alias("offsets")
    return grouped.select("sequence_id", "n_tokens", offsets, ids.alias("ids"))


@dataclass(frozen=True)
class _Packer:
    capacity: int
    pieces_per_shard: int
    steps_per_item: int | None

    def places(self, lengths: DataFrame, n_shards: int) -> tuple[DataFrame, int]:
        """Return the placements (doc_id, piece, sequence_id, offset) and the number of sequences."""
        shard = pmod(xxhash64("doc_id", "piece", lit(n_shards)), lit(n_shards))
        packed = (
            lengths.withColumn("shard", shard)
            .groupBy("shard")
            .applyInArrow(
                lambda table: self._packed_shard(table, n_shards),
                "doc_id LONG, piece INT, length LONG, sequence_id LONG, offset LONG, is_left BOOLEAN",
            )
        )
        packed, metrics = checkpoint_with_metrics(
            packed, n_sequences=count_if(col("offset") == 0), n_left=count_if("is_left")
        )
        placements = packed.select(*_PLACEMENT_COLUMNS)
        n_saved = 0
        if n_shards > 1:
            to_repack = packed.filter("is_left")
            n_repack_shards = min(
                math.ceil(metrics["n_left"] / self.pieces_per_shard), n_shards // 2
            )
            repacked, n_repacked = self.places(
                to_repack.select(*lengths.columns), n_repack_shards
            )
            if (
                n_saved := to_repack.filter(col("offset") == 0).count() - n_repacked
            ) > 0:
                even_id = 2 * col("sequence_id")
                finalized = (
                    packed.filter("NOT is_left")
                    .select(*_PLACEMENT_COLUMNS)
                    .withColumn("sequence_id", even_id)
                )
                placements = finalized.union(
                    repacked.withColumn("sequence_id", even_id + 1)
                )
        return placements, metrics["n_sequences"] - max(n_saved, 0)

    def _packed_shard(self, pieces: pa.Table, n_shards: int) -> pa.Table:
        pieces = pieces.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = pieces["length"].to_pylist()
        shard = pieces["shard"][0].as_py()
        bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for bin_id, chunk_indices in enumerate(
            pack_bins(lengths, self.capacity, self.steps_per_item)
        ):
            offset = 0
            for i in chunk_indices:
                bin_ids[i], offsets[i] = bin_id, offset
                offset += lengths[i]
        placements = {
            "length": lengths,
            "sequence_id": bin_ids * n_shards + shard,
            "offset": offsets,
            "is_left": bin_ids == np.bincount(bin_ids, lengths).argmin(),
        }
        return pa.table(
            {"doc_id": pieces["doc_id"], "piece": pieces["piece"], **placements}
        )


class Encoder:
    """Encode text to the same ids as the `tokenizers` library, without adding special tokens.

    A compilable tokenizer discards whitespace and encodes each word independently, so a batch's
    distinct words can be run through its transducer, which is many times faster than the library.
    """

    def __init__(self, definition: str):
        self._transducer = self._tokenizer = None
        if is_compilable(json.loads(definition)):
            self._transducer = Transducer(definition)
        else:
            self._tokenizer = Tokenizer.from_str(definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text as bytes."""
        if self._tokenizer:
            encode = partial(self._tokenizer.encode, add_special_tokens=False)
            return [
                np.array(encode(text).ids, _TOKEN_ID_DTYPE).tobytes()
                for text in decode_texts(texts)
            ]
        word_lists = pc.ascii_split_whitespace(texts)
        words = pc.dictionary_encode(word_lists.flatten())
        ids, end_offsets = word_ids(self._transducer, decode_texts(words.dictionary))
        buffers = [
            None,
            pa.py_buffer(np.append(0, end_offsets) * _TOKEN_ID_DTYPE.itemsize),
            pa.py_buffer(ids),
        ]
        ids_by_word = pa.Array.from_buffers(
            pa.large_binary(), len(end_offsets), buffers
        )
        ids_by_text = pa.ListArray.from_arrays(
            word_lists.offsets, ids_by_word.take(words.indices)
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
