"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count each shingle across the corpus. Prune documents with too many unique shingles to match
   anything, and sort the other documents' shingles by ascending frequency.
2. Group documents with identical sets into equivalence classes, represented by their smallest id.
3. Index the representatives using `prefix_signatures`.
4. Filter candidate pairs with fixed-width bitmaps, which give a lower bound on their difference.
5. Fetch and compare the full sets only for the remaining candidates.

`near_duplicate_groups` avoids enumerating all pairs in a group. It verifies each posting against
the centre document for its signature, then verifies only the pairs that are still disconnected.

Shingles are compared as 64-bit hashes. For two 1,000-word documents, the probability that a hash
collision changes their overlap is about one in 10 ** 13.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    length,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)

from tickertone.llm.corpus import Corpus
from tickertone.llm.prefix_signatures import PrefixScheme
from tickertone.llm.records import FrequentKeys, Records, by_document, make_records
from tickertone.llm.text_blocks import (
    TextBlock,
    occurrence_counts,
    concat_ranges,
    rolling_hashes,
    run_starts,
    mix64,
    slices_by_size,
    text_blocks,
)
from tickertone.operators.components import connected_components
from tickertone.operators.joins import lookup_join
from tickertone.workspace import ScratchDirectory, checkpoint

SHINGLE_WORDS = 5
MAX_COUNTED_FREQUENCY = 1024

# A `frequency` of 0 means not yet counted. Each document also has a header record with no shingle,
# whose `frequency` is the bitwise complement of its set size and is therefore negative.
_SHINGLE_DTYPE = np.dtype([("key", "u8"), ("doc_id", "i8"), ("frequency", "i4")])
_HASH_BASE = 0xD1342543DE82EF95
_BYTES_PER_WORD = 6
_TOKENS_PER_BATCH = 2**18

# Each shingle flips one of 2,048 bits, so the Hamming distance between two bitmaps is at most the
# size of the sets' symmetric difference (Sandes et al., 2020). This is enough to prune dissimilar
# texts of up to about 4,000 words.
_BITMAP_LONGS = 32


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    scheme: PrefixScheme = PrefixScheme(),
) -> DataFrame:
    """Group near duplicates, returning (doc_id, n_shingles, component_id, class_id) per document.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's set holds its
    distinct n-grams of `shingle_words` words, or a single shingle of all its words if it has
    fewer. Two documents match if their similarity is greater than or equal to `scheme.percent`.
    `component_id` is the smallest id in the connected component of matches, and `class_id` is the
    smallest id with an identical set.

    Null or blank text has an empty set and matches nothing. Text is never truncated. See
    `Corpus.of` for null and duplicate id handling. Other columns are ignored, and empty input
    returns no rows.
    """
    return _compute_groups(Corpus.of(documents), shingle_words, scheme)


def remove_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    scheme: PrefixScheme = PrefixScheme(),
) -> DataFrame:
    """Keep the document with the smallest id in each of the `near_duplicate_groups`, unchanged."""
    corpus = Corpus.of(documents)
    return corpus.without(
        _compute_groups(corpus, shingle_words, scheme).filter("doc_id != component_id")
    )


def find_similar_classes(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    scheme: PrefixScheme = PrefixScheme(),
) -> tuple[DataFrame, DataFrame]:
    """Return class members (doc_id, class_id) and all matches (class_id, other_id, similarity).

    Each matching pair of classes appears once, with the smaller id first. The pair count can be
    quadratic in the size of a near-duplicate group. See `near_duplicate_groups` for edge cases.
    """
    with ScratchDirectory(documents.sparkSession) as scratch:
        index = _Index.build(Corpus.of(documents), shingle_words, scheme, scratch)
        pairs = lookup_join(
            index.postings, _alias_as_other(index.postings), ["signature"], "inner"
        )
        matches = index.verified(pairs.filter("doc_id < other.doc_id"))
        members = index.members.select("doc_id", "class_id")
        return checkpoint(members), checkpoint(
            matches.toDF("class_id", "other_id", "similarity")
        )


def _compute_groups(
    corpus: Corpus, shingle_words: int, scheme: PrefixScheme
) -> DataFrame:
    with ScratchDirectory(corpus.documents.sparkSession) as scratch:
        index = _Index.build(corpus, shingle_words, scheme, scratch)
        postings = scratch.table(_with_centres(index.postings))
        centre_edges = index.verified(postings.filter("doc_id != other.doc_id"))
        components = connected_components(scratch.table(centre_edges))
        cross_edges = scratch.table(
            index.verified(_find_cross_component_pairs(postings, components, scratch))
        )

        members = _map_to_component_ids(
            components, index.members.withColumn("component_id", col("class_id"))
        )
        if not cross_edges.isEmpty():
            component_edges = _map_to_component_ids(
                components,
                _map_to_component_ids(components, cross_edges, "node"),
                "neighbour",
            )
            members = _map_to_component_ids(
                connected_components(scratch.table(component_edges)), members
            )
        return checkpoint(
            members.select("doc_id", "n_shingles", "component_id", "class_id")
        )


@dataclass(frozen=True)
class _Index:
    """Equivalence class membership, plus the shingle sets and postings of class representatives."""

    members: DataFrame
    sets: DataFrame
    postings: DataFrame
    percent: int

    @classmethod
    def build(
        cls, corpus: Corpus, width: int, scheme: PrefixScheme, scratch: ScratchDirectory
    ) -> "_Index":
        all_shared = (length("classes") == col("n_shingles")) & (col("n_shingles") > 0)
        digest = when(all_shared, unhex(sha2("tokens", 256)))
        sets = scratch.table(
            _build_ordered_shingle_sets(corpus, width, scheme).withColumn(
                "digest", digest
            )
        )

        digests = sets.select("doc_id", "digest").filter(col("digest").isNotNull())
        class_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
        duplicates = lookup_join(digests, class_ids, ["digest"]).filter(
            "doc_id != class_id"
        )
        duplicates = scratch.table(duplicates.select("doc_id", "class_id"))
        members = sets.join(duplicates, "doc_id", "left").select(
            "doc_id", "n_shingles", coalesce("class_id", "doc_id").alias("class_id")
        )

        representatives = sets.filter(length("classes") > 0).join(
            duplicates, "doc_id", "left_anti"
        )
        representatives = scratch.table(representatives.drop("digest"))
        postings = representatives.mapInArrow(
            partial(_generate_postings, scheme=scheme),
            "signature LONG, doc_id LONG, n_shingles LONG, room LONG, commonness FLOAT",
        )
        return cls(members, representatives, scratch.table(postings), scheme.percent)

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return (node, neighbour, similarity) for (posting, `other`) pairs meeting the threshold."""
        size_filtered = pairs.filter(
            "n_shingles <= other.room AND other.n_shingles <= room"
        )
        pair_ids = col("doc_id"), col("other.doc_id")
        candidates = size_filtered.select(least(*pair_ids), greatest(*pair_ids)).toDF(
            "node", "neighbour"
        )
        with_tokens = self._with_ends(
            self._close_in_bitmaps(candidates.distinct()), col("tokens")
        )
        overlaps = with_tokens.mapInArrow(
            _overlaps, "node LONG, neighbour LONG, n_both LONG, n_either LONG"
        )
        matches = overlaps.filter(100 * col("n_both") >= self.percent * col("n_either"))
        similarity = col("n_both") / col("n_either")
        return matches.select("node", "neighbour", similarity.alias("similarity"))

    def _close_in_bitmaps(self, candidates: DataFrame) -> DataFrame:
        """Prune pairs by bitmap distance. Shingles unique to one document also count as differences."""
        n_unique = (col("n_shingles") - length("classes")).alias("n_unique")
        hamming_terms = (
            f"bit_count(left.bitmap[{i}] ^ right.bitmap[{i}])"
            for i in range(_BITMAP_LONGS)
        )
        n_differing = expr(
            " + ".join(["left.n_unique", "right.n_unique", *hamming_terms])
        )
        scaled_limit = (100 - self.percent) * (col("n_left") + col("n_right"))
        with_bitmaps = self._with_ends(candidates, struct("bitmap", n_unique))
        close_pairs = with_bitmaps.filter(
            (100 + self.percent) * n_differing <= scaled_limit
        )
        return close_pairs.select("node", "neighbour")

    def _with_ends(self, pairs: DataFrame, content: Column) -> DataFrame:
        sets = self.sets.select("doc_id", "n_shingles", content)
        with_left = lookup_join(pairs, sets.toDF("node", "n_left", "left"), ["node"])
        return lookup_join(
            with_left, sets.toDF("neighbour", "n_right", "right"), ["neighbour"]
        )


def _posting_struct(*extra_cols: str) -> Column:
    return struct("doc_id", "n_shingles", "room", *extra_cols)


def _alias_as_other(postings: DataFrame, *extra_cols: str) -> DataFrame:
    return postings.select("signature", _posting_struct(*extra_cols).alias("other"))


def _with_centres(postings: DataFrame) -> DataFrame:
    """Keep postings that could match, and add the centre of their posting list as `other`.

    The centre is the document with the most frequent shingles, i.e. the least edited near duplicate.
    """
    list_stats = postings.groupBy("signature").agg(
        max_by(_posting_struct(), struct("commonness", "doc_id")).alias("other"),
        F.min("n_shingles").alias("least_size"),
        F.max("room").alias("most_room"),
        count("*").alias("n_postings"),
    )
    joined = lookup_join(
        postings, list_stats.filter("n_postings > 1"), ["signature"], "inner"
    )
    size_filtered = joined.filter("least_size <= room AND n_shingles <= most_room")
    return size_filtered.select("signature", "doc_id", "n_shingles", "room", "other")


def _find_cross_component_pairs(
    postings: DataFrame, components: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return the pairs in each posting list whose documents are in different `components`.

    Every such pair has a posting outside the list's largest component, so only those postings are
    needed on the probe side of the join.
    """
    labelled = _map_to_component_ids(
        components, postings.drop("other").withColumn("star", col("doc_id")), "star"
    )
    labelled = scratch.table(labelled)
    component_sizes = labelled.groupBy("signature", "star").count()
    list_stats = component_sizes.groupBy("signature").agg(
        max_by("star", struct("count", "star")).alias("largest"),
        count("*").alias("n_stars"),
    )
    candidates = scratch.table(
        lookup_join(labelled, list_stats.filter("n_stars > 1"), ["signature"], "inner")
    )
    probe_postings = candidates.filter("star != largest")
    pairs = lookup_join(
        probe_postings, _alias_as_other(candidates, "star"), ["signature"], "inner"
    )
    return pairs.filter("other.star = largest OR other.star < star")


def _map_to_component_ids(
    components: DataFrame, df: DataFrame, name: str = "component_id"
) -> DataFrame:
    """Replace each id in column `name` with its component id, if it has one."""
    joined = lookup_join(df, components.toDF(name, "component"), [name])
    return joined.withColumn(name, coalesce("component", name)).drop("component")


def _build_ordered_shingle_sets(
    corpus: Corpus, width: int, scheme: PrefixScheme
) -> DataFrame:
    """Return each document's set size and, if it could match, its shared shingles, rarest first."""
    if width < 1:
        raise ValueError("A shingle needs at least one word")
    estimated_shingles = corpus.n_bytes / _BYTES_PER_WORD
    blocks = Records.read(corpus.texts, text_blocks)
    keys = blocks.map(lambda block: _hash_shingles(block, width)[0])
    frequent = FrequentKeys.among(keys, MAX_COUNTED_FREQUENCY)
    sets = (
        blocks.map(partial(_extract_distinct_shingles, width=width, frequent=frequent))
        .regroup(_SHINGLE_DTYPE, _shingle_partition_key, estimated_shingles)
        .map(_count_and_drop_unique)
        .regroup(_SHINGLE_DTYPE, by_document, estimated_shingles)
        .map(partial(_to_shingle_sets, scheme=scheme))
    )
    shingle_fields = "tokens BINARY, classes BINARY, bitmap ARRAY<LONG>"
    return sets.to_frame(
        f"doc_id LONG, n_shingles LONG, commonness FLOAT, {shingle_fields}"
    )


def _hash_shingles(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and document index. Padding gives a short text one shingle."""
    words = block.words()
    doc_starts = words.firsts + width * np.arange(len(words.firsts))
    padded = np.zeros(len(words.starts) + width * len(doc_starts), np.uint64)
    padded[concat_ranges(doc_starts, words.counts)] = block.lowered().hashes(
        words.starts, words.lengths
    )
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    hashes = mix64(
        rolling_hashes(padded, width, _HASH_BASE)[concat_ranges(doc_starts, counts)]
    )
    return hashes, np.repeat(np.arange(len(counts)), counts)


def _extract_distinct_shingles(
    block: TextBlock, width: int, frequent: FrequentKeys
) -> np.ndarray:
    """Return each text's distinct shingles and set size, with rounded counts for frequent shingles."""
    keys, doc_indices = _hash_shingles(block, width)
    repeated = np.flatnonzero(occurrence_counts(keys) > 1)
    repeated = repeated[np.argsort(keys[repeated], kind="stable")]
    duplicates = repeated[~run_starts(keys[repeated], doc_indices[repeated])]
    keys = np.delete(keys, duplicates)
    doc_indices = np.delete(doc_indices, duplicates)

    magnitudes = np.minimum(frequent.magnitude(keys), 30).astype(np.int32)
    approx_counts = np.where(magnitudes > 0, 1 << magnitudes, 0)
    shingles = make_records(
        _SHINGLE_DTYPE,
        key=keys,
        doc_id=block.doc_ids[doc_indices],
        frequency=approx_counts,
    )
    sizes = np.bincount(doc_indices, minlength=len(block.ids))
    return np.append(
        shingles, make_records(_SHINGLE_DTYPE, doc_id=block.doc_ids, frequency=~sizes)
    )


def _shingle_partition_key(shingles: np.ndarray) -> np.ndarray:
    return np.where(shingles["frequency"] == 0, shingles["key"], by_document(shingles))


def _count_and_drop_unique(shingles: np.ndarray) -> np.ndarray:
    uncounted = shingles["frequency"] == 0
    shingles["frequency"][uncounted] = occurrence_counts(shingles["key"][uncounted])
    return shingles.compress(shingles["frequency"] != 1)


def _to_shingle_sets(shingles: np.ndarray, scheme: PrefixScheme) -> pa.RecordBatch:
    shingles = shingles.take(
        np.lexsort([shingles[field] for field in ("key", "frequency", "doc_id")])
    )
    header_indices = np.flatnonzero(shingles["frequency"] < 0)
    sizes = (~shingles["frequency"][header_indices]).astype(np.int64)
    n_shared = np.diff(header_indices, append=len(shingles)) - 1
    token_counts = np.where(n_shared >= scheme.min_overlap(sizes), n_shared, 0)
    shared_shingles = shingles.take(concat_ranges(header_indices + 1, token_counts))
    doc_indices = np.repeat(np.arange(len(header_indices)), token_counts)
    log_frequency_sums = np.bincount(
        doc_indices, np.log(shared_shingles["frequency"]), len(header_indices)
    )

    def serialize_per_set(values: np.ndarray) -> pa.Array:
        parts = np.split(values, np.cumsum(token_counts)[:-1])
        return pa.array([part.tobytes() for part in parts], pa.binary())

    return pa.record_batch(
        {
            "doc_id": shingles["doc_id"][header_indices],
            "n_shingles": sizes,
            "commonness": (log_frequency_sums / np.maximum(sizes, 1)).astype(
                np.float32
            ),
            "tokens": serialize_per_set(shared_shingles["key"]),
            "classes": serialize_per_set(scheme.classes(shared_shingles["frequency"])),
            "bitmap": _build_bitmaps(shared_shingles["key"], token_counts),
        }
    )


def _build_bitmaps(tokens: np.ndarray, token_counts: np.ndarray) -> pa.Array:
    """Build an XOR bitmap of each set's tokens. A set with no tokens gets an empty array."""
    offsets = np.cumsum(np.append(0, token_counts > 0), dtype=np.int32) * _BITMAP_LONGS
    bits = (tokens >> 32) % (64 * _BITMAP_LONGS)
    longs = np.zeros(offsets[-1], np.uint64)
    long_indices = np.repeat(offsets[:-1], token_counts) + (bits // 64).astype(np.int32)
    np.bitwise_xor.at(longs, long_indices, np.uint64(1) << bits % 64)
    return pa.ListArray.from_arrays(offsets, longs.view(np.int64))


def _generate_postings(
    batches: Iterable[pa.RecordBatch], scheme: PrefixScheme
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_counts = pc.binary_length(batch["classes"]).to_numpy()
        for row_slice in slices_by_size(token_counts, _TOKENS_PER_BATCH):
            sets = batch[row_slice]
            doc_indices, signatures, max_match_sizes = scheme.signatures(
                sets["n_shingles"].to_numpy(),
                token_counts[row_slice],
                np.frombuffer(b"".join(sets["tokens"].to_pylist()), np.uint64),
                np.frombuffer(b"".join(sets["classes"].to_pylist()), np.uint8),
            )
            yield pa.record_batch(
                {
                    "signature": signatures,
                    "doc_id": sets["doc_id"].take(doc_indices),
                    "n_shingles": sets["n_shingles"].take(doc_indices),
                    "room": max_match_sizes,
                    "commonness": sets["commonness"].take(doc_indices),
                }
            )


def _overlaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        intersection_sizes = np.zeros(len(batch), np.int64)
        for i, pair in enumerate(zip(batch["left"], batch["right"])):
            left, right = (
                np.frombuffer(tokens.as_buffer(), np.uint64) for tokens in pair
            )
            intersection_sizes[i] = len(np.intersect1d(left, right, assume_unique=True))
        union_sizes = (
            batch["n_left"].to_numpy()
            + batch["n_right"].to_numpy()
            - intersection_sizes
        )
        pair_ids = {name: batch[name] for name in ("node", "neighbour")}
        yield pa.record_batch(
            {**pair_ids, "n_both": intersection_sizes, "n_either": union_sizes}
        )
