"""Brute-force reference implementations that compute the expected output of each exact operator."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

Texts = dict[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def load_tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _remove_repeated_spans(sequences: dict, width: int):
    """Yield (doc_id, size, kept items, removed span count) for each word tuple or byte string."""
    seen = set()
    for doc_id, items in sorted(sequences.items()):
        removal_mask = bytearray(len(items))
        for start in range(len(items) - width + 1):
            if items[start : start + width] in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(items[start : start + width])
        kept_items = [
            item for item, is_removed in zip(items, removal_mask) if not is_removed
        ]
        yield doc_id, len(items), kept_items, len(re.findall(b"\1+", removal_mask))


def substring_dedup(texts: Texts, window: int = 20) -> list[tuple]:
    sequences = {doc_id: tuple(words(text)) for doc_id, text in texts.items()}
    return [
        (doc_id, size, size - len(kept_words), sha256(" ".join(kept_words)), n_spans)
        for doc_id, size, kept_words, n_spans in _remove_repeated_spans(
            sequences, window
        )
    ]


def suffix_dedup(texts: Texts, length: int = 100) -> list[tuple]:
    sequences = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return [
        (doc_id, size, size - len(kept_bytes), n_spans, sha256(bytes(kept_bytes)))
        for doc_id, size, kept_bytes, n_spans in _remove_repeated_spans(
            sequences, length
        )
    ]


def token_counts(texts: Texts) -> list[tuple]:
    encoded = load_tokenizer().encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    return [
        (doc_id, len((text or "").encode()), len(tokens), len(tokens) > 2048)
        for (doc_id, text), tokens in zip(texts.items(), encoded)
    ]


def chunk_texts(texts: Texts, capacity: int = 4096) -> list[tuple]:
    encoded = load_tokenizer().encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    rows = []
    for doc_id, tokens in zip(texts, encoded):
        ids = np.array([*tokens.ids, 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            rows.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    return rows


def compute_rule_statistics(texts: Texts) -> list[tuple]:
    rows = []
    for doc_id, text in texts.items():
        doc_words = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
        counts = Counter(trigrams)
        n_repeat = len(
            {i + k for i, t in enumerate(trigrams) if counts[t] > 1 for k in range(3)}
        )
        n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
        failed = len(doc_words) < 50 or 100 * n_repeat > 50 * len(doc_words)
        n_dup_lines = len(lines) - len(set(lines))
        counts = (
            len(doc_words),
            len("".join(doc_words)),
            n_symbols,
            n_dup_lines,
            n_repeat,
        )
        rows.append((doc_id, *counts, failed))
    return rows


def compute_contamination(
    texts: Texts, items: list[tuple], window: int = 13
) -> list[tuple]:
    item_ids_by_phrase = defaultdict(set)
    for item_id, text in items:
        if terms := extract_terms(text):
            for start in range(max(len(terms) - window + 1, 1)):
                item_ids_by_phrase[tuple(terms[start : start + window])].add(item_id)
    lengths = {len(phrase) for phrase in item_ids_by_phrase}
    rows = []
    for doc_id, text in texts.items():
        terms = extract_terms(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(terms) - length + 1):
                if (
                    phrase := tuple(terms[start : start + length])
                ) in item_ids_by_phrase:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_phrase[phrase] - {None}
        digest = sha256(",".join(sorted(map(str, item_ids))))
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(terms)
        rows.append(
            (
                doc_id,
                len(terms),
                len(hit_positions),
                len(item_ids),
                digest,
                is_contaminated,
            )
        )
    return rows


def build_shingles(text: str | None, width: int = 5) -> frozenset:
    doc_words = words(lowered(text))
    starts = range(max(len(doc_words) - width + 1, 1)) if doc_words else ()
    return frozenset(tuple(doc_words[start : start + width]) for start in starts)


def links(
    texts: Texts, width: int = 5, min_percent: int = 80
) -> dict[tuple[int, int], float]:
    shingles = {
        doc_id: build_shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    similarities = {}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * min(len(left), len(right)) >= min_percent * max(
            len(left), len(right)
        ):
            intersection_size = len(left & right)
            union_size = len(left) + len(right) - intersection_size
            if 100 * intersection_size >= min_percent * union_size:
                similarities[left_id, right_id] = intersection_size / union_size
    return similarities


def find_near_duplicate_groups(
    texts: Texts, width: int = 5, min_percent: int = 80
) -> list[tuple]:
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in links(texts, width, min_percent):
        if groups[left_id] is not groups[right_id]:
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (i, len(build_shingles(text, width)), min(groups[i]))
        for i, text in texts.items()
    ]
