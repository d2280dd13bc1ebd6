"""Helpers for small test corpora made up mostly of edge cases. All texts are synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import generate_terms, read_stored_rows

SCHEMAS = {
    # The last four column names deliberately collide with columns that the operators create.
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
        **dict.fromkeys(["n_words", "spans", "row", "a.score"], pa.string()),
    },
    "labels": {
        "doc_id": pa.int64(),
        **dict.fromkeys(["quality", "toxic", "text"], pa.int32()),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string(), "doc_id": pa.string()},
    "pages": {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "host": pa.int32(),
    },
}


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the tables to `data_dir` as Parquet. Missing columns are null, missing tables empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def load_texts(data_dir: str) -> dict[int, str | None]:
    """Return texts keyed by `doc_id`, keeping the maximum text for duplicate IDs."""
    rows = read_stored_rows(data_dir, "documents")
    rows.sort(key=lambda row: (row["text"] is not None, (row["text"] or "").encode()))
    return {row["doc_id"]: row["text"] for row in rows if row["doc_id"] is not None}


def random_words(rng: Random, n_words: int) -> list[str]:
    return rng.choices(generate_terms(3000), k=n_words)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(3)
    story, passage, item = (" ".join(random_words(rng, n)) for n in (200, 60, 30))
    texts = [
        *[
            None,
            "",
            " \t\r\n\v\f",
            "one",
            "ONE",
            "a b c d",
            "a b c d e",
            "\0",
            "é😀\u00a0\u2003x",
        ],
        *[
            story,
            story,
            story.upper(),
            story.replace(" ", "\n "),
            f"{story} and more",
            story[:-50],
        ],
        *[
            " ".join([*random_words(rng, n), passage, *random_words(rng, n)])
            for n in (0, 40, 90)
        ],
        *[
            " ".join([*random_words(rng, n), item.title(), *random_words(rng, 20)])
            for n in (0, 30, 900)
        ],
        *[
            "ha " * 400,
            "x" * 5000,
            "ab" * 300,
            "é😀" * 90,
            "same line\n" * 70,
            "#*$%&|<> " * 60,
        ],
        " ".join(
            [
                *random_words(rng, 30_000),
                passage,
                "tiny-item",
                *random_words(rng, 30_000),
            ]
        ),
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 50), len(texts) - 2)]
    rng.shuffle(ids)
    documents = [
        (i, text, rng.choice(["en", None]), 0, *"abcd") for i, text in zip(ids, texts)
    ]
    documents += [
        documents[9],
        (None, story),
        (None, None),
        (77, "less"),
        (77, f"more {passage}"),
    ]
    label_values = [0, 1, None, 7]
    labels = [
        (i, rng.choice(label_values), rng.choice(label_values))
        for i in [*ids, None] * 2
    ]
    items = [(10, item), (9, item), (9, item), (2, "Tiny item!")]
    items += [(None, "a b"), (4, None), (5, "?!")]
    return {"documents": documents, "labels": labels, "benchmark": items}
