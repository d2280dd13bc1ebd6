"""Tests each pipeline stage against a brute-force reference run on that stage's input."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import load_texts
from tests.support import assert_rows, collect_rows, read_stored_rows


def test_each_stage_transforms_previous_stage_output(spark, on_each_corpus, tmp_path):
    n_changed = Counter()

    def check(corpus_dir):
        output_dir = tmp_path / corpus_dir.rpartition("/")[2]
        packed = corpus_pipeline.run(spark, corpus_dir, output=str(output_dir))
        columns = pq.read_schema(f"{corpus_dir}/documents.parquet").names
        stage_texts = [load_texts(corpus_dir)]
        for name, _ in corpus_pipeline.STAGES[:-1]:
            table = pq.read_table(output_dir / name)
            stage_texts.append(
                dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
            )
            assert table.column_names == columns and len(table) == len(stage_texts[-1])
            n_changed[name] += stage_texts[-1] != stage_texts[-2]
        raw, filtered, doc_deduped, substring_deduped, decontaminated = stage_texts

        eligible_ids = {
            row[0] for row in brute_force.compute_rule_statistics(raw) if not row[-1]
        }
        assert filtered.items() <= raw.items() and filtered.keys() <= eligible_ids
        assert len(filtered) >= 0.9 * len(eligible_ids)
        canonical_ids = [
            i
            for i, _, group_id in brute_force.find_near_duplicate_groups(filtered)
            if i == group_id
        ]
        assert doc_deduped == {i: filtered[i] for i in canonical_ids}
        digests = {
            i: brute_force.sha256(" ".join(brute_force.words(t)))
            for i, t in substring_deduped.items()
        }
        dedup_rows = brute_force.substring_dedup(doc_deduped)
        assert digests == {
            i: digest
            for i, n, n_removed, digest, _ in dedup_rows
            if not 0 < n == n_removed
        }
        benchmark_items = [
            (row["item_id"], row["text"])
            for row in read_stored_rows(corpus_dir, "benchmark")
        ]
        contamination = brute_force.compute_contamination(
            substring_deduped, benchmark_items
        )
        assert decontaminated == {
            i: substring_deduped[i]
            for i, *_, is_contaminated in contamination
            if not is_contaminated
        }
        chunks = packed.select("doc_id", "piece", "start", "length", "ids_crc32")
        assert_rows(chunks, brute_force.chunk_texts(decontaminated))

        output_paths = sorted(output_dir.rglob("*"))
        assert_rows(
            corpus_pipeline.run(spark, corpus_dir, output=str(output_dir)),
            collect_rows(packed),
        )
        assert sorted(output_dir.rglob("*")) == output_paths

    on_each_corpus(check)
    assert len(+n_changed) == 4
