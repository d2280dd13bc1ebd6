"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the `labels` and `benchmark` tables.
All stages except the last return documents with every input column preserved. Each stage drops rows
with a null `doc_id`, deduplicates on `doc_id` (keeping the maximum text), processes texts of any
length without truncation, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tickertone.llm.corpus import read
from tickertone.llm.decontamination import drop_contaminated_documents
from tickertone.llm.jaccard_join import remove_near_duplicates
from tickertone.llm.packing import chunk_documents, pack_chunks
from tickertone.llm.quality_rules import remove_low_quality
from tickertone.llm.substring_dedup import strip_repeated_passages
from tickertone.sources.files import Folder
from tickertone.workspace import resolve_output_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return remove_low_quality(docs, read(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate group. All null and empty texts are kept."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages after their first occurrence and recompute `n_chars`.

    Documents that become empty are dropped. Texts that were already null or empty are unchanged.
    """
    deduped_df = strip_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by benchmark passages. Null and empty texts are kept."""
    return drop_contaminated_documents(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk with its token `ids` and its position in the packed sequences.

    A null or empty text yields only the end-of-text token.
    `tickertone.llm.packing.assemble_sequences` concatenates the chunks into full sequences.
    """
    return pack_chunks(chunk_documents(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage's output is published as Parquet to a subdirectory of `output` named after the stage,
    then read back as the next stage's input. Rerunning with the same `output` resumes an
    interrupted pipeline after its last completed stage.
    """
    output_folder = Folder(spark, resolve_output_dir(spark, output))
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_folder.has(name):
            output_folder.publish(name, stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(output_folder.child(name))
    return docs
