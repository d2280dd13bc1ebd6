"""Queries that run each operator on the full tables in a data directory, with production settings.

Each query reports the operator's results, with digests in place of texts and token ids. Call the
operators directly to get the texts and ids themselves.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    least,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
)

from tickertone.llm.corpus import is_held_out, read, text_or_empty, words
from tickertone.llm.decontamination import find_contamination
from tickertone.llm.filter_audit import audit_filters
from tickertone.llm.jaccard_join import near_duplicate_groups
from tickertone.llm.packing import chunk_documents, pack_chunks
from tickertone.llm.page_archive import archive_pages, describe_pages
from tickertone.llm.quality_classifier import classify_quality
from tickertone.llm.quality_rules import evaluate_quality
from tickertone.llm.substring_dedup import remove_repeated_passages
from tickertone.llm.suffix_dedup import remove_repeated_bytes
from tickertone.llm.token_counts import count_tokens
from tickertone.llm.toxicity import classify_toxicity
from tickertone.llm.url_filters import ALLOW, BLOCK, RULES_SCHEMA, filter_urls
from tickertone.llm.vector_codes import MAX_LONG, compress_vectors
from tickertone.llm.warc_source import PUSHDOWN_SETTING
from tickertone.operators.joins import with_group_totals
from tickertone.session import overriding
from tickertone.sources.files import Folder
from tickertone.workspace import resolve_output_dir

CONTEXT_TOKENS = 2048
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5

# Explicit URL rules as (verdict, host, path) tuples.
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report the number of words removed from each document."""
    deduplicated = remove_repeated_passages(read(spark, data_dir, "documents"))
    return deduplicated.withColumn("kept", words(text_or_empty())).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
        size("spans").cast("long").alias("n_spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 2,048-token context window."""
    counts = count_tokens(read(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training on all but a 20% holdout."""
    scores = classify_quality(
        read(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )
    return _scores_to_predictions(scores, MIN_QUALITY)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's symbol and repeat counts, and whether it passes its language's cutoffs."""
    results = evaluate_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    return results.withColumn("failed_rules", array_join("failed_rules", ","))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report the number of bytes removed from each document."""
    return remove_repeated_bytes(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from benchmark items."""
    documents = read(spark, data_dir, "documents")
    contamination = find_contamination(documents, read(spark, data_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("ARRAY<STRING>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "n_near_matches",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on a sample of the labels outside a 20% holdout."""
    documents = read(spark, data_dir, "documents")
    scores = classify_toxicity(documents, _read_training_labels(spark, data_dir))
    return _scores_to_predictions(scores, MIN_TOXICITY)


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by `URL_RULES`, falling back to host reputation."""
    rules = spark.createDataFrame(URL_RULES, RULES_SCHEMA)
    return filter_urls(read(spark, data_dir, "pages"), rules)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on 5-word shingles."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))


def best_fit_packing(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token training sequences and report each chunk's position."""
    chunks = chunk_documents(read(spark, data_dir, "documents"), tokenizer)
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back and describe the records."""
    archive_dir = resolve_output_dir(spark, output)
    Folder(spark, archive_dir).require_absent()
    archive_pages(read(spark, data_dir, "pages"), archive_dir)
    with overriding(spark, {PUSHDOWN_SETTING: "true"}):
        return describe_pages(spark, archive_dir)


def vector_code_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to four-byte codes and report squared error per vector and per label."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    encoded, codebooks = compress_vectors(vectors)
    total_error = least(F.sum(col("error").cast("decimal(19)")), lit(MAX_LONG)).cast(
        "long"
    )
    # Wrap the label in a struct to make the join null-safe.
    keyed = encoded.withColumn("label", struct("label"))
    return with_group_totals(keyed, ["label"], label_error=total_error).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def filter_interaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five cleaning filters remove from each source at each step of every ordering."""
    return audit_filters(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter(~is_held_out())


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
