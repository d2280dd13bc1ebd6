"""A persistent score cache, so that no text is scored twice by the same model.

Reruns store a post many times and the lookback labels it on two days, while a transformer takes
tens of milliseconds per text. A cache lookup costs a fraction of that.
"""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, sha2, struct, unhex

from tickertone.models.base import SentimentModel
from tickertone.operators.joins import lookup_join, prefilter_by_keys
from tickertone.operators.parts import in_parts
from tickertone.sources.hashed import HashPartitionedTable
from tickertone.sources.tables import new_batch_name
from tickertone.workspace import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

SCORES_SCHEMA = (
    "model_digest STRING, text_hash BINARY, logits ARRAY<DOUBLE>, scored_in INT"
)

# At about 70 bytes per score, this caps a bucket at about 140 MB.
SCORES_PER_BUCKET = 2_000_000

# A few minutes of transformer inference on a thousand cores.
TEXTS_PER_BATCH = 10_000_000


class ScoreTable(HashPartitionedTable):
    """Table of logits keyed by model `digest` and the input text's SHA-256; created if absent."""

    def __init__(self, spark: SparkSession, path: str):
        model_partition = "model", col("model_digest")
        super().__init__(
            spark,
            path,
            SCORES_SCHEMA,
            None,
            "scored_in",
            model_partition,
            "text_hash",
            SCORES_PER_BUCKET,
        )


class RememberingModel(SentimentModel):
    """Wraps `model` so that it only scores the distinct texts missing from `table`.

    Cache misses are scored eagerly when logits are requested, so the input is read several times.
    Scores are written in batches of about `texts_per_batch`, so an interruption loses at most one
    batch. They are tagged with `run_no`, which defaults to the table's last run number plus one.
    `n_scored` and `n_reused` are running counts of distinct cache misses and hits.
    """

    def __init__(
        self,
        model: SentimentModel,
        table: ScoreTable,
        run_no: int | None = None,
        texts_per_batch: int = TEXTS_PER_BATCH,
    ):
        super().__init__(model.labels, model.masks_text)
        self._model = model
        self._table = table
        self._texts_per_batch = texts_per_batch
        self._run_no = table.largest_id() + 1 if run_no is None else run_no
        self.n_scored = self.n_reused = 0

    def with_scores(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the `logits` for `text_col` and `scored_in`, the run that computed them."""
        scored_df = self._with_score(df, self.prepared(col(text_col)))
        return scored_df.select("*", "_score.*").drop("_score")

    def _parameters(self) -> tuple:
        return self._model._parameters()

    def _with_logits(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        return (
            self._with_score(df, text)
            .withColumn(name, col("_score.logits"))
            .drop("_score")
        )

    def _with_score(self, df: DataFrame, text: Column) -> DataFrame:
        text_hash = unhex(sha2(text, 256))
        texts = df.select(
            lit(self._model.digest).alias("model_digest"),
            text_hash.alias("text_hash"),
            text.alias("text"),
        )
        cached_df = self._scores_of(texts.filter(col("text").isNotNull()))
        scores = cached_df.select("text_hash", struct("logits", "scored_in")).toDF(
            "_hash", "_score"
        )
        return lookup_join(df.withColumn("_hash", text_hash), scores, ["_hash"]).drop(
            "_hash"
        )

    def _scores_of(self, texts: DataFrame) -> DataFrame:
        """Return each text's cache row, scoring misses. Only hashes and new texts are shuffled."""
        count_agg = {"n": count("*")}
        lookup_keys, key_metrics = checkpoint_with_metrics(
            texts.drop("text").distinct(), **count_agg
        )
        cached_df = self._table.narrowed_to(lookup_keys, key_metrics["n"]).join(
            lookup_keys, "text_hash", "left_semi"
        )
        cached_df, hit_metrics = checkpoint_with_metrics(cached_df, **count_agg)
        n_hits = hit_metrics["n"]
        if n_misses := key_metrics["n"] - n_hits:
            missing_keys = lookup_keys.join(cached_df, "text_hash", "left_anti")
            new_texts = prefilter_by_keys(
                texts, missing_keys, "text_hash", n_misses
            ).dropDuplicates(["text_hash"])
            new_texts = new_texts.join(cached_df, "text_hash", "left_anti")
            with in_parts(
                new_texts, "text_hash", math.ceil(n_misses / self._texts_per_batch)
            ) as batches:
                cached_df = cached_df.unionByName(
                    self._table.read_batch(*map(self._store, batches))
                )
        self.n_scored, self.n_reused = self.n_scored + n_misses, self.n_reused + n_hits
        log.info("Run %d scored %d texts and reused %d", self._run_no, n_misses, n_hits)
        return cached_df

    def _store(self, new_texts: DataFrame) -> str:
        repartitioned_df = self._model.balanced(checkpoint(new_texts), "text_hash")
        scored_df = self._model._with_logits(
            repartitioned_df, col("text"), "logits"
        ).drop("text")
        batch_df = checkpoint(scored_df.withColumn("scored_in", lit(self._run_no)))
        self._table.append(batch_df, batch_name := new_batch_name())
        return batch_name
