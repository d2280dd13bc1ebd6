"""A linear model: a label's logit is the sum of its weights over the text's tokens."""

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    conv,
    explode,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from tickertone.functions.arrow_text import tokenize_batch
from tickertone.functions.text import tokens
from tickertone.models.base import SentimentModel
from tickertone.operators.joins import lookup_join
from tickertone.sources.datasets import read_table

# The class order of each stored model. Ties are broken in favor of the later class.
POST_LABELS = ("negative", "neutral", "positive")
NEWS_LABELS = ("positive", "negative", "neutral")

# Maximum vocabulary size to broadcast to executors: about 20 MB.
MAX_BROADCAST_TOKENS = 500_000


class TokenModel(SentimentModel):
    """A linear model whose `weights` have one row per `token` and a `w_<label>` column per label.

    A vocabulary of up to `max_broadcast_tokens` is broadcast, so texts are scored without a
    shuffle. A larger one is joined to the exploded tokens.
    """

    def __init__(
        self,
        weights: DataFrame,
        labels: Sequence[str],
        masks_text: bool = False,
        bias: Sequence[float] | None = None,
        max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
    ):
        super().__init__(labels, masks_text)
        valid_weights = weights.filter(col("token") != "")
        self.weights = valid_weights.select(
            "token", *[f"w_{label}" for label in labels]
        )
        self.bias = tuple(bias or [0.0] * len(labels))
        self._max_broadcast_tokens = max_broadcast_tokens

    def _with_logits(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        if self._broadcast_scorer is None:
            return self._with_joined_logits(df, text, name)
        return df.withColumn(name, self._broadcast_scorer(text))

    def _parameters(self) -> tuple:
        """Return the bias and order-independent checksums of the weight rows."""
        row_hash = sha2(to_json(struct("*")), 256)
        checksums = [
            F.sum(conv(row_hash.substr(pos, 16), 16, 10).cast("decimal(20)"))
            for pos in (1, 17)
        ]
        return (
            "token weights",
            self.bias,
            *map(str, self.weights.agg(*checksums).first()),
        )

    @cached_property
    def _broadcast_scorer(self) -> Callable[[Column], Column] | None:
        weight_rows = self.weights.take(self._max_broadcast_tokens + 1)
        if len(weight_rows) > self._max_broadcast_tokens:
            return None
        vocabulary = pa.array([row[0] for row in weight_rows], pa.string())
        weights_by_token = np.array([row[1:] for row in weight_rows]).reshape(
            -1, len(self.labels)
        )
        sc = self.weights.sparkSession.sparkContext
        broadcast_params = sc.broadcast(
            (vocabulary, weights_by_token.T.copy(), np.array(self.bias))
        )

        # Vectorized scoring with Arrow and NumPy is about three times as fast as exploding the
        # tokens or looking them up in a map expression.
        @arrow_udf("ARRAY<DOUBLE>")
        def token_logits(texts: pa.Array) -> pa.Array:
            return _sum_weights(texts, *broadcast_params.value)

        # Marked nondeterministic so the optimizer cannot copy the UDF into a filter and score twice.
        return token_logits.asNondeterministic()

    def _with_joined_logits(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        """Score each distinct text once via a token join, then join the sums back on its digest."""
        keyed_df = df.withColumn("_digest", unhex(sha2(text, 256)))
        token_counts = (
            keyed_df.select("_digest", text.alias("text"))
            .distinct()
            .select("_digest", explode(tokens(col("text"))).alias("token"))
            .groupBy("_digest", "token")
            .count()
        )
        sum_exprs = [F.sum(col("count") * col(f"w_{label}")) for label in self.labels]
        weighted_df = lookup_join(token_counts, self.weights, ["token"], "inner")
        sums_df = weighted_df.groupBy("_digest").agg(array(*sum_exprs).alias("_sums"))
        logits = [
            coalesce(col("_sums")[i], lit(0.0)) + b for i, b in enumerate(self.bias)
        ]
        return (
            lookup_join(keyed_df, sums_df, ["_digest"])
            .withColumn(name, when(col("_digest").isNotNull(), array(*logits)))
            .drop("_digest", "_sums")
        )


def _sum_weights(
    texts: pa.Array,
    vocabulary: pa.Array,
    weights_by_label: np.ndarray,
    bias: np.ndarray,
) -> pa.Array:
    flat_tokens, row_indices = tokenize_batch(texts)
    token_ids = pc.index_in(flat_tokens, vocabulary)
    row_indices = row_indices.filter(token_ids.is_valid()).to_numpy()
    valid_ids = token_ids.drop_null().to_numpy()
    sums = [
        np.bincount(row_indices, weights[valid_ids], len(texts))
        for weights in weights_by_label
    ]
    logits = np.column_stack(sums) + bias
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(bias)
    return pa.ListArray.from_arrays(offsets, logits.ravel(), mask=texts.is_null())


def post_model(spark: SparkSession, data_dir: str, name: str = "social") -> TokenModel:
    """Load the stored model for posts, which scores masked text."""
    return TokenModel(
        _read_weights(spark, data_dir, name), POST_LABELS, masks_text=True
    )


def news_model(spark: SparkSession, data_dir: str, name: str = "finance") -> TokenModel:
    """Load the stored model for news, which scores unmasked text."""
    return TokenModel(_read_weights(spark, data_dir, name), NEWS_LABELS)


def _read_weights(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, "model_weights").filter(
        col("model_name") == name
    )
