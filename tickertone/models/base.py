"""The sentiment model interface used by jobs."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickertone.functions.scores import polarity_to_tone, top_label
from tickertone.functions.text import mask


class SentimentModel(ABC):
    """Base class for models that output one logit per label. Null text yields null logits.

    If `masks_text` is set, mentions and links are masked in the model input; the source column
    is never modified.
    """

    def __init__(self, labels: Sequence[str], masks_text: bool):
        self.labels = tuple(labels)
        self.masks_text = masks_text

    @cached_property
    def digest(self) -> str:
        """A fingerprint of the model version, which changes whenever its scores could change."""
        return hashlib.sha256(
            repr((self.labels, self._parameters())).encode()
        ).hexdigest()[:32]

    def prepared(self, text: Column) -> Column:
        """Return the preprocessed text used as model input."""
        return mask(text) if self.masks_text else text

    def with_logits(
        self, df: DataFrame, text_col: str, output_col: str = "logits"
    ) -> DataFrame:
        """Add the logits for `text_col` as an array in the order of `labels`."""
        return self._with_logits(df, self.prepared(col(text_col)), output_col)

    def with_label(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add the most probable label for `text_col`."""
        scored_df = self.with_logits(df, text_col, "_logits")
        return scored_df.withColumn(
            output_col, top_label(col("_logits"), self.labels)
        ).drop("_logits")

    def with_tone(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add `tone`, the label for `text_col` encoded as -1, 0 or 1."""
        return self.with_label(df, text_col, "tone").withColumn(
            "tone", polarity_to_tone(col("tone"))
        )

    def balanced(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition materialized rows by `keys` to suit the inference cost. No-op by default."""
        return df

    def _parameters(self) -> tuple:
        """Return the plain values that determine the logits."""
        raise NotImplementedError(
            f"{type(self).__name__} cannot tell its versions apart"
        )

    @abstractmethod
    def _with_logits(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        """Add the logits for already preprocessed text."""
