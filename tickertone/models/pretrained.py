"""A sentiment model backed by a pretrained transformer classifier in ONNX format."""

import hashlib
import json
import math
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import ArrayType, DoubleType

from tickertone.functions.scores import POLARITIES
from tickertone.models.base import SentimentModel
from tickertone.sources.files import local_path

# Number of texts tokenized per call. Larger batches allow better grouping of windows by length.
_TEXTS_PER_CALL = 2_048


class PretrainedModel(SentimentModel):
    """The classifier in a folder that holds `model.onnx`, `tokenizer.json` and `config.json`.

    A plain path must be readable on every executor; a URI such as `hdfs://...` is distributed by
    Spark. Each Python worker loads the model once. `labels` names the polarity of each output, by
    default as the config's `id2label` does. A text longer than `max_tokens` is scored whole, in
    consecutive windows whose probabilities are averaged by their lengths.

    A task gets about `rows_per_task` texts, which is some minutes of work for one core.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        masks_text: bool = False,
        max_tokens: int = 512,
        tokens_per_batch: int = 16_384,
        labels: Sequence[str] | None = None,
        rows_per_task: int = 5_000,
    ):
        if local_path(folder) is None:
            spark.sparkContext.addFile(folder, recursive=True)
        id2label = json.loads(
            (_local_model_path(folder) / "config.json").read_text("utf-8")
        )["id2label"]
        labels = labels or [
            id2label[str(index)].lower() for index in range(len(id2label))
        ]
        if len(labels) != len(id2label) or len(set(labels) & set(POLARITIES)) != len(
            id2label
        ):
            raise ValueError(
                f"The model's {len(id2label)} outputs must be distinct ones of {POLARITIES}, not"
                f" {list(labels)}. Name them in its config.json, or pass `labels`."
            )
        super().__init__(labels, masks_text)
        self._folder = folder
        self._max_tokens = max_tokens
        self._rows_per_task = rows_per_task
        self._predict = predict_batch_udf(
            partial(WindowedClassifier, folder, max_tokens, tokens_per_batch),
            return_type=ArrayType(DoubleType()),
            batch_size=_TEXTS_PER_CALL,
        ).asNondeterministic()

    def balanced(self, df: DataFrame, *keys: str) -> DataFrame:
        """Size partitions by row count, since one of the usual byte size would take hours."""
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(
            max(n_cores, math.ceil(df.count() / self._rows_per_task)), *keys
        )

    def _parameters(self) -> tuple:
        """Return the window size and every file's hash, since weights may be in external files."""
        files = sorted(
            filter(Path.is_file, _local_model_path(self._folder).glob("[!.]*"))
        )
        return (
            "network",
            self._max_tokens,
            *[(file.name, _sha256(file)) for file in files],
        )

    def _with_logits(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        logits = self._predict(coalesce(text, lit("")))
        return df.withColumn(name, when(text.isNotNull(), logits))


def _sha256(file: Path) -> str:
    with file.open("rb") as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()


def _local_model_path(folder: str) -> Path:
    return local_path(folder) or Path(SparkFiles.get(Path(folder).name))


class WindowedClassifier:
    """Per-worker tokenizer and ONNX session that map texts to log-probabilities."""

    def __init__(self, folder: str, max_tokens: int, tokens_per_batch: int):
        # Imported lazily because these optional dependencies are only needed for this model.
        import onnxruntime
        from tokenizers import Tokenizer

        model_dir = _local_model_path(folder)
        self._tokenizer = Tokenizer.from_file(str(model_dir / "tokenizer.json"))
        self._tokenizer.no_padding()
        self._tokenizer.enable_truncation(max_tokens)
        config = json.loads((model_dir / "config.json").read_text("utf-8"))
        self._pad_id = config.get("pad_token_id") or 0
        self._tokens_per_batch = tokens_per_batch

        # Use a single thread, since Spark already runs one worker per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._network = onnxruntime.InferenceSession(
            str(model_dir / "model.onnx"), options
        )

    def __call__(self, texts: np.ndarray) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(texts.reshape(-1).tolist())
        windows = [
            window
            for encoding in encodings
            for window in (encoding, *encoding.overflowing)
        ]
        offsets = np.cumsum(
            [0, *(1 + len(encoding.overflowing) for encoding in encodings[:-1])]
        )
        lengths = np.array(
            [max(1, window.special_tokens_mask.count(0)) for window in windows]
        )

        logits = self._logits([window.ids for window in windows])
        log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        log_weighted_sums = np.logaddexp.reduceat(
            log_probs + np.log(lengths)[:, None], offsets
        )
        return log_weighted_sums - np.log(np.add.reduceat(lengths, offsets))[:, None]

    def _logits(self, windows: Sequence[list[int]]) -> np.ndarray:
        """Compute logits for the windows, batching them longest first to minimize padding."""
        order = np.argsort([-len(window) for window in windows], kind="stable")
        results, offset = [], 0
        while offset < len(order):
            width = max(1, len(windows[order[offset]]))
            batch_indices = order[
                offset : offset + max(1, self._tokens_per_batch // width)
            ]
            results.append(
                self._run([windows[index] for index in batch_indices], width)
            )
            offset += len(batch_indices)
        return np.concatenate(results)[np.argsort(order)].astype(np.float64)

    def _run(self, windows: Sequence[list[int]], width: int) -> np.ndarray:
        attention_mask = (
            np.arange(width) < np.array([len(window) for window in windows])[:, None]
        )
        input_ids = np.full(attention_mask.shape, self._pad_id, np.int64)
        input_ids[attention_mask] = [token for window in windows for token in window]
        available_inputs = {
            "input_ids": input_ids,
            "attention_mask": attention_mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        inputs = {
            spec.name: available_inputs[spec.name]
            for spec in self._network.get_inputs()
        }
        return self._network.run(None, inputs)[0]
