"""Model selection for commands: the caller's pretrained model, or the one in the data directory.

If `scores` gives the path of a score cache, only uncached texts are sent to the model.
"""

from pyspark.sql import SparkSession

from tickertone.models.base import SentimentModel
from tickertone.models.pretrained import PretrainedModel
from tickertone.models.score_table import RememberingModel, ScoreTable
from tickertone.models.token_weights import news_model, post_model
from tickertone.workspace import resolve_output_dir


def load_post_model(
    spark: SparkSession,
    data_dir: str,
    model_folder: str | None,
    scores: str | None = None,
) -> SentimentModel:
    """Load the model for posts, which scores masked text."""
    if model_folder:
        return _with_score_cache(
            spark, PretrainedModel(spark, model_folder, masks_text=True), scores
        )
    return _with_score_cache(spark, post_model(spark, data_dir), scores)


def load_news_model(
    spark: SparkSession,
    data_dir: str,
    model_folder: str | None,
    scores: str | None = None,
) -> SentimentModel:
    """Load the model for news, which scores unmasked text."""
    model = (
        PretrainedModel(spark, model_folder)
        if model_folder
        else news_model(spark, data_dir)
    )
    return _with_score_cache(spark, model, scores)


def load_cached_post_model(
    spark: SparkSession, data_dir: str, model_folder: str | None, scores: str | None
) -> SentimentModel:
    """Like `load_post_model`, for inputs that may have duplicate texts or one large partition.

    A pretrained model always gets a score cache, by default a new one in the shared directory.
    It then scores each distinct text once, in tasks sized for its inference cost.
    """
    return load_post_model(
        spark,
        data_dir,
        model_folder,
        _resolve_score_cache_path(spark, model_folder, scores),
    )


def load_cached_news_model(
    spark: SparkSession, data_dir: str, model_folder: str | None, scores: str | None
) -> SentimentModel:
    """Like `load_news_model`, with a score cache as in `load_cached_post_model`."""
    return load_news_model(
        spark,
        data_dir,
        model_folder,
        _resolve_score_cache_path(spark, model_folder, scores),
    )


def _resolve_score_cache_path(
    spark: SparkSession, model_folder: str | None, scores: str | None
) -> str | None:
    return resolve_output_dir(spark, scores) if model_folder else scores


def _with_score_cache(
    spark: SparkSession, model: SentimentModel, scores: str | None
) -> SentimentModel:
    return RememberingModel(model, ScoreTable(spark, scores)) if scores else model
