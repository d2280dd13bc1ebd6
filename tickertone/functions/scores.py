"""Convert model logits to probabilities, labels and rankings, and aggregate labels into net tone.

`logits` is an ARRAY<DOUBLE> in the order of `labels`. Null logits give null results.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    map_from_entries,
    rint,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

# Maps each polarity to its contribution to the net tone.
TONES = {"negative": -1, "neutral": 0, "positive": 1}
POLARITIES = tuple(TONES)


def probabilities(logits: Column, labels: Sequence[str]) -> dict[str, Column]:
    """Return the numerically stable softmax of the logits, keyed by label."""
    max_logit = array_max(logits)
    exp_logits = [exp(logits[index] - max_logit) for index in range(len(labels))]
    total = reduce(add, exp_logits)
    return {label: value / total for label, value in zip(labels, exp_logits)}


def round_probability(probability: Column) -> Column:
    """Round to four decimal places using half-even rounding."""
    return rint(probability * 10_000) / 10_000


def probability_columns(logits: Column, labels: Sequence[str]) -> list[Column]:
    """Return one `p_<label>` column per label, rounded to four decimal places."""
    return [
        round_probability(value).alias(f"p_{label}")
        for label, value in probabilities(logits, labels).items()
    ]


def top_label(logits: Column, labels: Sequence[str]) -> Column:
    """Return the label with the largest logit, breaking ties in favour of the later label."""
    max_logit = array_max(logits)
    matches = [
        when(logits[index] == max_logit, label) for index, label in enumerate(labels)
    ]
    return coalesce(*reversed(matches))


def rank_classes(logits: Column, labels: Sequence[str]) -> Column:
    """Return an array of (logit, class_index, label, probability) structs, most probable first."""
    probs_by_label = probabilities(logits, labels)
    classes = [
        struct(
            logits[index].alias("logit"),
            lit(index).alias("class_index"),
            lit(label).alias("label"),
            round_probability(probs_by_label[label]).alias("probability"),
        )
        for index, label in enumerate(labels)
    ]
    return when(logits.isNotNull(), sort_array(array(*classes), asc=False))


def score_map(logits: Column, labels: Sequence[str]) -> Column:
    """Return a map from label to probability, with entries in rank order."""
    ranked = rank_classes(logits, labels)
    entries = transform(
        ranked, lambda entry: struct(entry["label"], entry["probability"])
    )
    return map_from_entries(entries)


def polarity_to_tone(polarity: Column) -> Column:
    """Map negative, neutral and positive to -1, 0 and 1, and any other value to null."""
    return coalesce(*[when(polarity == name, tone) for name, tone in TONES.items()])


def tone_to_polarity(tone: Column) -> Column:
    """Map a tone to its polarity label. Inverse of `polarity_to_tone`."""
    return coalesce(*[when(tone == value, name) for name, value in TONES.items()])


def polarity_counts(*polarities: str) -> list[Column]:
    """Return one `n_<polarity>` count aggregate per polarity, based on the `tone` column."""
    return [
        count_if(col("tone") == TONES[name]).alias(f"n_{name}") for name in polarities
    ]


def net_tone(total: Column) -> Column:
    """Return `(n_positive - n_negative) / total`, or null when `total` is 0."""
    return try_divide(col("n_positive") - col("n_negative"), total)


def zero_if_negligible(value: Column) -> Column:
    """Zero out values small enough to be floating-point error from summation order."""
    return when(F.abs(value) <= 1e-12, 0.0).otherwise(value)
