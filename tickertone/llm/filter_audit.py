"""Audit what each filter in a cleaning pipeline removes under every possible filter order.

Each document is evaluated once, and its failures are stored in a bitmask. Each part of the corpus
is then aggregated to a count per mask, which is enough to derive the effect of every order.
"""

import json
import math
from collections.abc import Callable, Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    from_json,
    inline,
    length,
    lit,
    regexp_count,
    size,
    struct,
    try_divide,
    when,
)

from tickertone.llm.corpus import WHITE_SPACE, WORD, Corpus, let, text_or_empty, words
from tickertone.llm.text_tries import RANGE_BYTES, flag_duplicates

DUPLICATE_FILTER = "E"

# Seven filters have 5,040 permutations, which produces 35,280 rows per part.
MAX_FILTERS = 7

_STEPS_TYPE = "ARRAY<STRUCT<filter_order: STRING, step: INT, bit: INT, earlier: INT>>"


def standard_filters() -> dict[str, Column]:
    """Return failure conditions: too short (A), repetitive (B), excess uppercase (C), symbols (D)."""
    text = text_or_empty()
    return {
        "A": ~text.rlike(rf"\A(?:{WHITE_SPACE}*+{WORD}+){{50}}"),
        "B": let(words(text), _has_low_distinct_ratio),
        "C": 20 * regexp_count(text, lit("[A-Z]")).cast("long") > length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column] | None = None,
    part: str = "source",
) -> DataFrame:
    """Return one row per `part`, `filter_order` and `step`, with these document counts:

    - `kept` after the step, and `removed` by it
    - `redundant`: fail this step's filter, but were removed by an earlier step
    - `unique_fails`: fail only this step's filter
    - `good_lost` and `toxic_lost`: removed by this step, with `quality` or `toxic` = 1 in `labels`
    - `shapley`: the filter's removals summed over all orders. Divide by the number of orders to
      get its Shapley value.

    `filters` maps one-letter names to failure conditions and defaults to `standard_filters`. A
    null condition counts as a pass. The exact-duplicate filter `E` is always added: a document
    fails it if one with a smaller id, in any part, has identical text.

    Null text is treated as empty, and text is never truncated for filtering or comparison. A null
    part or a missing part column is treated as the empty string. A document is good or toxic if
    any of its label rows marks it as such. See `Corpus.of` for null and duplicate id handling.
    Other columns are ignored, and empty input returns no rows.
    """
    filters = standard_filters() if filters is None else filters
    masks = compute_failure_masks(documents, filters, part)
    return compute_order_effects(
        count_by_mask(masks, labels), "".join(filters) + DUPLICATE_FILTER
    )


def compute_failure_masks(
    documents: DataFrame,
    filters: Mapping[str, Column],
    part: str = "source",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return (doc_id, part, mask), with a bit set per failed filter. `E` uses the highest bit."""
    if len(filters) >= MAX_FILTERS or any(
        len(name) != 1 or name == DUPLICATE_FILTER for name in filters
    ):
        raise ValueError(
            f"Give at most {MAX_FILTERS - 1} filters, named by letters other than E"
        )
    bits = [
        when(condition, 1 << i).otherwise(0)
        for i, condition in enumerate(filters.values())
    ]
    part_col = col(part).cast("string") if part in documents.columns else lit("")
    evaluated = Corpus.of(documents).documents.select(
        "doc_id",
        text_or_empty().alias("text"),
        coalesce(part_col, lit("")).alias("part"),
        sum(bits, lit(0)).alias("mask"),
    )
    mask = col("mask") + col("is_duplicate").cast("int") * (1 << len(filters))
    return flag_duplicates(evaluated, range_bytes).select(
        "doc_id", "part", mask.alias("mask")
    )


def count_by_mask(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (part, mask, n, n_good, n_toxic). Counts are additive across document batches."""
    label_flags = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("is_good"),
        bool_or(col("toxic") == 1).alias("is_toxic"),
    )
    return (
        masks.join(label_flags, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            count("*").alias("n"),
            count_if("is_good").alias("n_good"),
            count_if("is_toxic").alias("n_toxic"),
        )
    )


def compute_order_effects(counts: DataFrame, filter_names: str) -> DataFrame:
    """Build audit rows from `count_by_mask` output. `filter_names` is ordered lowest bit first."""
    bit, earlier_bits = col("bit"), col("earlier")
    n_orders = lit(math.factorial(len(filter_names)))

    def sum_where(predicate: Callable[[Column], Column], field: str = "n") -> Column:
        matching = F.filter("histogram", lambda entry: predicate(entry["mask"]))
        return aggregate(matching[field], lit(0).cast("long"), lambda acc, n: acc + n)

    def fails_filter(mask: Column) -> Column:
        return mask.bitwiseAND(bit) != 0

    def is_removed(mask: Column) -> Column:
        return mask.bitwiseAND(bit + earlier_bits) == bit

    # If a document fails k filters, each of them is the one that removes it in 1/k of all orders.
    credit = col("n") * try_divide(n_orders, bit_count("mask")).cast("long")
    entry = struct("mask", "n", "n_good", "n_toxic", credit.alias("credit"))
    histograms = counts.groupBy("part").agg(collect_list(entry).alias("histogram"))
    steps = histograms.select(
        "part", "histogram", inline(_enumerate_filter_steps(filter_names))
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        sum_where(lambda mask: mask.bitwiseAND(bit + earlier_bits) == 0).alias("kept"),
        sum_where(is_removed).alias("removed"),
        sum_where(lambda mask: fails_filter(mask) & ~is_removed(mask)).alias(
            "redundant"
        ),
        sum_where(lambda mask: mask == bit).alias("unique_fails"),
        sum_where(is_removed, "n_good").alias("good_lost"),
        sum_where(is_removed, "n_toxic").alias("toxic_lost"),
        sum_where(fails_filter, "credit").alias("shapley"),
    )


def _enumerate_filter_steps(filter_names: str) -> Column:
    """List every step of every filter order, with its filter's bit and a mask of earlier filters."""
    bits = {name: 1 << i for i, name in enumerate(filter_names)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "bit": bits[name],
            "earlier": sum(map(bits.get, order[:i])),
        }
        for order in permutations(filter_names)
        for i, name in enumerate(order)
    ]
    return from_json(lit(json.dumps(steps)), _STEPS_TYPE)


def _has_low_distinct_ratio(found: Column) -> Column:
    return 100 * size(array_distinct(found)).cast("long") < 65 * size(found).cast(
        "long"
    )
