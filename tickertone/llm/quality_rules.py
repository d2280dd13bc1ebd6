"""Rule-based quality filters with a statistical guarantee on the false rejection rate.

Each rule is a ratio that is high in low-quality text. Within a stratum, such as a language,
labelled good documents determine which cutoffs are safe, and labelled bad ones select among them.

The guarantee is that of a distribution-free tolerance region (Tukey, 1947). If each of r rules
rejects at most k of n good holdout documents, the probability that together they reject more than a
fraction `a` of all good documents is at most P[Binomial(n, a) <= r (k + 1) - 1]. The fit uses the
largest k for which this exact bound stays within the stratum's Bonferroni-corrected significance
level. A single bound therefore covers all candidate cutoffs, rules and strata simultaneously.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    ceil,
    col,
    concat_ws,
    create_map,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    log2,
    max_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from tickertone.llm.corpus import (
    WORD,
    Corpus,
    get_binary_labels,
    let,
    text_or_empty,
    words,
)
from tickertone.operators.joins import lookup_join
from tickertone.workspace import checkpoint

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL = r"[#*$%&|<>]"
REPEAT_WORDS = 3

# Maps each rule to the (numerator, denominator) columns of its ratio.
RULES = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Cutoffs lie on a geometric grid with this many steps per doubling. Ratios of 32-bit counts lie in
# [2**-31, 2**31], so a stratum has at most 500 cutoffs per rule, regardless of its label count.
_STEPS_PER_DOUBLING = 8
_MIN_RATIO = 2.0**-31


@dataclass(frozen=True)
class RiskConfig:
    """Risk limits for fitting cutoffs.

    With probability `confidence`, the fitted rules reject at most a fraction `false_rejection` of
    the good documents in every stratum. Among safe cutoffs, rejecting one good document costs as
    much as keeping `cost_of_good` bad ones.
    """

    false_rejection: float = 0.05
    confidence: float = 0.9
    cost_of_good: float = 10.0

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "The false rejection rate and the confidence must lie in (0, 1)"
            )


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return (doc_id, the `STATISTICS`, base_failed, kept, failed_rules) for every document.

    A document fails the base checks if it has under 50 words, or if over half of them are in
    repeated 3-grams. Other documents are kept unless a ratio strictly exceeds their stratum's
    cutoff. `labels` is a random sample of (doc_id, quality), where 1 means good.

    A stratum with too few good labels to meet the guarantee has no cutoffs, so only the base checks
    apply. Null is its own stratum, and holds all documents if the column is missing. Null text is
    treated as empty, and texts are never truncated. Null and conflicting labels are dropped. See
    `Corpus.of` for the handling of null and duplicate ids. Other columns are ignored, and empty
    input yields empty output.
    """
    return _fit_and_apply_cutoffs(Corpus.of(documents), labels, stratum, risk)


def remove_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, unchanged."""
    corpus = Corpus.of(documents)
    rejected = _fit_and_apply_cutoffs(corpus, labels, stratum, risk).filter(
        ~col("kept")
    )
    return corpus.without(rejected)


def _fit_and_apply_cutoffs(
    corpus: Corpus, labels: DataFrame, stratum: str, risk: RiskConfig
) -> DataFrame:
    statistics = checkpoint(compute_text_statistics(corpus.documents, stratum))
    return apply_cutoffs(statistics, checkpoint(fit_cutoffs(statistics, labels, risk)))


def compute_text_statistics(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return (doc_id, stratum, the `STATISTICS`, n_lines, base_failed) for every row.

    The stratum is JSON-encoded so that null behaves like any other value.
    """
    text = text_or_empty()
    word_counts = let(
        words(text),
        lambda tokens: struct(
            size(tokens).alias("n_words"),
            length(array_join(tokens, "")).alias("word_chars"),
            _count_repeated_words(tokens).alias("n_repeat_words"),
        ),
    )
    line_counts = let(
        sort_array(F.filter(split(text, "\n"), lambda line: line.rlike(WORD))),
        lambda lines: struct(
            size(lines).alias("n_lines"),
            _count_adjacent_duplicates(lines).alias("n_dup_lines"),
        ),
    )
    stratum_col = col(stratum) if stratum in documents.columns else lit(None)
    statistics = documents.select(
        "doc_id",
        to_json(array(stratum_col)).alias("stratum"),
        regexp_count(text, lit(SYMBOL)).alias("n_symbols"),
        inline(array(struct(word_counts.alias("words"), line_counts.alias("lines")))),
    ).select("doc_id", "stratum", "n_symbols", "words.*", "lines.*")
    counts = [col(name).cast("long") for name in (*STATISTICS, "n_lines")]
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    statistics = statistics.select("doc_id", "stratum", *counts)
    return statistics.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def _count_adjacent_duplicates(items: Column) -> Column:
    return size(F.filter(items, lambda item, i: item == get(items, i - 1)))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""
    ngram_count = greatest(size(tokens) - (REPEAT_WORDS - 1), lit(0))
    ngrams = transform(
        F.slice(tokens, 1, ngram_count),
        lambda _, i: struct(
            concat_ws(
                " ", *[tokens[i + offset] for offset in range(REPEAT_WORDS)]
            ).alias("words"),
            i.alias("start"),
        ),
    )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram.words == prev_ngram.words) | (ngram.words == next_ngram.words)

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(REPEAT_WORDS), start - get(starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, n: acc + n)

    return let(let(sort_array(ngrams), find_repeated_starts), count_covered_words)


def _grid_step(rule: str) -> Column:
    """Return the lowest grid step whose cutoff is at least the rule's ratio."""
    ratio = greatest(try_divide(*RULES[rule]), lit(_MIN_RATIO))
    return ceil(F.round(log2(ratio) * _STEPS_PER_DOUBLING, 9))


def fit_cutoffs(
    statistics: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> DataFrame:
    """Fit a cutoff for each stratum and rule.

    Returns (stratum, rule, step, cutoff, n_good, n_allowed, good_rejected, bad_rejected).

    The holdout is every labelled document that passes the base checks. A rule gets a row only if a
    safe cutoff has a positive cost-weighted gain. Ties go to the most lenient cutoff.
    """
    base_passed = statistics.filter(~col("base_failed"))
    holdout = base_passed.join(get_binary_labels(labels, "quality"), "doc_id")
    steps = create_map(
        *[expr for rule in RULES for expr in (lit(rule), _grid_step(rule))]
    )
    histogram = checkpoint(
        holdout.select("stratum", "label", explode(steps).alias("rule", "step"))
        .groupBy("stratum", "rule", "step")
        .agg(F.sum("label").alias("n_good"), F.sum(1 - col("label")).alias("n_bad"))
    )
    step_desc_window = Window.partitionBy("stratum", "rule").orderBy(desc("step"))
    candidates = histogram.select(
        "stratum",
        "rule",
        (col("step") - 1).alias("step"),
        F.sum("n_good").over(step_desc_window).alias("good_rejected"),
        F.sum("n_bad").over(step_desc_window).alias("bad_rejected"),
    ).withColumn("gain", col("bad_rejected") - risk.cost_of_good * col("good_rejected"))

    first_rule_histogram = histogram.filter(col("rule") == next(iter(RULES)))
    strata = first_rule_histogram.groupBy("stratum").agg(
        F.sum("n_good").alias("n_good")
    )
    alpha = (1 - risk.confidence) / max(strata.count(), 1)
    max_failures = max_allowed_failures(col("n_good"), risk.false_rejection, alpha)
    strata = strata.withColumn("n_allowed", floor((max_failures + 1) / len(RULES)) - 1)

    feasible = candidates.join(strata, "stratum").filter(
        "good_rejected <= n_allowed AND gain > 0"
    )
    cutoff = F.pow(2.0, col("step") / _STEPS_PER_DOUBLING).alias("cutoff")
    candidate = struct(
        "step", cutoff, "n_good", "n_allowed", "good_rejected", "bad_rejected"
    )
    best = max_by(candidate, struct("gain", "step")).alias("best")
    return (
        feasible.groupBy("stratum", "rule")
        .agg(best)
        .select("stratum", "rule", "best.*")
    )


def max_allowed_failures(n_trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P[Binomial(n_trials, rate) <= k] <= alpha, or -1 if there is none.

    Terms are computed in log space, so the sum stays exact even when the first ones underflow.
    """

    def make_state(log_term: Column, cdf: Column, max_k: Column) -> Column:
        return struct(
            log_term.alias("log_term"), cdf.alias("total"), max_k.alias("largest")
        )

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc.total + exp(acc.log_term)
        factor = (n_trials - k) / (k + 1) * (rate / (1 - rate))
        max_k = when(cdf <= alpha, k).otherwise(acc.largest)
        return make_state(acc.log_term + log(factor), cdf, max_k)

    last_k = ceil(n_trials * rate) if alpha < 0.5 else n_trials
    initial_state = make_state(
        n_trials * log1p(lit(-rate)), lit(0.0), lit(-1).cast("long")
    )
    return aggregate(
        sequence(lit(0).cast("long"), last_k), initial_state, add_term
    ).largest


def apply_cutoffs(statistics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Evaluate `compute_text_statistics` output against the result of `fit_cutoffs`.

    The cutoffs may have been fitted on a different batch.
    """
    limits = [
        F.max(when(col("rule") == rule, col("step"))).alias(rule) for rule in RULES
    ]
    joined = lookup_join(
        statistics, cutoffs.groupBy("stratum").agg(*limits), ["stratum"]
    )
    failed_rules = array_compact(
        array(*[when(_grid_step(r) > col(r), r) for r in RULES])
    )
    passed = ~col("base_failed") & (size(failed_rules) == 0)
    return joined.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        passed.alias("kept"),
        failed_rules.alias("failed_rules")
    )
