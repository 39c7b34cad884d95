"""Quality rules with cutoffs calibrated to bound the false rejection rate of good documents.

The method is "Learn then Test" (Angelopoulos et al., 2021). A training split of the labelled
documents is used to propose increasingly strict sets of cutoffs. On the holdout split, these are
tested in order for each stratum, for as long as an exact binomial test shows the false rejection
rate to be low enough. Stopping at the first failure (fixed-sequence testing) corrects for the
number of sets, and dividing the error probability among the strata (Bonferroni correction)
corrects for the number of strata, so all guarantees hold simultaneously.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from caseledger.llm.quality_signals import COUNT_COLUMNS, text_counts
from caseledger.operators import skew
from caseledger.workspace import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Cutoffs are multiples of 1 / _GRID_STEPS. Signals are at most 1, so a cutoff of 1 disables a rule.
_GRID_STEPS = 200
# Number of bad documents that must be rejected per good document rejected, at each cutoff level.
_FALSE_REJECTION_COSTS = (256, 64, 16, 4)
_CERTIFICATE_SCHEMA = (
    "pool string, rung int, holdout long, false_rejections long, risk_bound double"
)
_POOLED_STRATUM = "pooled"


def build_rule_signals() -> dict[str, Column]:
    """Build each rule's signal from the count columns. Signals are in [0, 1]; higher is worse."""

    def safe_divide(numerator: Column | str, denominator: str) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    return {
        "symbols": safe_divide("n_symbols", "word_chars"),
        "repeated_lines": safe_divide("n_dup_lines", "n_lines"),
        "repeated_passages": safe_divide("n_repeat_words", "n_words"),
        "doubled_words": safe_divide("n_doubled_words", "n_words"),
        "capitals": safe_divide("n_capitals", "n_letters"),
        "few_letters": safe_divide(col("word_chars") - col("n_letters"), "word_chars"),
        "short_words": safe_divide("n_words", "word_chars"),
        "long_words": safe_divide(col("word_chars") - col("n_words"), "word_chars"),
    }


@dataclass(frozen=True)
class QualityPolicy:
    """Per-stratum cutoffs certified by :func:`calibrate`.

    ``ladder`` lists the cutoff levels, least strict first. ``certificates`` has one row per
    certified stratum: the ``stratum`` (as JSON), the ``pool`` it was tested in, its ``rung`` (index
    into ``ladder``), the ``holdout`` size, the ``false_rejections`` on that holdout and the
    resulting ``risk_bound``.
    """

    stratum_column: str
    ladder: list[dict[str, float]]
    certificates: DataFrame


def calibrate(
    documents: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    holdout_fraction: float = 0.7,
) -> QualityPolicy:
    """Calibrate cutoffs from all ``labels`` (``doc_id``, and ``quality``: 1 is good, 0 is bad).

    With probability at least ``1 - error_probability``, the cutoffs of every stratum reject at most
    ``max_false_rejection`` of its good texts that pass the base rules, provided that the labelled
    texts are a random sample. Duplicate texts count once. Strata with too few labels for any
    guarantee are tested as one pool, and the guarantee then applies to the pool as a whole. Where
    nothing can be certified, for example without labels, only the base rules apply.

    Null is treated as a separate stratum. Labels with a null id or quality are ignored, and a text
    that is labelled both good and bad counts as good.
    """
    examples = materialize(
        _build_labelled_examples(documents, labels, stratum_column), "quality-examples"
    )
    is_holdout = pmod("text_hash", lit(1000)) < 1000 * holdout_fraction
    cutoff_levels = _propose_cutoff_levels(examples.where(~is_holdout))
    rejections = [
        count_if(size(_violated_rules(cutoffs)) > 0) for cutoffs in cutoff_levels
    ]
    holdout = examples.where(is_holdout & col("good"))
    by_stratum = holdout.groupBy("stratum").agg(
        F.count("*").alias("holdout"), array(rejections).alias("rejections")
    )
    by_stratum = materialize(by_stratum, "quality-holdout")

    stratum_alpha = error_probability / max(by_stratum.count(), 1)
    has_enough_labels = F.pow(lit(1 - max_false_rejection), "holdout") <= stratum_alpha
    pooled = by_stratum.withColumn(
        "pool", when(has_enough_labels, col("stratum")).otherwise(_POOLED_STRATUM)
    )
    by_pool = pooled.groupBy("pool").agg(
        F.sum("holdout").alias("holdout"),
        array(
            [
                F.sum(col("rejections")[cutoff_index])
                for cutoff_index in range(len(cutoff_levels))
            ]
        ),
    )
    pool_alpha = error_probability / max(by_pool.count(), 1)
    certified = by_pool.mapInPandas(
        partial(_certify, max_false_rejection, pool_alpha), _CERTIFICATE_SCHEMA
    )
    certificates = pooled.select("stratum", "pool").join(certified, "pool")
    return QualityPolicy(
        stratum_column, cutoff_levels, materialize(certificates, "quality-certificates")
    )


def apply_quality_policy(documents: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Add the counts from :func:`~caseledger.llm.quality_signals.text_counts` and rule results.

    ``base_failed`` flags texts with under 20 words (including null and empty texts) or with over
    30% of their words in repeated passages. ``broken_rules`` lists the signals strictly above their
    cutoff. ``kept`` is true if neither applies, and ``risk_bound`` is the stratum's false rejection
    bound, or null if it has no cutoffs. Rows are evaluated independently, so duplicates are
    preserved and empty input gives an empty result. Existing columns with these names are replaced;
    others are preserved.
    """
    with_counts = documents.select(
        struct("*").alias("row"),
        _stratum_key(policy.stratum_column).alias("stratum"),
        xxhash64("doc_id").alias("spread"),
        text_counts().alias("counts"),
    ).select("row", "stratum", "spread", "counts.*")
    stratum_levels = policy.certificates.select("stratum", "rung", "risk_bound")
    violations_by_level = [
        when(col("rung") == cutoff_index, _violated_rules(cutoffs))
        for cutoff_index, cutoffs in enumerate(policy.ladder)
    ]
    violations = coalesce(*violations_by_level, array().cast("array<string>"))
    added_columns = {
        **{name: col(name) for name in COUNT_COLUMNS},
        "base_failed": _fails_base_rules(),
        "kept": ~_fails_base_rules() & (size(violations) == 0),
        "broken_rules": violations,
        "risk_bound": col("risk_bound"),
    }
    input_columns = {
        name: col("row")[name]
        for name in documents.columns
        if name.lower() not in added_columns
    }
    joined = skew.adaptive_lookup(
        with_counts, stratum_levels, ["stratum"], "spread", how="left"
    )
    return joined.select(
        [column.alias(name) for name, column in (input_columns | added_columns).items()]
    )


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact binomial probability ``P(X <= successes)``."""
    counts = np.arange(successes + 1)
    log_coefficients = np.append(
        0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    )
    log_probabilities = counts * np.log(probability) + (trials - counts) * np.log1p(
        -probability
    )
    return float(np.exp(np.logaddexp.reduce(log_coefficients + log_probabilities)))


def binomial_upper_bound(successes: int, trials: int, level: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at significance level ``level``."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        if binomial_cdf(successes, trials, middle) > level:
            low = middle
        else:
            high = middle
    return high


def _stratum_key(column: str) -> Column:
    """Encode a stratum as a non-null join key that cannot collide with ``_POOLED_STRATUM``."""
    return to_json(array(col(column).cast("string")))


def _fails_base_rules() -> Column:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def _violated_rules(cutoffs: dict[str, float]) -> Column:
    violations = [
        when(signal > cutoffs[rule], rule)
        for rule, signal in build_rule_signals().items()
    ]
    return array_compact(array(violations))


def _build_labelled_examples(
    documents: DataFrame, labels: DataFrame, stratum_column: str
) -> DataFrame:
    """Return the counts and label of each distinct labelled text that passes the base rules."""
    valid_labels = labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good")
    )
    with_counts = skew.semi_join(
        documents.select(
            "doc_id", "text", _stratum_key(stratum_column).alias("stratum")
        ),
        doc_labels.select("doc_id"),
    ).select(
        "doc_id",
        "stratum",
        xxhash64("text").alias("text_hash"),
        text_counts().alias("n"),
    )
    by_text = with_counts.join(doc_labels, "doc_id").groupBy(
        "stratum", "text_hash", "n"
    )
    examples = by_text.agg(F.max("good").alias("good"))
    return examples.select("stratum", "text_hash", "good", "n.*").where(
        ~_fails_base_rules()
    )


def _propose_cutoff_levels(examples: DataFrame) -> list[dict[str, float]]:
    """For each cost, choose the per-rule cutoffs that best trade off true and false rejections."""
    rules = build_rule_signals()
    steps = array([ceil(signal * _GRID_STEPS) for signal in rules.values()])
    binned = examples.select("good", posexplode(steps).alias("rule", "step"))
    histogram = np.zeros((2, len(rules), _GRID_STEPS + 1))
    for is_good, rule, step, count in (
        binned.groupBy("good", "rule", "step").count().collect()
    ):
        histogram[int(is_good), rule, step] = count
    true_rejections, false_rejections = histogram.sum(
        axis=2, keepdims=True
    ) - histogram.cumsum(axis=2)
    cutoffs = [
        [
            _select_best_step(gains) / _GRID_STEPS
            for gains in true_rejections - cost * false_rejections
        ]
        for cost in _FALSE_REJECTION_COSTS
    ]
    return [
        dict(zip(rules, level_cutoffs))
        for level_cutoffs in np.minimum.accumulate(cutoffs).tolist()
    ]


def _select_best_step(gains: np.ndarray) -> int:
    """Return the median of the highest-gain steps, leaving a margin to both good and bad texts."""
    best_steps = np.flatnonzero(gains == gains.max())
    return int(best_steps[len(best_steps) // 2]) if gains.max() > 0 else _GRID_STEPS


def _certify(max_risk: float, level: float, frames):
    """Yield the strictest cutoff level that each pool passes before its first failed test."""
    for frame in frames:
        certified = {}
        for pool, holdout_size, rejections in frame.itertuples(index=False):
            for cutoff_index, rejected in enumerate(rejections):
                if binomial_cdf(rejected, holdout_size, max_risk) > level:
                    break
                certified[pool] = (cutoff_index, holdout_size, rejected)
        if certified:
            yield pd.DataFrame(
                (
                    pool,
                    cutoff_index,
                    holdout_size,
                    rejected,
                    binomial_upper_bound(rejected, holdout_size, level),
                )
                for pool, (cutoff_index, holdout_size, rejected) in certified.items()
            )
