"""Quality filters with thresholds calibrated to bound the false rejection rate on good documents.

Calibration uses Learn then Test (Angelopoulos et al., 2021). All rules share a sequence of strictness
levels that is fixed before any label is seen, so the labelled documents are a true holdout. Each
stratum uses fixed-sequence testing with the exact binomial bound, stopping at the first failure, which
needs no multiple-testing correction; the significance level is split across strata (Bonferroni). The
guarantee then holds simultaneously for all passing levels, and the most accurate one is selected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    floor,
    greatest,
    least,
    lit,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskflow.llm.arrays import (
    factorize_rows,
    parent_indices,
    split_words,
    segment_sums,
    flatten_list_array,
    unpack_binary,
)
from riskflow.llm.corpus import transform_column, doc_id, sanitized_text
from riskflow.operators.joins import lookup_join
from riskflow.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
# Level 0 rejects nothing; from level 1 to this maximum, cutoffs are interpolated linearly from lenient to strict.
STRICTNESS_LEVELS = 32

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class Rule:
    """A threshold on the ratio of two metrics. Rejects documents beyond the cutoff in the direction of ``lenient``."""

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        return when(
            level > 0,
            self.lenient
            + (self.strict - self.lenient) * (level - 1) / (STRICTNESS_LEVELS - 1),
        )

    def first_rejecting_level(self) -> Column:
        """Return the lowest level that rejects the document, or ``STRICTNESS_LEVELS + 1`` if none does."""
        ratio = try_divide(self.numerator, self.denominator)
        level = (
            floor(
                (ratio - self.lenient)
                / (self.strict - self.lenient)
                * (STRICTNESS_LEVELS - 1)
            )
            + 2
        )
        return greatest(least(level, lit(STRICTNESS_LEVELS + 1)), lit(1))


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=1.0, strict=0.02),
    Rule("capitals", "n_capitals", "word_chars", lenient=0.8, strict=0.08),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", lenient=0.5, strict=0.25),
    Rule("long_words", "word_chars", "n_words", lenient=20.0, strict=9.0),
    Rule("short_words", "word_chars", "n_words", lenient=1.5, strict=3.0),
)


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines, offsets = flatten_list_array(pc.split_pattern(texts, "\n"))
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    line_ids = factorize_rows(
        parent_indices(offsets), lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.diff(np.maximum.accumulate(line_ids), prepend=-1) == 0
    return segment_sums(is_nonblank, offsets), segment_sums(
        is_nonblank & is_duplicate, offsets
    )


def _repeat_counts(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    word_ids = words.dictionary_encode().indices.to_numpy()
    text_indices = parent_indices(offsets)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_ids = factorize_rows(
        text_indices[starts],
        word_ids[starts],
        word_ids[starts + 1],
        word_ids[starts + 2],
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return segment_sums(is_repeated, offsets)


def measure_texts(texts: pa.Array) -> list[np.ndarray]:
    """Compute the ``METRIC_COLUMNS`` for each text. Words are split on ASCII whitespace, and capitals are A to Z."""
    words, word_offsets = split_words(texts)
    utf8, offsets = unpack_binary(texts)
    n_lines, n_dup_lines = _line_counts(texts)
    return [
        np.diff(word_offsets),
        segment_sums(pc.utf8_length(words).to_numpy(), word_offsets),
        segment_sums(_IS_SYMBOL[utf8], offsets),
        n_dup_lines,
        _repeat_counts(words, word_offsets),
        n_lines,
        segment_sums((utf8 >= ord("A")) & (utf8 <= ord("Z")), offsets),
    ]


def compute_quality_metrics(docs_df: DataFrame, stratum_col: str) -> DataFrame:
    """Return each row's ``doc_id``, ``stratum``, ``text_hash``, ``METRIC_COLUMNS``, and whether it fails the fixed base rules."""
    texts_df = docs_df.select(
        doc_id(),
        col(stratum_col).cast("string").alias("stratum"),
        xxhash64("text").alias("text_hash"),
        sanitized_text(),
    )
    metrics_df = transform_column(
        texts_df,
        "text",
        lambda: measure_texts,
        ", ".join(f"{name} long" for name in METRIC_COLUMNS),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return metrics_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def binomial_upper_bound(n_events: int, n_trials: int, alpha: float) -> float:
    """Compute the exact (Clopper-Pearson) upper confidence bound on a binomial proportion by bisection."""
    if n_events >= n_trials:
        return 1.0
    counts = np.arange(n_events + 1)
    log_binom_coeffs = np.append(
        0, np.cumsum(np.log(n_trials - counts[:-1]) - np.log(counts[1:]))
    )
    low, high = 0.0, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        log_cdf = np.logaddexp.reduce(
            log_binom_coeffs
            + counts * np.log(rate)
            + (n_trials - counts) * np.log1p(-rate)
        )
        low, high = (rate, high) if log_cdf > np.log(alpha) else (low, rate)
    return high


def choose_level(
    good_counts: np.ndarray, bad_counts: np.ndarray, max_rate: float, alpha: float
) -> tuple[int, float]:
    """Return the most accurate level with a false rejection bound of at most ``max_rate``, along with that bound.

    ``good_counts`` and ``bad_counts`` count the labelled documents by first rejecting level.
    Ties resolve to the lowest level.
    """
    good_rejected = np.cumsum(good_counts)
    bad_rejected = np.cumsum(bad_counts)
    bounds = [0.0]
    for level in range(1, STRICTNESS_LEVELS + 1):
        bound = binomial_upper_bound(good_rejected[level], good_rejected[-1], alpha)
        if bound > max_rate:
            break
        bounds.append(bound)
    level = int(np.argmax((bad_rejected - good_rejected)[: len(bounds)]))
    return level, bounds[level]


def calibrate(
    metrics_df: DataFrame,
    labels_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Select a ``level`` for each labelled ``stratum`` and return it with its ``cutoffs`` and ``false_rejection_bound``.

    ``labels_df`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other values are ignored.
    Duplicate texts count as a single trial, which is good if any duplicate is labelled good.
    """
    doc_labels_df = (
        labels_df.filter(col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.max("quality").alias("good"))
    )
    severity = array_min(
        array(*(rule.first_rejecting_level() for rule in rules))
    ).alias("severity")
    candidates_df = (
        metrics_df.filter(~col("base_failed"))
        .select("doc_id", "stratum", "text_hash", severity)
        .distinct()
    )
    labelled_df = candidates_df.join(doc_labels_df, "doc_id")
    trials_df = labelled_df.groupBy("stratum", "severity", "text_hash").agg(
        F.max("good").alias("good")
    )
    histogram_df = materialize(
        trials_df.groupBy("stratum", "severity").agg(
            F.sum("good").alias("good"), F.sum(1 - col("good")).alias("bad")
        )
    )
    alpha = (1 - confidence) / max(histogram_df.select("stratum").distinct().count(), 1)

    def calibrate_stratum(counts: pa.Table) -> pa.Table:
        good_counts, bad_counts = np.zeros((2, STRICTNESS_LEVELS + 2), np.int64)
        good_counts[counts["severity"]], bad_counts[counts["severity"]] = (
            counts["good"],
            counts["bad"],
        )
        level, bound = choose_level(good_counts, bad_counts, max_false_rejection, alpha)
        result = {
            "level": [level],
            "false_rejection_bound": [bound],
            "good_examples": [good_counts.sum()],
        }
        return pa.table({"stratum": counts["stratum"][:1], **result})

    schema = (
        "stratum string, level long, false_rejection_bound double, good_examples long"
    )
    cutoffs = struct(*(rule.cutoff(col("level")).alias(rule.name) for rule in rules))
    return (
        histogram_df.groupBy("stratum")
        .applyInArrow(calibrate_stratum, schema)
        .withColumn("cutoffs", cutoffs)
    )


def evaluate_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate the quality rules per stratum and evaluate every document against them.

    Each output row has ``doc_id``, the ``METRIC_COLUMNS``, ``base_failed``, ``kept``, ``failed_rules``,
    ``stratum``, and that stratum's ``level`` and ``false_rejection_bound``.

    Documents with fewer than ``MIN_WORDS`` words, or mostly repeated content, are always rejected. This
    includes null and empty texts, whose metrics are zero. For the remaining good documents, the false
    rejection rate is at most ``max_false_rejection`` in all strata simultaneously, with the given
    ``confidence``, provided the labelled texts are a random sample. A stratum with too few labels to
    establish that bound stays at level 0, where the rules reject nothing. Null is its own stratum.

    Texts are not truncated. Null ids and duplicate rows are preserved, a ratio equal to its cutoff
    passes, and empty input produces empty output. Other columns are ignored.
    """
    metrics_df = materialize(compute_quality_metrics(docs_df, stratum_col))
    levels_df = materialize(
        calibrate(metrics_df, labels_df, rules, max_false_rejection, confidence)
    )
    level_cols = ["level", "false_rejection_bound"]
    joined_df = lookup_join(
        metrics_df,
        levels_df.select("stratum", *level_cols),
        ["stratum"],
        null_is_key=True,
    ).fillna(0, level_cols)
    failures = (
        when(rule.first_rejecting_level() <= col("level"), rule.name) for rule in rules
    )
    failed_rules = array_compact(array(*failures))
    is_kept = ~col("base_failed") & (size(failed_rules) == 0)
    return joined_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        is_kept.alias("kept"),
        failed_rules.alias("failed_rules"),
        "stratum",
        *level_cols,
    )
