"""A text quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A text's *strength* is a weighted sum of its statistics, and the log-odds that one text is preferred
to another equal the difference of their strengths. Preferences only give a ranking, so a quantile
of the strengths is used as the threshold for keeping or rejecting a text.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import from_list_array, to_list_array
from skyledger.llm.tasks import make_text_udf
from skyledger.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from skyledger.operators.joins import Lookup
from skyledger.operators.ranking import with_row_position
from skyledger.workspace import measured_snapshot

# Score of a text whose strength is exactly at the threshold.
PASS_SCORE = 0.7

MAX_TRAINING_ROWS = 50_000

# Oversampling margin, so the prefilter does not leave too few rows by chance for small samples.
_SPARE_LOTS = 64
_PAIRS_PER_ROW = 4
_RIDGE = 1e-4
_NEWTON_STEPS = 50
_LENGTH = STATISTIC_NAMES.index("length")


@dataclass(frozen=True)
class QualityModel:
    """One weight per entry in ``STATISTIC_NAMES``, and the minimum passing strength (``cut``)."""

    weights: tuple[float, ...]
    cut: float = 0.0

    def strength(self, statistics: Column) -> Column:
        products = F.zip_with(
            statistics, F.lit(list(self.weights)), lambda x, weight: x * weight
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    def score(self, statistics: Column) -> Column:
        """Return the preference probability, calibrated to ``PASS_SCORE`` at the threshold."""
        reference_weight = (1 - PASS_SCORE) * F.exp(
            self.cut - self.strength(statistics)
        )
        return F.when(
            statistics[_LENGTH] > 0, PASS_SCORE / (PASS_SCORE + reference_weight)
        ).otherwise(0.0)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``PASS_SCORE``, else 0).

    The score depends only on the full text, so identical texts get identical scores. A text that
    is null or has no words scores 0. Empty input gives empty output. No shuffle is required.
    """
    scored = docs.withColumn("score", model.score(_statistics_column(docs, "text")))
    return scored.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))


def filter_good_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that :func:`with_quality` classifies as good, without adding columns."""
    return docs.filter(model.score(_statistics_column(docs, "text")) >= PASS_SCORE)


def fit_to_preferences(
    pairs: DataFrame, max_pairs: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit weights to ``better``/``worse`` text pairs; follow with :func:`calibrate_threshold`.

    Uses at most ``max_pairs`` rows, sampled by hash. Null texts are treated as empty, and duplicate
    pairs are each counted. Empty input produces a model that gives all texts the same strength.
    """
    text_cols = ("better", "worse")
    candidates = _shortlist(
        pairs.select(*text_cols), F.xxhash64(*text_cols), max_pairs, pairs.count()
    )
    features = candidates.withColumns(
        {name: _statistics_column(pairs, name) for name in text_cols}
    )
    sample = features.orderBy("lot", *text_cols).limit(max_pairs).toArrow()
    return _fit_pairwise_logistic(
        _to_feature_matrix(sample["better"]) - _to_feature_matrix(sample["worse"])
    )


def calibrate_threshold(
    model: QualityModel, docs: DataFrame, reject_fraction: float
) -> QualityModel:
    """Set the threshold to reject the bottom ``reject_fraction`` of ``docs``. Ties at it pass."""
    strengths = docs.select(
        model.strength(_statistics_column(docs, "text")).alias("strength")
    )
    strengths, metrics = measured_snapshot(strengths, rows=F.count("*"))
    return replace(
        model, cut=_find_threshold(strengths, round(reject_fraction * metrics["rows"]))
    )


def fit_to_labels(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit a model to binary ``labels`` (``doc_id``, ``quality``), where 1 is preferred to 0.

    The weights are fitted on at most ``max_rows`` labelled rows, sampled by hash, half per class.
    The threshold is the exact strength quantile of all labelled rows at the fraction labelled 0.

    Labels other than 0 and 1, and labels with null or unknown IDs, are ignored. If an ID has
    conflicting labels, the lower is used. If either class is missing, no weights can be fitted and
    every text that contains words passes.
    """
    valid_labels = labels.filter("quality IN (0, 1)")
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    examples, class_counts = measured_snapshot(
        _compute_labelled_statistics(docs, Lookup(deduplicated_labels, ["doc_id"])),
        bad=F.count_if(F.col("quality") == 0),
        good=F.count_if(F.col("quality") == 1),
    )
    if not class_counts["bad"] or not class_counts["good"]:
        return QualityModel((0.0,) * len(STATISTIC_NAMES))
    rows_per_class = max(max_rows // 2, 1)
    good = _sample_features(
        examples.filter("quality = 1"), rows_per_class, class_counts["good"]
    )
    bad = _sample_features(
        examples.filter("quality = 0"), rows_per_class, class_counts["bad"]
    )
    model = _fit_pairwise_logistic(_pair_differences(good, bad))
    strengths = examples.select(model.strength(F.col("statistics")).alias("strength"))
    return replace(model, cut=_find_threshold(strengths, class_counts["bad"]))


def _statistics_column(docs: DataFrame, text_col: str) -> Column:
    return make_text_udf(
        docs.sparkSession, _compute_statistics_arrays, "array<double>"
    )(text_col)


def _compute_statistics_arrays(texts: pa.Array) -> pa.Array:
    return to_list_array(
        compute_text_statistics(texts).ravel(),
        np.arange(len(texts) + 1) * len(STATISTIC_NAMES),
    )


def _to_feature_matrix(feature_lists: pa.ChunkedArray) -> np.ndarray:
    return from_list_array(feature_lists)[0].reshape(-1, len(STATISTIC_NAMES))


def _compute_labelled_statistics(docs: DataFrame, labels: Lookup) -> DataFrame:
    """Join labels to text statistics without shuffling the text.

    A small label table is joined first, so only labelled texts are processed. Otherwise the
    statistics are computed before the join.
    """
    statistics = _statistics_column(docs, "text").alias("statistics")
    if labels.is_small:
        labelled = labels.join(docs.select("doc_id", "text"), "inner")
        return labelled.select("doc_id", "quality", statistics)
    return labels.join(docs.select("doc_id", statistics), "inner")


def _sample_features(examples: DataFrame, size: int, num_rows: int) -> np.ndarray:
    candidates = _shortlist(examples, F.xxhash64("doc_id"), size, num_rows)
    return _to_feature_matrix(
        candidates.orderBy("lot", "statistics").limit(size).toArrow()["statistics"]
    )


def _shortlist(rows: DataFrame, lot: Column, size: int, num_rows: int) -> DataFrame:
    """Add the 64-bit sampling hash ``lot`` and prefilter to rows likely among the ``size`` lowest.

    Without this filter, a sort with a limit would send ``size`` rows from every task to one task.
    """
    fraction = (2 * size + _SPARE_LOTS) / max(num_rows, 1)
    return rows.withColumn("lot", lot).filter(F.col("lot") / 2.0**64 + 0.5 <= fraction)


def _pair_differences(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Return good-minus-bad feature differences, using a few pairs per row to scale linearly."""
    indices = np.arange(_PAIRS_PER_ROW * max(len(good), len(bad)))
    return (
        good[indices % len(good)]
        - bad[np.random.default_rng(0).permutation(indices) % len(bad)]
    )


def _fit_pairwise_logistic(differences: np.ndarray) -> QualityModel:
    """Fit L2-regularised logistic regression to winner-minus-loser features by Newton's method."""
    weights = np.zeros(len(STATISTIC_NAMES))
    sample_weight = 1 / max(len(differences), 1)
    for _ in range(_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _RIDGE * weights - sample_weight * error_probs @ differences
        hessian = (
            sample_weight
            * (differences.T * error_probs * (1 - error_probs))
            @ differences
        )
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return QualityModel(tuple(weights.tolist()))


def _find_threshold(strengths: DataFrame, num_rejected: int) -> float:
    """Return the midpoint between the ``num_rejected``-th lowest strength and the next one."""
    is_rejected = F.col("rows_before") < num_rejected
    max_rejected, min_accepted = (
        with_row_position(strengths, [], ["strength"])
        .agg(
            F.max(F.when(is_rejected, F.col("strength"))),
            F.min(F.when(~is_rejected, F.col("strength"))),
        )
        .first()
    )
    if min_accepted is None:
        return 0.0 if max_rejected is None else math.inf
    return min_accepted if max_rejected is None else (max_rejected + min_accepted) / 2
