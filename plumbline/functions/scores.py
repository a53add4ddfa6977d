"""Map model scores to risk levels, classes and bins. Scores outside [0, 1] map to null."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, when

from plumbline.functions.values import ColumnOrName, equal_width_bin, probability

RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")
SCORE_BINS = 10


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def risk_level(score: ColumnOrName, thresholds: tuple[float, float]) -> Column:
    """Classify a score as LOW, MEDIUM or HIGH. A score equal to a threshold gets the higher level."""
    low, medium, high = RISK_LEVELS
    prob = probability(score)
    return (
        when(prob >= thresholds[1], high)
        .when(prob >= thresholds[0], medium)
        .when(prob.isNotNull(), low)
    )


def predicted_class(score: ColumnOrName, threshold: float) -> Column:
    """Return 1 for scores at or above the threshold and 0 for scores below it."""
    return (probability(score) >= threshold).cast("int")


def score_bin(score: ColumnOrName, n_bins: int = SCORE_BINS) -> Column:
    return equal_width_bin(probability(score), 0.0, 1.0, n_bins)
