"""Specification of a monitored model: its features, column roles and thresholds."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit

# Columns that the operators add alongside the features.
RESERVED_NAMES = frozenset(
    {
        "chunk_index",
        "copies",
        "errors",
        "group_size",
        "id",
        "is_valid",
        "n_rows",
        "position",
        "side",
        "split",
        "status",
    }
)


@dataclass(frozen=True)
class Feature:
    """A numeric model input and the range of values that the scoring service accepts for it.

    Bounds are inclusive unless ``exclusive_minimum`` is set. A ``categorical`` feature holds category codes, which are
    compared by relative frequency rather than magnitude.
    """

    name: str
    whole: bool = False
    categorical: bool = False
    minimum: float | None = None
    maximum: float | None = None
    exclusive_minimum: bool = False

    def __post_init__(self) -> None:
        if (
            not re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII)
            or self.name.lower() in RESERVED_NAMES
        ):
            raise ValueError(
                f"Rename feature {self.name!r}: use a plain name other than {sorted(RESERVED_NAMES)}"
            )

    @property
    def sql_type(self) -> str:
        return "int" if self.whole else "double"

    def too_low(self, value: Column) -> Column:
        if self.minimum is None:
            return lit(False)
        return value <= self.minimum if self.exclusive_minimum else value < self.minimum

    def too_high(self, value: Column) -> Column:
        return lit(False) if self.maximum is None else value > self.maximum

    def out_of_range(self, value: Column) -> Column:
        return self.too_low(value) | self.too_high(value)


@dataclass(frozen=True)
class ModelSpec:
    """Monitoring configuration for a binary classifier.

    Attributes:
        features: the input features, in model order.
        score: the column with the predicted probability of class 1.
        label: the column with the true class, 0 or 1.
        baseline_id: the column that identifies and orders baseline rows.
        prediction_id: the column that identifies a prediction. Rows with the same ID are duplicates.
        logged_at: the prediction timestamp column, which forms the log's sort key together with ``prediction_id``.
        decision_threshold: scores at or above this threshold are predicted as class 1.
        risk_cuts: the score thresholds for the MEDIUM and HIGH risk levels.
        chunk_size: the number of consecutive rows per chunk in the chunk-based monitors.
    """

    features: tuple[Feature, ...]
    score: str = "prob"
    label: str = "label"
    baseline_id: str = "row_id"
    prediction_id: str = "prediction_id"
    logged_at: str = "logged_at"
    decision_threshold: float = 0.40
    risk_cuts: tuple[float, float] = (0.40, 0.70)
    chunk_size: int = 200

    def __post_init__(self) -> None:
        if not self.features or len(set(self.names)) < len(self.names):
            raise ValueError(
                f"A model needs at least one feature, and each only once: got {self.names}"
            )
        if self.chunk_size < 1:
            raise ValueError(f"chunk_size must be positive: got {self.chunk_size}")

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def numeric(self) -> list[str]:
        return [feature.name for feature in self.features if not feature.categorical]

    @property
    def categorical(self) -> list[str]:
        return [feature.name for feature in self.features if feature.categorical]

    @property
    def feature_schema(self) -> str:
        return ", ".join(
            f"{feature.name} {feature.sql_type}" for feature in self.features
        )
