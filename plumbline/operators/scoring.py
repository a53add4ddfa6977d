"""Logistic model scoring and preparation of scored rows for audits."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_json,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from plumbline.functions.scores import predicted_class, risk_level, sigmoid
from plumbline.functions.values import add_up, finite, label_or_null
from plumbline.operators.frames import broadcast_if_small
from plumbline.spec import ModelSpec

LOGGED_DECIMALS = 4
MODELS_PER_SCAN = 500


class Term(NamedTuple):
    feature: str
    center: float
    spread: float
    weight: float


@dataclass(frozen=True)
class LogisticModel:
    """A scaler and a logistic regression. Parameters become literals in the query plan, so scoring is a projection."""

    version: str
    intercept: float
    terms: tuple[Term, ...]

    @property
    def features(self) -> list[str]:
        return [term.feature for term in self.terms]

    def log_odds(self) -> Column:
        """Return the log-odds, or null if any feature is missing."""
        contributions = (
            term.weight * (finite(term.feature) - term.center) / term.spread
            for term in self.terms
        )
        return self.intercept + add_up(contributions)

    def probability(self) -> Column:
        return sigmoid(self.log_odds())


def predict(records: DataFrame, model: LogisticModel, spec: ModelSpec) -> DataFrame:
    """Add the scoring service's response fields: the score rounded to four decimals, risk level and model version.

    The risk level uses the unrounded score, so a score just below a cutoff can appear equal to it.
    """
    return records.withColumn(spec.score, model.probability()).withColumns(
        {
            spec.score: F.round(spec.score, LOGGED_DECIMALS),
            "risk_level": risk_level(spec.score, spec.risk_cuts),
            "model_version": lit(model.version),
        }
    )


def rescore(predictions: DataFrame, model: LogisticModel, spec: ModelSpec) -> DataFrame:
    """Add another model's ``new_prob`` and ``new_level``, the logged score's ``old_level``, and ``level_changed``."""
    levels = {
        "new_level": risk_level("new_prob", spec.risk_cuts),
        "old_level": risk_level(spec.score, spec.risk_cuts),
    }
    return (
        predictions.withColumn("new_prob", model.probability())
        .withColumns(levels)
        .withColumn("level_changed", expr("new_level != old_level"))
    )


def score_with_all_models(
    records: DataFrame, registry: DataFrame, spec: ModelSpec, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per record and registered model, with ``keep_cols``, ``model_version`` and ``log_odds``.

    The records are scanned once per batch of up to ``MODELS_PER_SCAN`` models, embedded in the plan as one literal.
    """
    models = _order_terms_by_feature(registry, spec)
    json_entries = (
        row[0] for row in models.select(to_json(struct("*"))).toLocalIterator()
    )
    batches = [*iter(lambda: ",".join(islice(json_entries, MODELS_PER_SCAN)), "")] or [
        ""
    ]
    batch_dfs = [
        records.select("*", _explode_models(batch, models)) for batch in batches
    ]
    return reduce(DataFrame.union, batch_dfs).select(
        *keep_cols, "_model.model_version", _log_odds(spec).alias("log_odds")
    )


def with_expected_score(
    predictions: DataFrame, registry: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Add ``expected_score`` using each row's ``model_version``; null for an unknown version or a missing feature."""
    models = _order_terms_by_feature(registry, spec).select(
        "model_version", struct("*").alias("_model")
    )
    joined = predictions.join(broadcast_if_small(models), "model_version", "left")
    return joined.select(
        *predictions.columns, sigmoid(_log_odds(spec)).alias("expected_score")
    )


def select_audit_columns(
    labelled: DataFrame, spec: ModelSpec, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep_cols``, features in model order, score, known label (``target``) and class (``prediction``)."""
    return labelled.select(
        *keep_cols,
        *spec.names,
        spec.score,
        label_or_null(spec.label).alias("target"),
        predicted_class(spec.score, spec.decision_threshold).alias("prediction"),
    )


def _order_terms_by_feature(registry: DataFrame, spec: ModelSpec) -> DataFrame:
    """Reorder each registered model's terms to match the feature order in ``spec``."""
    terms = [
        expr(f"get(filter(terms, term -> term.feature = '{name}'), 0)")
        for name in spec.names
    ]
    return registry.select("model_version", "intercept", array(*terms).alias("terms"))


def _explode_models(json_entries: str, models: DataFrame) -> Column:
    return explode(from_json(lit(f"[{json_entries}]"), ArrayType(models.schema))).alias(
        "_model"
    )


def _log_odds(spec: ModelSpec) -> Column:
    terms = {
        name: col("_model.terms")[position] for position, name in enumerate(spec.names)
    }
    contributions = (
        term["weight"] * (finite(name) - term["center"]) / term["spread"]
        for name, term in terms.items()
    )
    return col("_model.intercept") + add_up(contributions)
