"""Save and load logistic models. Each model is stored as one table row, so any Parquet reader can load it."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, current_timestamp

from plumbline.operators.frames import create_local_df
from plumbline.operators.scoring import LogisticModel, Term
from plumbline.sources.outputs import Outputs
from plumbline.sources.tables import MODEL_REGISTRY


def get_registered_model(registry_df: DataFrame, version: str) -> LogisticModel:
    rows = registry_df.filter(col("model_version") == version).take(2)
    if len(rows) != 1:
        raise LookupError(
            f"Expected one model with version {version!r}, found {'several' if rows else 'none'}"
        )
    return _model_from_row(rows[0])


def save_model(model: LogisticModel, outputs: Outputs) -> None:
    """Save a model under its version, using the registry schema. Other versions are unaffected."""
    row = (
        model.version,
        None,
        model.intercept,
        [term._asdict() for term in model.terms],
    )
    df = create_local_df(outputs.spark, [row], MODEL_REGISTRY.schema).withColumn(
        "published_at", current_timestamp()
    )
    outputs.snapshot(f"models/{model.version}").replace(df)


def load_model(outputs: Outputs, version: str) -> LogisticModel:
    return get_registered_model(
        outputs.snapshot(f"models/{version}", schema=MODEL_REGISTRY.schema).read(),
        version,
    )


def _model_from_row(row: Row) -> LogisticModel:
    return LogisticModel(
        row["model_version"],
        row["intercept"],
        tuple(Term(**term.asDict()) for term in row["terms"]),
    )
