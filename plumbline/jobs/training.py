"""Train a model and publish it with the baseline used for monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from plumbline.credit import CREDIT, TRIAL_MODEL
from plumbline.functions.values import all_finite, double
from plumbline.operators.frames import create_local_df, explode_records
from plumbline.operators.ranking import roc_auc, aggregate_by_score
from plumbline.operators.scoring import LogisticModel
from plumbline.operators.training import fit_classifier, is_trainable, stratified_split
from plumbline.plans.inputs import MONTH, Inputs
from plumbline.session import materialize
from plumbline.sources.files import glob_paths
from plumbline.sources.models import load_model, save_model
from plumbline.sources.outputs import Outputs, SnapshotTable
from plumbline.spec import ModelSpec

TRAINED_MODEL = "trained"
RECORD_ID = "record_id"
METADATA_SCHEMA = "features array<string>, n_train bigint, n_test bigint, default_rate double, roc_auc double"


def baseline_table(outputs: Outputs, spec: ModelSpec) -> SnapshotTable:
    schema = f"{RECORD_ID} bigint, {spec.feature_schema}, {spec.score} double, {spec.label} int"
    return outputs.snapshot("baseline", "csv", schema)


def metadata_table(outputs: Outputs) -> SnapshotTable:
    return outputs.snapshot("metadata", "json", METADATA_SCHEMA)


def publish_baseline(
    scored_df: DataFrame, spec: ModelSpec, outputs: Outputs
) -> SnapshotTable:
    return baseline_table(outputs, spec).replace(
        scored_df.select(RECORD_ID, *spec.names, spec.score, spec.label)
    )


def resolve_published_version(outputs: Outputs, version: str = TRAINED_MODEL) -> str:
    """Validate that ``trained-N`` is fully published, or resolve ``trained`` to the latest fully published version."""
    published = [
        f"{TRAINED_MODEL}-{number}"
        for number in _list_release_numbers(outputs, "/metadata/version=*/_SUCCESS")
    ]
    if version == TRAINED_MODEL and published:
        return published[-1]
    if version not in published:
        raise LookupError(f"No model {version!r} has been published to {outputs.root}")
    return version


def get_release_outputs(outputs: Outputs, version: str = TRAINED_MODEL) -> Outputs:
    """Return the output location of a published model's ``baseline_table`` and ``metadata_table``."""
    return outputs.within(f"models/{resolve_published_version(outputs, version)}")


def load_published_model(
    outputs: Outputs, version: str = TRAINED_MODEL
) -> LogisticModel:
    return load_model(outputs, resolve_published_version(outputs, version))


def model_status(
    spark: SparkSession, model_dir: str, model_version: str = TRAINED_MODEL
) -> DataFrame:
    """Return the live model version in ``model_dir``, with its features and the ROC-AUC recorded at training time."""
    outputs = Outputs(spark, model_dir)
    version = resolve_published_version(outputs, model_version)
    metadata_df = metadata_table(get_release_outputs(outputs, version)).read()
    return metadata_df.select(
        lit(version).alias("model_version"),
        "features",
        col("roc_auc").alias("roc_auc_train"),
    )


def train_with_holdout(
    history_df: DataFrame, spec: ModelSpec, version: str = TRAINED_MODEL
) -> tuple[LogisticModel | None, DataFrame]:
    """Fit on 80% of the trainable records. Return the model and all trainable records with their ``split`` and score.

    If the training split is missing a class, the model is None and the scores are null.
    """
    split_df = stratified_split(
        history_df.filter(is_trainable(spec)), RECORD_ID, spec.label
    )
    model = fit_classifier(split_df.filter("split = 'train'"), spec, version)
    return model, split_df.withColumn(
        spec.score, model.probability() if model else double(None)
    )


def publish_model(
    history_df: DataFrame, spec: ModelSpec, outputs: Outputs
) -> DataFrame:
    """Train a model and write it under a new version, along with its scored training rows and metadata.

    Returns the metadata, which is written last as the commit marker: the version is not published until it exists.
    """
    version = f"{TRAINED_MODEL}-{max(_list_release_numbers(outputs), default=0) + 1}"
    outputs.snapshot("unusable_records").replace(history_df.filter(~is_trainable(spec)))
    model, scored_df = train_with_holdout(history_df, spec, version)
    if model is None:
        raise ValueError(
            "Cannot train a classifier: the usable training records do not include both classes"
        )
    holdout_auc_df = roc_auc(
        aggregate_by_score(scored_df.filter("split = 'test'"), spec.score, spec.label)
    ).select("roc_auc")
    metadata_df = scored_df.agg(
        lit(model.features).alias("features"),
        expr("count_if(split = 'train') AS n_train"),
        expr("count_if(split = 'test') AS n_test"),
        F.round(avg(spec.label), 3).alias("default_rate"),
    ).withColumn("roc_auc", F.round(holdout_auc_df.scalar(), 4))

    save_model(model, outputs)
    release_outputs = outputs.within(f"models/{version}")
    publish_baseline(scored_df.filter("split = 'train'"), spec, release_outputs)
    return metadata_table(release_outputs).replace(metadata_df).read()


def train_and_publish_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the credit default classifier on labelled history and publish it.

    Writes ``unusable_records``, then writes the model, the CSV ``baseline`` (scored training rows) and the JSON
    ``metadata`` (with the holdout ROC-AUC) to ``models/trained-N``. All three are published atomically, and earlier
    versions are retained.
    """
    return publish_model(
        Inputs(spark, data_dir).history(), CREDIT, Outputs(spark, output_dir)
    )


def holdout_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``baseline`` from holdout records, so that alert thresholds are not optimistically biased.

    Returns every trainable record with its split and score.
    """
    _, scored_df = train_with_holdout(Inputs(spark, data_dir).history(), CREDIT)
    publish_baseline(
        scored_df.filter("split = 'test'"), CREDIT, Outputs(spark, output_dir)
    )
    return scored_df.select(RECORD_ID, CREDIT.label, "split", CREDIT.score)


def build_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_version: str = TRIAL_MODEL,
) -> DataFrame:
    """Score labelled history with a newly deployed model and write the result as its CSV ``baseline``."""
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.trainable_history().withColumn(
        CREDIT.score, inputs.model(model_version).probability()
    )
    return publish_baseline(scored_df, CREDIT, Outputs(spark, output_dir)).read()


def retrain_on_arrived_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on labelled predictions and compare ROC-AUC against the logged scores on the held-out latest month.

    The challenger is saved as ``models/retrained-<test month>``; the live model is unchanged.
    """
    valid_df = (
        Inputs(spark, data_dir).labelled_log(MONTH).filter(all_finite(CREDIT.names))
    )
    labelled_df = materialize(
        valid_df.select(MONTH, *CREDIT.names, CREDIT.score, CREDIT.label)
    )
    counts_by_month = dict(labelled_df.groupBy(MONTH).count().collect())
    test_month = max(counts_by_month, default=None)
    n_test = counts_by_month.pop(test_month, 0)

    score_cols = {"logged": col(CREDIT.score)}
    challenger = fit_classifier(
        labelled_df.filter(col(MONTH) != test_month), CREDIT, f"retrained-{test_month}"
    )
    if challenger:
        save_model(challenger, Outputs(spark, output_dir))
        score_cols["retrained"] = challenger.log_odds()

    scores = explode_records(
        {"model": name, "value": value} for name, value in score_cols.items()
    )
    test_df = labelled_df.filter(col(MONTH) == test_month).select(CREDIT.label, scores)
    auc_df = roc_auc(
        aggregate_by_score(test_df, "value", CREDIT.label, ["model"]), ["model"]
    )
    auc_by_model = dict(auc_df.select("model", "roc_auc").collect())
    return create_local_df(
        spark,
        [
            (
                test_month,
                sum(counts_by_month.values()),
                n_test,
                auc_by_model.get("logged"),
                auc_by_model.get("retrained"),
            )
        ],
        "test_month date, n_train bigint, n_test bigint, logged_auc double, retrained_auc double",
    )


def _list_release_numbers(outputs: Outputs, glob_suffix: str = "") -> list[int]:
    matches = glob_paths(
        outputs.spark, outputs.path("models"), f"{TRAINED_MODEL}-[0-9]*{glob_suffix}"
    )
    return sorted(
        {int(match[0].removeprefix(f"{TRAINED_MODEL}-")) for match in matches}
    )
