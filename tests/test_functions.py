import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit
from pytest import approx

from plumbline import Feature, ModelSpec
from plumbline.credit import CREDIT
from plumbline.functions import periods, tails
from plumbline.functions.scores import predicted_class, risk_level
from plumbline.functions.values import double_array
from plumbline.operators.curves import with_interpolated
from plumbline.operators.frames import create_local_df
from plumbline.operators.limits import control_limits
from plumbline.operators.scoring import LogisticModel, Term, predict
from tests.odd_tables import NAN
from tests.support import settings

X = "x"


def evaluate(spark, expression, values, sql_type="double") -> list:
    df = create_local_df(spark, [(value,) for value in values], f"x {sql_type}")
    return df.select(expression).toArrow()[0].to_pylist()


def test_score_thresholds_are_inclusive_and_invalid_scores_return_null(spark):
    scores = [0.0, 0.39999, 0.4, 0.69996, 0.7, 1.0, None, NAN, -1.0, 1.01]
    levels = ["LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", None, None, None, None]
    assert evaluate(spark, risk_level(X, CREDIT.risk_cuts), scores) == levels
    assert evaluate(spark, predicted_class(X, 0.4), scores) == [
        0,
        0,
        1,
        1,
        1,
        1,
        None,
        None,
        None,
        None,
    ]


def test_risk_level_uses_unrounded_score(spark):
    model = LogisticModel("identity", 0.0, (Term(X, 0.0, 1.0, 1.0),))
    prediction = predict(
        create_local_df(spark, [(math.log(0.69996 / 0.30004),)], "x double"),
        model,
        CREDIT,
    ).first()
    assert (prediction.prob, prediction.risk_level, prediction.model_version) == (
        0.7,
        "MEDIUM",
        "identity",
    )


def test_normal_tail(spark):
    zs = [0.0, 1e-9, -0.5, 1.959964, 4.0, -9.0, 1e6]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in zs]
    assert evaluate(spark, tails.normal_two_sided_tail(col(X)), [*zs, None]) == approx(
        [*expected, None], abs=1e-10
    )


@pytest.mark.parametrize("degrees", [2, 12, 5000])
def test_chi_squared_tail_matches_poisson_sum(spark, degrees):
    statistics = [degrees * factor for factor in (0.01, 0.9, 1.0, 1.05, 1.3, 3.0, 50.0)]
    expected = [
        sum(
            math.exp(k * math.log(x / 2) - x / 2 - math.lgamma(k + 1))
            for k in range(degrees // 2)
        )
        for x in statistics
    ]
    assert evaluate(
        spark, tails.chi_squared_tail(col(X), lit(degrees)), statistics
    ) == approx(expected, abs=1e-10)


def test_kolmogorov_tail_matches_theta_series(spark):
    ts = [0.05, 0.2, 0.21, 0.5, 1.3581, 3.0]
    expected = [
        1
        - math.sqrt(2 * math.pi)
        / t
        * sum(math.exp(-((k * math.pi / t) ** 2) / 8) for k in range(1, 99, 2))
        for t in ts
    ]
    assert evaluate(spark, tails.kolmogorov_tail(col(X)), [*ts, None]) == approx(
        [*expected, None], abs=1e-10
    )


@pytest.mark.parametrize("size", [1, 2, 7, 8, 9, 40_000])
def test_interpolation(spark, size):
    xs = np.arange(size) ** 2.0
    ys = np.sqrt(np.arange(size))
    points = [-1.0, *xs, *(xs + 0.25), 1e9]
    df = create_local_df(spark, [(point,) for point in [*points, None]], "x double")
    interpolated_df = with_interpolated(
        df, double_array(xs), double_array(ys), col(X), size, "y"
    )
    assert [row.y for row in interpolated_df.collect()] == approx(
        [*np.interp(points, xs, ys), None]
    )
    assert interpolated_df.filter("y >= 0").count() == len(points)


def test_periods_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 31, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    period_starts = array(
        periods.utc_date(X), periods.week_start(X), periods.month_start(X)
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert evaluate(spark, period_starts, timestamps, "timestamp") == [
            [date(2025, 3, 31), date(2025, 3, 31), date(2025, 3, 1)],
            [date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)],
        ]
        hours = evaluate(spark, periods.hour_start(X), timestamps, "timestamp")
        assert hours == [
            timestamp.replace(minute=0, second=0, microsecond=0)
            for timestamp in timestamps
        ]


def test_control_limits_are_three_sigma_and_clipped(spark):
    metrics_df = create_local_df(spark, [(0.1,), (0.2,), (0.3,), (None,)], "x double")
    assert tuple(control_limits(metrics_df, X).first()) == approx(
        (3, 0.2, -0.044949, 0.444949), abs=1e-6
    )
    assert tuple(
        control_limits(metrics_df, X, lowest=0.0, highest=0.4).first()
    ) == approx((3, 0.2, 0.0, 0.4))


def test_model_spec_rejects_duplicate_features():
    with pytest.raises(ValueError, match="only once"):
        ModelSpec((Feature("a"), Feature("a")))


@pytest.mark.parametrize("name", ["position", "Side", "_slice", "net income"])
def test_feature_rejects_reserved_or_invalid_names(name):
    with pytest.raises(ValueError, match="Rename"):
        Feature(name)
