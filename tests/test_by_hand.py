"""Small test cases with hand-computed results, covering bin edges, ties and cutoffs."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pytest import approx

from plumbline.catalog import catalog
from plumbline.credit import BUREAU_ATTRIBUTES
from tests.odd_tables import INF, NAN, write_tables
from tests.support import index_by_key

MONDAY = datetime(2025, 1, 6, tzinfo=UTC)
TICK = timedelta(microseconds=1)


def rows(id_column: str, **columns: list) -> list[dict]:
    indexed_rows = enumerate(zip(*columns.values(), strict=True))
    return [
        {id_column: row_id, **dict(zip(columns, row, strict=True))}
        for row_id, row in indexed_rows
    ]


def baseline(**columns: list) -> dict:
    return {"baseline_scores": rows("row_id", **columns)}


def log(**columns: list) -> dict:
    """Build a prediction log with sequential IDs from 0. Timestamps default to one second apart."""
    predictions = rows("prediction_id", **columns)
    return {
        "prediction_log": [
            {"logged_at": MONDAY + timedelta(seconds=n), **row}
            for n, row in enumerate(predictions)
        ]
    }


def outcomes(*entries: tuple) -> dict:
    ids, labels, arrival_times = zip(*entries, strict=True)
    return {
        "loan_outcomes": rows(
            "outcome_id", prediction_id=ids, defaulted=labels, arrived_at=arrival_times
        )
    }


def bureau(**columns: list) -> dict:
    return {"bureau_attributes": rows("sample_id", **columns)}


def days_later(days: float) -> datetime:
    return MONDAY + timedelta(days=days)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report and maps each row's first ``n_keys`` values to its remaining values."""

    def run_report(name: str, n_keys: int, tables: dict) -> dict:
        result = catalog()[name](spark, write_tables(tmp_path, tables))
        return {
            key: list(row.values())[n_keys:]
            for key, row in index_by_key(result, *result.columns[:n_keys]).items()
        }

    return run_report


def test_chunk_ks_treats_tied_values_as_one_cdf_step(report):
    # The baseline CDF is 1/2 at 30 and 1 at 40. The first chunk's CDF is 3/4 at 30; the second's is 0 below 40.
    result = report(
        "chunk_ks",
        3,
        baseline(age=[30, 40] * 100) | log(age=[30] * 150 + [40] * 51 + [None]),
    )
    assert result["baseline", 0, "age"] == [200, 0, 0, False]
    assert result["current", 0, "age"] == [200, 0.25, 0, True]
    assert result["current", 1, "age"] == [1, 0.5, 0, True]
    assert result["current", 1, "pay_amt"] == [0, None, None, False]


def test_chunk_js_uses_left_closed_bins_and_one_out_of_range_bin(report):
    # Four unskewed values give 3 bins with proportions 1/2, 0, 1/2. The chunk has 0, 1/4, 1/4, plus 1/2 out of range.
    result = report("chunk_js", 3, baseline(age=[0, 1, 5, 6]) | log(age=[2, 6, -1, 7]))
    baseline_kl = 1 / 2 + math.log2(4 / 3) / 2
    chunk_kl = 3 / 4 + math.log2(2 / 3) / 4
    assert result["current", 0, "age"] == approx(
        [math.sqrt((baseline_kl + chunk_kl) / 2), 0, True]
    )


def test_js_drift_starts_binning_at_21_distinct_values(report):
    # 32 values from 0 to 60 give 6 bins. The sides overlap only in the bin starting at 10, which holds half of each.
    tables = baseline(age=[*range(10), *[0] * 6], bill_amt=[*range(8), *[10] * 8])
    tables |= log(
        age=[*range(10, 20), *[19] * 6],
        bill_amt=[*range(11, 19), 50, 51, 52, *[60] * 5],
    )
    result = report("js_drift", 1, tables)
    assert result["age"] == approx([20, math.sqrt(math.log(2)), True])
    assert result["bill_amt"] == approx([6, math.sqrt(math.log(2) / 2), True])


def test_proportion_drift_uses_five_percent_significance_level(report):
    # A change from 2/8 to 6/8 gives z = 0.5 / sqrt(1/4 * 1/4) = 2. A change from 3/8 to 5/8 gives z = 1.
    tables = bureau(
        cohort=["baseline"] * 8 + ["current"] * 8,
        attr_01=[7, 7, *[-1] * 8, *[7] * 6],
        attr_02=[1, 1, 1, *[0] * 8, *[1] * 5],
        attr_03=[2, 1] + [0] * 14,
    )
    assert report("proportion_drift", 1, tables) == {
        "attr_01": approx([8, 8, 0.25, 0.75, 2, 0.0455, True]),
        "attr_02": approx([8, 8, 0.375, 0.625, 1, 0.317311, False]),
    }


def test_drift_onset_uses_exclusive_threshold_and_breaks_ties_by_earliest_run(report):
    ages = [
        age
        for n_older in (20, 21, 0, 21, 200, 20, 21, 21)
        for age in [40] * n_older + [30] * (200 - n_older)
    ]
    result = report("drift_onset", 1, baseline(age=[30]) | log(age=ages))
    assert result["age"] == [
        5,
        1,
        MONDAY + timedelta(seconds=200),
        2,
        3,
        MONDAY + timedelta(seconds=600),
    ]
    assert result["pay_amt"] == [0, None, None, 0, None, None]


def test_feature_histograms_bin_edges(report):
    result = report(
        "feature_histograms", 4, baseline(age=[0, 1, 2, 30]) | log(age=[60, 60])
    )
    assert len(result) == 3 * 30 + 1
    assert {(*key[:2], key[3]): row for key, row in result.items() if row[2]} == {
        ("own", "baseline", 0): [0, 1, 1],
        ("own", "baseline", 1): [1, 2, 1],
        ("own", "baseline", 2): [2, 3, 1],
        ("own", "baseline", 29): [29, 30, 1],
        ("own", "current", 0): [60, 60, 2],
        ("shared", "baseline", 0): [0, 2, 2],
        ("shared", "baseline", 1): [2, 4, 1],
        ("shared", "baseline", 15): [30, 32, 1],
        ("shared", "current", 29): [58, 60, 2],
    }


def test_column_profile_interpolates_quantiles_and_picks_smallest_mode(report):
    result = report(
        "column_profile",
        2,
        baseline(bill_amt=[9, 1, 9, 1, 2, 8, INF, NAN, None]) | log(bill_amt=[4]),
    )
    assert result["baseline", "bill_amt"] == approx(
        [6, 3, 1, 5, math.sqrt(82 / 5), 1, 1.25, 5, 8.75, 9, 4, 1, 2]
    )
    assert result["current", "bill_amt"] == [1, 0, 0, 4, None, 4, 4, 4, 4, 4, 1, 4, 1]


def test_dataset_summary_treats_five_values_as_discrete_and_missing_values_as_equal(
    report,
):
    tables = bureau(
        cohort=["baseline"] * 7,
        attr_01=[1, 2, 3, 4, 5, 6, 6],
        attr_02=[1, 2, 3, 4, 5, NAN, None],
        attr_03=[0, 0, 0, 0, 0, INF, -INF],
    )
    assert report("dataset_summary", 1, tables) == {
        "baseline": [7, 47 * 7 + 4, 7, 47, 1, 1, 1, 1]
    }


def test_identical_columns_requires_row_wise_equality(report):
    distinct_columns = {
        name: [index, 0, 0] for index, name in enumerate(BUREAU_ATTRIBUTES)
    }
    similar_columns = {
        "attr_01": [1, 2, NAN],
        "attr_02": [1, 2, INF],
        "attr_03": [2, 1, None],
        "attr_04": [1, 2, 0],
    }
    result = report(
        "identical_columns",
        3,
        bureau(cohort=["current"] * 3, **distinct_columns | similar_columns),
    )
    assert result == {("current", "attr_01", "attr_02"): [2]}


def test_attach_labels_cutoff_is_inclusive(report):
    cutoff = days_later(2)
    tables = log(logged_at=[MONDAY, MONDAY, cutoff]) | outcomes(
        (0, 0, cutoff),
        (0, 1, cutoff),
        (0, 0, cutoff + TICK),
        (1, 1, cutoff + TICK),
        (2, 0, days_later(1.5)),
        (2, -1, cutoff),
    )
    assert report("attach_labels", 1, tables) == {
        0: [MONDAY, 1, cutoff, 2],
        1: [MONDAY, None, None, None],
        2: [cutoff, 0, days_later(1.5), -0.5],
    }


def test_label_coverage_uses_first_label_and_includes_day_45(report):
    tables = log(logged_at=[MONDAY] * 5 + [MONDAY - TICK]) | outcomes(
        (0, 1, days_later(45)),
        (1, 0, days_later(45) + TICK),
        (2, 0, days_later(-1)),
        (3, 0, days_later(5)),
        (3, 1, days_later(90)),
    )
    assert report("label_coverage", 1, tables) == {
        date(2025, 1, 6): approx([5, 4, 0.8, 3, 25, 45]),
        date(2024, 12, 30): [1, 0, 0, 0, None, None],
    }


def test_class_report_threshold_is_inclusive(report):
    tables = baseline(
        prob=[0.4, 0.4, 0.9, 0.3999, 0.1, 1.1, 0.9], defaulted=[1, 0, 1, 1, 0, 1, -1]
    )
    assert report(
        "class_report", 2, tables | log(prob=[0.0]) | outcomes((0, 0, MONDAY))
    ) == {
        ("baseline", 1): approx([3, 0.6, 2 / 3, 2 / 3, 2 / 3, 0.6]),
        ("baseline", 0): approx([2, 0.4, 0.5, 0.5, 0.5, 0.6]),
        ("current", 1): [0, 0, None, None, None, 1],
        ("current", 0): [1, 1, 1, 1, 1, 1],
    }


def test_pr_curve_groups_tied_scores(report):
    labels = outcomes(
        *[
            (prediction_id, label, MONDAY)
            for prediction_id, label in enumerate([0, 1, 0, 1])
        ]
    )
    assert report("pr_curve", 2, log(prob=[0.9, 0.5, 0.5, 0.2]) | labels) == {
        (date(2025, 1, 1), 0.9): [1, 0, 0, 0],
        (date(2025, 1, 1), 0.5): approx([3, 1, 1 / 3, 0.5]),
        (date(2025, 1, 1), 0.2): [4, 2, 0.5, 1],
    }


def test_quality_by_feature_derives_bins_from_valid_rows_of_both_sides(report):
    tables = baseline(
        age=[20, 24, 25, None, 999],
        prob=[0.4, 0.1, 0.4, 0.1, -1],
        defaulted=[1, 1, 0, 0, 1],
    )
    result = report(
        "quality_by_feature",
        3,
        tables | log(age=[70, 999], prob=[0.7, 0.7]) | outcomes((0, 1, MONDAY)),
    )
    assert {
        (side, bin): counts
        for (side, feature, bin), counts in result.items()
        if feature == "age"
    } == {
        ("baseline", -1): [0, 0, 1, 0],
        ("baseline", 0): [1, 0, 0, 1],
        ("baseline", 1): [0, 1, 0, 0],
        ("current", 9): [1, 0, 0, 0],
    }
