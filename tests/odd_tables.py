"""Small input tables of edge-case rows. All generated data, including the malformed text, is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from plumbline.credit import BUREAU_ATTRIBUTES, CREDIT
from tests.support import sample_dir

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 12, 28, tzinfo=UTC)
APPLICANT = {
    "age": 45,
    "limit_bal": 150000.0,
    "pay_delay": 3,
    "bill_amt": 80000.0,
    "pay_amt": 5000.0,
    "education": 2,
}

Tables = dict[str, list[dict]]


def write_table(
    data_dir: Path, name: str, rows: list[dict], part: str = "part-0"
) -> None:
    """Write one Parquet part file to a table's directory, using the schema of the matching sample table."""
    schema = pq.ParquetDataset(f"{sample_dir('sf0.001')}/{name}.parquet").schema
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        data_dir / f"{name}.parquet" / f"{part}.parquet",
    )


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write each table as two part files so that duplicate rows span partitions."""
    for name, rows in tables.items():
        write_table(data_dir, name, rows[::2])
        write_table(data_dir, name, rows[1::2], "part-1")
    return str(data_dir)


def dirty() -> Tables:
    """Build tables with missing and invalid values, tied timestamps and a month-long gap.

    Duplicates of a single row make up a third of the prediction log.
    """
    rng = Random(7)
    log = [_make_prediction(rng, row_index) for row_index in range(900)]
    log += [log[5]] * 450 + rng.sample(log, 20)
    rng.shuffle(log)
    return {
        "prediction_log": log,
        "baseline_scores": [
            {"row_id": 3 * n - 50, **_make_labelled_row(rng)}
            for n in rng.sample(range(1201), 1201)
        ],
        "credit_history": [
            {"record_id": 2**40 + n, **_make_labelled_row(rng)} for n in range(700)
        ],
        "loan_outcomes": _make_outcomes(rng, log),
        "scoring_requests": _make_requests(rng),
        "service_log_lines": [
            {
                "line_id": n,
                "file_name": f"api-{n % 2}.csv",
                "line_no": n + 1,
                "raw_line": line,
            }
            for n, line in enumerate(LOG_LINES)
        ],
        "report_archive": _make_reports(rng),
        "bureau_attributes": [
            _make_bureau_sample(rng, row_index) for row_index in range(1500)
        ],
        "model_registry": pq.read_table(
            f"{sample_dir('sf0.001')}/model_registry.parquet"
        ).to_pylist(),
    }


def degenerate() -> Tables:
    """Build tables with a tiny single-class baseline and all-missing, constant or binary features on either side."""
    tables = dirty()
    constant_values = {"limit_bal": 0.1, "pay_amt": None, "defaulted": 0}
    tables["baseline_scores"] = [
        {**row, **constant_values, "pay_delay": n % 2}
        for n, row in enumerate(tables["baseline_scores"][:201])
    ]
    tables["credit_history"] = [
        {**row, "limit_bal": 0.1, "defaulted": 1}
        for row in tables["credit_history"][:30]
    ]
    tables["prediction_log"] = [
        {
            **row,
            "bill_amt": NAN,
            "education": 2,
            "pay_delay": int(row["prediction_id"] % 5 == 0),
        }
        for row in tables["prediction_log"][:230]
    ]
    tables["bureau_attributes"] = tables["bureau_attributes"][:120]
    return tables


def empty() -> Tables:
    return {
        name: rows if name == "model_registry" else [] for name, rows in dirty().items()
    }


def _random_features(rng: Random, shift: int = 0) -> dict:
    credit_limit = rng.choice(
        [20e3, 50e3, 150e3, round(rng.lognormvariate(11.5, 0.6), -2)]
    )
    values = {
        "age": rng.randint(21 + 4 * shift, 70),
        "limit_bal": credit_limit,
        "pay_delay": rng.randint(-2, 6 + shift),
        "bill_amt": round(credit_limit * rng.random() * (1 + shift / 2), 2),
        "pay_amt": rng.choice([0.0, -0.0, round(rng.expovariate(1 / 4000), 2)]),
        "education": rng.choice([1, 2, 2, 3, 4]),
    }
    for feature in CREDIT.features:
        if rng.random() < 0.03:
            dirty_values = (
                [None, None, -9 * shift]
                if feature.whole
                else [None, NAN, INF, -INF, -5.0]
            )
            values[feature.name] = rng.choice(dirty_values)
    return values


def _random_score(rng: Random, features: dict, decimals: int) -> float | None:
    if rng.random() < 0.1:
        return rng.choice([None, NAN, INF, -1.0, 1.5, 0.0, -0.0, 1.0, 0.4, 0.7])
    return round(
        1 / (1 + 2 ** (2 - (features["pay_delay"] or 0) + rng.gauss(0, 1))), decimals
    )


def _make_labelled_row(rng: Random) -> dict:
    features = _random_features(rng)
    label = int(rng.random() < 1 / (1 + 3 ** (2.5 - (features["pay_delay"] or 0))))
    return {
        **features,
        "prob": _random_score(rng, features, 9),
        "defaulted": rng.choice([label] * 30 + [None, -1, 2]),
    }


def _make_prediction(rng: Random, row_index: int) -> dict:
    day = rng.choice([0, 1, 2, 3, 4, 4, 4, 5, 70, 71, 72])
    micros_since_midnight = rng.choice(
        [0, 0, 86_400e6 - 1, *[rng.randrange(86_400_000_000)] * 4]
    )
    logged_at = START + timedelta(days=day, microseconds=micros_since_midnight)
    features = _random_features(rng, shift=2 if day > 4 else 0)
    anomalies = {
        1: {"pay_amt": None},
        2: {"age": 40, "education": 5},
        3: {"bill_amt": 3e9 + row_index},
    }.get(day, {})
    delay = (
        timedelta(days=2)
        if day == 5
        else timedelta(hours=rng.choice([0] * 9 + [30, -30]) * (day % 2))
    )
    return {
        "prediction_id": 2**53 + 7 * row_index,
        "logged_at": logged_at,
        "shipped_at": logged_at + delay,
        "broker_id": (
            rng.choice([1, 1, 1, 2, 3, None]) if row_index > 2 else 100 + row_index
        ),
        "model_version": rng.choice(["lr-v1"] * 5 + ["LR-V1", "unknown", "", None]),
        **{**features, **anomalies},
        "prob": _random_score(rng, features, 2),
    }


def _make_outcomes(rng: Random, log: list[dict]) -> list[dict]:
    predictions = list({row["prediction_id"]: row for row in log}.values())
    outcomes = []
    for outcome_id in rng.sample(range(1300), 1300):
        row = rng.choice([predictions[0], *rng.choices(predictions, k=4)])
        label = int(rng.random() < (row["prob"] or 0))
        outcomes.append(
            {
                "outcome_id": outcome_id,
                "prediction_id": rng.choice([row["prediction_id"]] * 20 + [None, -4]),
                "defaulted": rng.choice([label] * 8 + [None, -1]),
                "arrived_at": row["logged_at"]
                + timedelta(days=rng.choice([-1.5, 30, 45, 45, 45.001, 80])),
            }
        )
    return outcomes + outcomes[:51]


def _make_request_body(**overrides: str | None) -> str:
    """Serialize the sample applicant to JSON. Each override is raw JSON text, or None to omit the field."""
    fields = {
        **{name: json.dumps(value) for name, value in APPLICANT.items()},
        **overrides,
    }
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}' for name, text in fields.items() if text is not None
        )
        + "}"
    )


# Maps each request body to its expected validation errors.
REQUEST_BODIES = {
    _make_request_body(): [],
    f" \n\t{_make_request_body()}\r\n ": [],
    _make_request_body(
        age="18",
        limit_bal="1e-9",
        pay_delay="-2",
        bill_amt="0",
        pay_amt="-0.0",
        education="1",
    ): [],
    _make_request_body(
        age="100.0", pay_delay='"1e1"', education="0.4E+1", limit_bal='"150000.5"'
    ): [],
    _make_request_body(
        extra='{"age": 3, "age": 4}', note=json.dumps('café 🙂 \\ " NaN ,}' * 3000)
    ): [],
    '{"age": "old", ' + _make_request_body()[1:]: [],
    _make_request_body(age=None)[:-1] + r', "\u0061ge": 30}': [],
    _make_request_body()[:-1] + ', "age": null}': ["age:missing"],
    _make_request_body(age=None, Age="45", extra='{"age": 45}'): ["age:missing"],
    _make_request_body(pay_delay=None): ["pay_delay:missing"],
    "{}": [f"{name}:missing" for name in APPLICANT],
    _make_request_body(
        age="17",
        limit_bal="0",
        pay_delay="-3",
        bill_amt="-0.01",
        pay_amt="-1",
        education="0",
    ): [f"{name}:range" for name in APPLICANT],
    _make_request_body(age="101", pay_delay="11", education="1e30"): [
        "age:range",
        "pay_delay:range",
        "education:range",
    ],
    _make_request_body(
        age="17.5",
        limit_bal="1e999",
        pay_delay="true",
        bill_amt="[3]",
        pay_amt='{"v": 1}',
        education='""',
    ): [f"{name}:type" for name in APPLICANT],
    _make_request_body(
        age='" 45"',
        limit_bal='"1,5"',
        pay_delay='"+3"',
        bill_amt='"４２"',
        pay_amt='"NaN"',
        education='"02"',
    ): [f"{name}:type" for name in APPLICANT],
    _make_request_body(
        age=r'"45\n"',
        limit_bal='"5d"',
        pay_delay='"null"',
        bill_amt='".5"',
        pay_amt='"5."',
        education='"0x2"',
    ): [f"{name}:type" for name in APPLICANT],
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            '""',
            "45",
            "age=45&limit_bal=150000",
            _make_request_body()[:-1],
            _make_request_body()[:-1] + ",}",
            _make_request_body().replace('"', "'"),
            f"[{_make_request_body()}]",
            _make_request_body() + " x",
            _make_request_body() + _make_request_body(),
            _make_request_body() + "," + _make_request_body(),
            _make_request_body() + ',{"seal":"0"}]',
            _make_request_body(age="045"),
            _make_request_body(bill_amt="NaN"),
            _make_request_body(bill_amt="Infinity"),
            _make_request_body(note='"line\nbreak"'),
            _make_request_body(extra='{"deep": tru}'),
        ],
        ["body:malformed"],
    ),
}


def _make_requests(rng: Random) -> list[dict]:
    bodies = [*REQUEST_BODIES, *(json.dumps(_random_features(rng)) for _ in range(60))]
    requests = [
        {
            "request_id": request_id,
            "received_at": START + timedelta(hours=rng.randrange(0, 72, 12)),
            "broker_id": rng.choice([1, 1, 2, None]),
            "body": body,
        }
        for request_id, body in enumerate(bodies)
    ]
    return requests + requests[::3]


_LINE = "45,150000.0,-2,80000.5,0,2,0.7841,2024-10-31T23:59:59"

# Maps each service log line to its expected parse status.
LOG_LINES = {
    **dict.fromkeys([None, "", " \r "], "blank"),
    **dict.fromkeys(
        [" age,limit_bal,pay_delay,bill_amt,pay_amt,education,prob,timestamp\r"],
        "header",
    ),
    **dict.fromkeys(
        [
            _LINE,
            f" {_LINE}.999999\r",
            ",,,,,,,2024-02-29T00:00:00",
            "007,1E5,-999999999,-0.0,1e-999,0,12,1969-12-31T23:59:59.000001",
            _LINE.replace("80000.5", "0." + "3" * 30_000),
        ],
        "loaded",
    ),
    **dict.fromkeys(
        [
            "\t",
            "Age,limit_bal,pay_delay,bill_amt,pay_amt,education,prob,timestamp",
            _LINE + "\n",
            _LINE + "Z",
            _LINE + ".123",
            _LINE + ",",
            _LINE + _LINE,
            _LINE[:20],
            _LINE[:34],
            *(
                _LINE.replace("45,", f"{age},")
                for age in ["45.0", "+45", "1234567890", "４５", "45 ", '"45"']
            ),
            *(
                _LINE.replace("80000.5", amount)
                for amount in ["nan", "inf", "1e999", "-1e999", ".5", "5.", "05", "5d"]
            ),
            *(_LINE.replace("10-31", day) for day in ["02-30", "13-01", "10-1"]),
            *(
                _LINE.replace("23:59:59", time)
                for time in ["24:00:00", "23:59:60", "23:60:00"]
            ),
            _LINE.replace("T", " "),
        ],
        "rejected",
    ),
}


def _make_reports(rng: Random) -> list[dict]:
    edge_case_bodies = [
        None,
        "",
        "[]",
        '{"dataset_drift_detected": true',
        '{"dataset_drift_detected": true} x',
        '{"estimated_auc_mean": NaN}',
        "{}",
        '{"dataset_drift_detected": "true", "number_of_drifted_columns": "3", "drift_by_column": ["age"]}',
        '{"Dataset_Drift_Detected": true, "number_of_drifted_columns": 2.5, "drift_by_column": "{\\"age\\": true}"}',
        '{"drift_by_column": {"age": "true", "Age": true, "pay_amt": null, "bill_amt": 1, "x": {"y": true}, "": true}}',
        '{"drift_by_column": {"age":false,"age":true}, "dataset_drift_detected": 1, "number_of_drifted_columns": -1}',
        '{"estimated_auc_mean": "0.9", "alert_detected": 0, "drift_by_column": null, "dataset_drift_detected": false}',
        '{"estimated_auc_mean": 1, "alert_detected": true, "drift_by_column": {}}',
        '{"chunks": {"a":1,"a":2}, "estimated_auc_mean": 9e-1, "drift_by_column": {"x": {"a":1,"a":2}, "y": true}}',
    ]
    reports = [
        (100 + index, kind, body)
        for index, body in enumerate(edge_case_bodies)
        for kind in ("drift", "estimate")
    ]
    for _ in range(150):
        drift_flags = {name: rng.random() < 0.8 for name in rng.sample(CREDIT.names, 4)}
        document = {
            "dataset_drift_detected": sum(drift_flags.values()) > 2,
            "number_of_drifted_columns": sum(drift_flags.values()),
            "drift_by_column": drift_flags,
            "estimated_auc_mean": round(rng.random(), 4),
            "alert_detected": rng.random() < 0.5,
        }
        body = rng.choice([json.dumps(document, indent=2)] * 40 + edge_case_bodies)
        broker_id = rng.choice([1, 1, 1, 2, 3, None])
        reports.append(
            (broker_id, rng.choice(["drift", "drift", "estimate", "Drift"]), body)
        )
    return [
        {
            "report_id": report_id,
            "broker_id": broker_id,
            "kind": kind,
            "written_at": START + timedelta(days=rng.randrange(12)),
            "body": body,
        }
        for report_id, (broker_id, kind, body) in enumerate(reports)
    ]


def _make_bureau_sample(rng: Random, row_index: int) -> dict:
    cohort = rng.choice(["baseline"] * 14 + ["current"] * 5 + ["Baseline"])
    is_current = cohort == "current"
    factors = [rng.gauss(0, 1) for _ in range(4)]
    values = [
        round(
            factors[index % 4] * (-1 if is_current and index == 5 else 1)
            + rng.gauss(0, 0.2 + index / 90),
            2,
        )
        * index
        for index in range(1, 39)
    ]
    values = [
        rng.choice([None, NAN, INF]) if rng.random() < 0.02 else value
        for value in values
    ]
    values += [
        values[0],
        values[0] if values[0] is not None else NAN,
        values[1] if row_index != 17 else 123.0,
        0.1,
        None,
        NAN,
        rng.random() if is_current else None,
        None if is_current else float(rng.random() < 0.5),
        float(rng.random() < (0.6 if is_current else 0.4)),
        rng.choice([0.0, -0.0] * 20 + [7.0]),
        float(rng.randrange(4 if is_current else 3)),
        float(rng.randrange(5)),
    ]
    if row_index % 50 == 0:
        values = [rng.choice([None, NAN]) for _ in values]
    return {
        "sample_id": 5 * row_index,
        "cohort": cohort,
        **dict(zip(BUREAU_ATTRIBUTES, values, strict=True)),
    }
