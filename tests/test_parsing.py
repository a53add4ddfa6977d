"""Tests for parsing and validation. All malformed inputs are synthetic."""

import json
import re
from random import Random

from pyspark.sql.functions import col

from plumbline.credit import CREDIT
from plumbline.functions.strict_json import parse_object_entries, mark_string_values
from plumbline.kernels.long_json import parse_object
from plumbline.operators.frames import create_local_df
from plumbline.operators.validation import validate_bodies, validate_records
from plumbline.sources.service_log import parse_log_lines
from plumbline.sources.summaries import parse_summaries
from tests.odd_tables import APPLICANT, INF, LOG_LINES, NAN, REQUEST_BODIES
from tests.support import explain_plan, to_records


def texts(spark, values, column_name):
    return create_local_df(
        spark, [(value,) for value in values], f"{column_name} string"
    )


def is_strict_json_object(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_validate_bodies_reports_expected_errors(spark):
    validated = to_records(
        validate_bodies(texts(spark, REQUEST_BODIES, "body"), CREDIT)
    )
    assert {row["body"]: row["errors"] for row in validated} == REQUEST_BODIES
    assert all(
        row["is_valid"] == (not row["errors"]) == (row["age"] is not None)
        for row in validated
    )


def test_validate_records_applies_same_rules_to_numeric_columns(spark):
    rows = [list(APPLICANT.values()), [45.5, 1e-7, None, NAN, INF, 5]]
    df = create_local_df(spark, rows, ", ".join(f"{name} double" for name in APPLICANT))
    valid_row, invalid_row = to_records(validate_records(df, CREDIT))
    assert valid_row == {**APPLICANT, "errors": [], "is_valid": True}
    assert invalid_row["errors"] == [
        "age:type",
        "pay_delay:missing",
        "bill_amt:type",
        "pay_amt:type",
        "education:range",
    ]


def test_strict_parsing_matches_stdlib_on_fuzzed_json(spark):
    rng = Random(3)
    original = json.dumps(
        {
            "a": -1.5e3,
            "b": 'x"y\\é',
            "c": [True, None, {"d": "e"}],
            "f": {"g": {}, "h": 0},
        }
    )
    bodies = []
    for _ in range(5000):
        body = original
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(body) + 1)
            insertion = rng.choice(["", "", "NaN", *"{}[]\"',:\\ \t\f\n0.e-+/"])
            body = body[:offset] + insertion + body[offset + rng.randrange(3) :]
        bodies.append(body)

    body = col("body")
    is_parsed_cols = [
        parse_object_entries(text).isNotNull()
        for text in (body, mark_string_values(body))
    ]
    results = texts(spark, bodies, "body").select(body, *is_parsed_cols).collect()
    assert [
        text
        for text, plain, marked in results
        if not plain == marked == is_strict_json_object(text)
    ] == []
    assert 100 < sum(row[1] for row in results) < 4900
    assert [
        text
        for text in bodies
        if (parse_object(text) is not None) != is_strict_json_object(text)
    ] == []


def test_parsing_handles_long_keys_long_numbers_and_deep_nesting(spark):
    edge_cases = [
        f'"{"k" * 60_000}": [1]',
        f'"n": [{"7" * 1500}]',
        f'"deep": {"[" * 1200}{"]" * 1200}',
    ]
    parseable = {
        body: errors
        for body, errors in REQUEST_BODIES.items()
        if errors != ["body:malformed"] and ":" in body
    }
    expected = {
        body.replace("{", f"{{{entry},", 1): errors
        for body, errors in parseable.items()
        for entry in edge_cases
    }
    for entry in edge_cases:
        valid_body = json.dumps(APPLICANT).replace("{", f"{{{entry},")
        malformed = [
            valid_body[:-1],
            valid_body + "}",
            valid_body.replace("]", "", 1),
            valid_body.replace("]", ",]", 1),
        ]
        expected.update(dict.fromkeys(malformed, ["body:malformed"]))

    validated = to_records(validate_bodies(texts(spark, expected, "body"), CREDIT))

    assert [row["errors"] for row in validated] == list(expected.values())
    reports = [
        f'{{{entry}, "chunks": 3, "drift_by_column": {{"age": true, {entry}}}}}'
        for entry in edge_cases
    ]
    for report in to_records(parse_summaries(texts(spark, reports, "body"))):
        assert (report["chunks"], report["verdicts"][-1]) == (
            3,
            {"feature": "age", "drifted": True},
        )


def test_nested_summary_parsing_uses_single_arrow_eval_node(spark):
    reports_df = spark.range(1).selectExpr("string(id) AS body")
    assert (
        len(
            re.findall(
                r"\(\d+\) ArrowEvalPython", explain_plan(parse_summaries(reports_df))
            )
        )
        == 1
    )


def test_parse_log_lines_assigns_expected_status(spark):
    parsed = to_records(parse_log_lines(texts(spark, LOG_LINES, "raw_line"), CREDIT))
    assert {row["raw_line"]: row["status"] for row in parsed} == LOG_LINES
