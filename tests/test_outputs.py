from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error

from plumbline.operators.frames import create_local_df
from plumbline.session import CHECKPOINT_DIR_KEY, get_shared_dir
from plumbline.sources.files import read_files
from plumbline.sources.outputs import Outputs
from plumbline.sources.summaries import DRIFT_SUMMARY_SCHEMA
from tests.odd_tables import INF, NAN
from tests.support import assert_same_rows, to_records, settings

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def make_dated_df(spark, *rows):
    return create_local_df(spark, rows, "day date, id int, note string")


def read_notes(table) -> list[str]:
    return sorted(row.note for row in table.read().collect())


def list_files(directory: str) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


@pytest.mark.parametrize("format", ["parquet", "csv", "json"])
def test_snapshot_round_trip_is_lossless(spark, outputs, format):
    schema = "id bigint, x double, at timestamp"
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, NAN, -INF, None]
    rows = [
        (2**62 + n, x, datetime(2025, 3, 9, 5, 45, 0, n, UTC))
        for n, x in enumerate(values)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        outputs.snapshot("table", format).replace(create_local_df(spark, rows, schema))
    assert_same_rows(
        outputs.snapshot("table", format, schema).read(),
        create_local_df(spark, rows, schema),
        tolerance=0,
    )


def test_reads_multiline_json_summary_with_map_column(spark, tmp_path):
    (tmp_path / "summary.json").write_text(
        '{\n  "drift_by_column": {\n    "age": true\n  }\n}'
    )
    (summary,) = to_records(
        read_files(spark, str(tmp_path), "json", DRIFT_SUMMARY_SCHEMA, multiLine="true")
    )
    assert summary["drift_by_column"] == [("age", True)]


def test_failed_write_preserves_previous_snapshot(spark, outputs):
    table = outputs.snapshot("table").replace(
        make_dated_df(spark, (MONDAY, 1, "first"))
    )
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(1).select(raise_error("broken").cast("string").alias("note"))
        )
    assert read_notes(outputs.snapshot("table")) == ["first"]
    assert read_notes(table.replace(make_dated_df(spark, (MONDAY, 1, "second")))) == [
        "second"
    ]
    assert table.superseded() == [outputs.path("table/version=1")]


def test_reading_missing_snapshot_raises(outputs):
    with pytest.raises(FileNotFoundError):
        outputs.snapshot("absent", "json", "x int").read()


def test_history_replaces_only_given_partitions_without_deleting_files(spark, outputs):
    history = outputs.history("table", "day")
    history.replace_partitions(
        make_dated_df(spark, (MONDAY, 1, "a"), (TUESDAY, 2, "b"), (TUESDAY, 3, "c"))
    )
    initial_files = list_files(outputs.root)
    assert read_notes(
        history.upsert(
            make_dated_df(spark, (TUESDAY, 3, "d"), (TUESDAY, 4, "e")), ["id"]
        )
    ) == ["a", "b", "d", "e"]
    assert read_notes(
        history.replace_partitions(make_dated_df(spark, (TUESDAY, 9, "f")))
    ) == ["a", "f"]
    assert read_notes(outputs.history("table", "day")) == ["a", "f"]
    assert initial_files < list_files(outputs.root)
    assert history.superseded() == [
        outputs.path(f"table/version={n}/day={TUESDAY}") for n in (1, 2)
    ]


def test_version_without_success_marker_is_ignored(spark, outputs):
    history = outputs.history("table", "day").replace_partitions(
        make_dated_df(spark, (MONDAY, 1, "whole"))
    )
    writer = make_dated_df(spark, (MONDAY, 1, "torn")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.partitionBy("day").parquet(f"{history.path}/version=2")
    assert (
        read_notes(history)
        == read_notes(outputs.journal("table", ["id"], "day"))
        == ["whole"]
    )


@pytest.mark.parametrize("date_column", ["day", None])
def test_append_new_skips_existing_keys(spark, outputs, date_column):
    for rows in (
        [],
        [(MONDAY, 1, "a")],
        [(MONDAY, 1, "again"), (TUESDAY, 2, "b")],
        [(TUESDAY, 2, "again")],
    ):
        outputs.journal("table", ["id"], date_column).append_new(
            make_dated_df(spark, *rows)
        )
    assert read_notes(outputs.journal("table", ["id"], date_column)) == ["a", "b"]


def test_append_new_prunes_unrelated_date_partitions(spark, outputs):
    table = outputs.journal("table", ["id"], "day").append_new(
        make_dated_df(spark, (MONDAY, 1, "a"), (TUESDAY, 2, "b"))
    )
    for file in Path(table.path).glob(f"*/day={MONDAY}/*.parquet"):
        file.write_text("made-up damage: reading this file would fail")
    table.append_new(make_dated_df(spark, (TUESDAY, 2, "again"), (TUESDAY, 3, "c")))
    assert [
        row.note for row in spark.read.parquet(f"{table.path}/version=2").collect()
    ] == ["c"]


def test_upsert_table_returns_latest_row_per_key(spark, outputs):
    table = outputs.ledger("table", ["id"], "day", make_dated_df(spark).schema)
    assert read_notes(table) == []
    table.record(
        make_dated_df(spark, (MONDAY, 1, "a"), (TUESDAY, 2, "b"), (TUESDAY, 3, "c"))
    )
    assert read_notes(
        table.record(make_dated_df(spark)).record(
            make_dated_df(spark, (TUESDAY, 2, "d"))
        )
    ) == ["a", "c", "d"]
    assert table.read_keys_of(
        make_dated_df(spark, (TUESDAY, 2, ""), (TUESDAY, 9, ""))
    ).collect() == [(TUESDAY, 2, "d")]


def test_outputs_default_to_shared_dir(spark):
    assert Outputs(spark).root.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert Outputs(spark).root != Outputs(spark).root


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)
