import pytest

from plumbline.catalog import catalog
from plumbline.cli import main
from plumbline.jobs.checks_sql import MONITOR_STATUS
from plumbline.jobs.files import ingest_service_files, monitor_files
from plumbline.plans.shared_sql import FEATURE_LIST
from tests.support import assert_same_rows, run_sql


def test_help_lists_all_catalog_entries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(catalog()) <= set(capsys.readouterr().out.split())


def test_job_accepts_parameters_as_cli_options(spark, dirty, outputs, capsys):
    main(
        [
            "daily_monitor_run",
            "--data-dir",
            dirty,
            "--output-dir",
            outputs.root,
            "--day",
            "2025-01-01",
        ]
    )
    assert capsys.readouterr().out.count("|2025-01-01|") == 7
    assert outputs.snapshot("daily_summaries/2025-01-01").exists()


def test_status_from_csv_exports_matches_source_tables(spark, sample, tmp_path):
    export_queries = {
        "baseline": f'SELECT {FEATURE_LIST}, prob, defaulted AS "default" FROM baseline_scores ORDER BY row_id',
        "current": f"SELECT {FEATURE_LIST}, prob FROM prediction_log ORDER BY logged_at, prediction_id",
    }
    options = ["--label", "default", "--save-to", str(tmp_path / "status")]
    for side, query in export_queries.items():
        run_sql(query, sample).to_pandas().to_csv(tmp_path / f"{side}.csv", index=False)
        options += [f"--{side}-csv", str(tmp_path / f"{side}.csv")]

    main(["check_csv_files", *options])

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "status")), run_sql(MONITOR_STATUS, sample)
    )


def test_matches_csv_columns_by_header_and_ingests_logs_incrementally(
    spark, tmp_path, outputs
):
    # These records and log lines are synthetic.
    line = "45,150000.0,3,80000.0,5000.0,2,0.7841,2024-10-31T23:59:59"
    files = {
        "baseline.csv": f"default,prob,{FEATURE_LIST}\n1,0.8,45,150000,3,80000,5000,2\n0,0.1,,,,,,\n".replace(
            " ", ""
        ),
        "short.csv": "age,prob\n45,0.5\n",
        "logs/a b+.log": f"{line}\r\ntorn,\n{line}\n",
    }
    (tmp_path / "logs").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    baseline_csv, missing_columns_csv, log_file = (tmp_path / name for name in files)
    with pytest.raises(ValueError, match="limit_bal"):
        monitor_files(spark, str(baseline_csv), str(missing_columns_csv))
    ingest_service_files(spark, str(log_file.parent), outputs.path("service"))
    log_file.write_text(f"{log_file.read_text()}{line}\n")

    summary = monitor_files(
        spark,
        str(baseline_csv),
        service_logs=str(log_file.parent),
        output_dir=outputs.root,
    ).first()

    assert summary[:4] == ("service", 3, False, 0)
    loaded_df, rejected_df = (
        outputs.journal(f"service/{name}", []).read()
        for name in ("service_log", "rejected_lines")
    )
    assert sorted(row.line_no for row in loaded_df.collect()) == [1, 3, 4]
    assert rejected_df.collect() == [(f"file:{log_file}", 2, "torn,")]
