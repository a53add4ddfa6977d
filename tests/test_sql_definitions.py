"""Compare every report, job and stream that has a SQL definition against that SQL on four datasets."""

import importlib
import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from plumbline.catalog import catalog
from tests.support import as_if_large, assert_same_rows, run_sql, settings

QUERIES = catalog()


def _collect_definitions() -> dict[str, str]:
    definitions = {}
    for name, query_fn in QUERIES.items():
        sql_module = f"{query_fn.__module__}_sql"
        if importlib.util.find_spec(sql_module) and (
            sql := getattr(importlib.import_module(sql_module), name.upper(), None)
        ):
            definitions[name] = sql
    return definitions


DEFINITIONS = _collect_definitions()


@pytest.fixture(scope="module", params=["sample", "dirty", "degenerate", "empty"])
def results(request, spark) -> tuple[str, dict[str, Future]]:
    """Run the selected queries concurrently, since each is too small to saturate the machine."""
    data_dir = request.getfixturevalue(request.param)
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    conf_overrides = {
        "dirty": as_if_large(spark),
        "degenerate": settings(
            spark, {"spark.sql.session.timeZone": "America/St_Johns"}
        ),
    }

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with conf_overrides.get(request.param, nullcontext()), ThreadPoolExecutor(
        6
    ) as pool:
        return data_dir, {
            name: pool.submit(run_query, name) for name in sorted(query_names)
        }


@pytest.mark.parametrize("name", DEFINITIONS)
def test_result_matches_sql_definition(results, name):
    data_dir, futures = results
    assert_same_rows(futures[name].result(), run_sql(DEFINITIONS[name], data_dir))
