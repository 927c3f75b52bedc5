"""Check that each job with reference SQL matches it on sample, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from custometry.cli import find_jobs
from custometry.execution import create_local_df
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql

JOBS = find_jobs()
SESSION_FIXTURES = {"sample": "spark", "hostile": "strained", "empty": "spark"}

# An average of doubles on a rounding boundary can round either way, so allow one unit in the last decimal place.
ROUNDING_TOLERANCES = {
    "price_volume_drift_check": {"unit_price": 1.01e-6, "price_ratio": 1.01e-4},
    "hourly_unit_price_series": {
        "unit_price": 1.01e-6,
        "price_ratio_vs_prev_hour": 1.01e-4,
    },
}


def _find_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


REFERENCE_SQL = {name: sql for name in JOBS if (sql := _find_reference_sql(name))}


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected test cases concurrently, since a single case leaves most cores idle."""

    def compare(name, session, data_dir):
        assert_matches_sql(
            JOBS[name](session, data_dir),
            data_dir,
            REFERENCE_SQL[name],
            ROUNDING_TOLERANCES.get(name),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(
            compare, name, get_fixture(SESSION_FIXTURES[tables]), get_fixture(tables)
        )
        for name, tables in ((case["name"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSION_FIXTURES)
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_every_reference_query_returns_rows_on_sample_data(sample):
    assert [
        name
        for name, sql in REFERENCE_SQL.items()
        if not run_sql(sample, sql).fetchone()
    ] == []


@pytest.mark.parametrize(
    "wrong",
    [
        [(1, 0.5)],
        [(1, 0.5), (2, 0.0)],
        [(1, 0.500001), (2, None)],
        [(1, 0.5), (3, None)],
    ],
)
def test_assert_rows_equal_detects_mismatch(spark, wrong):
    df = create_local_df(spark, [(2, None), (1, 0.5)], "key int, value double")
    assert_rows_equal(df, [(1, 0.5), (2, None)])
    with pytest.raises(AssertionError):
        assert_rows_equal(df, wrong)
