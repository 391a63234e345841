"""Check that every query with reference SQL returns the same rows as that SQL does in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from snowtrawl.queries.catalog import all_queries
from tests.odd_tables import EdgeCaseTables
from tests.support import run_duckdb, write_landed

QUERIES = {name: query for name, query in all_queries().items() if query.sql}

# Each query runs in its own session. For the edge-case ("odd") dataset, the session starts in a different
# time zone and disables broadcast joins, so all tables are treated as large and hot keys are salted.
SETTINGS = {
    "sample": {},
    "odd": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    },
    "empty": {},
}


@pytest.fixture(scope="module")
def folders(spark, sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "odd": write_landed(
            tmp_path_factory.mktemp("odd"), EdgeCaseTables(seed=1).build()
        ),
        "empty": write_landed(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Run the selected cases in a thread pool, since a single small query leaves most cores idle."""

    def run_query(name: str, data: str) -> pa.Table:
        session = spark.newSession()
        for key, value in SETTINGS[data].items():
            session.conf.set(key, value)
        return QUERIES[name].run(session, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", SETTINGS)
def test_query_matches_reference_sql(name, data, folders, results):
    expected = run_duckdb(folders[data], QUERIES[name].sql)
    actual = results[name, data].result().select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    assert actual.num_rows > 0 or data == "empty"

    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (column, "ascending")
        for column in expected.column_names
        if column not in float_columns
    ]
    actual, expected = (
        actual.sort_by(sort_keys).to_pydict(),
        expected.sort_by(sort_keys).to_pydict(),
    )
    for column in float_columns:
        expected[column] = [
            value and pytest.approx(value, rel=1e-9, abs=0)
            for value in expected[column]
        ]
    for column, expected_values in expected.items():
        assert actual[column] == expected_values, column
