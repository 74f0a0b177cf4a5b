"""Validate each catalog query against SQL, a brute-force reference or its stated tolerance."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import tolerances
from tests.brute_force import Expected
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, rows, settings, to_tuples
from tickwarden.queries import sql
from tickwarden.queries.catalog import QUERIES

SETTINGS = {
    "sample": {},
    "odd rows": CLUSTER_LIKE_CONF | {"spark.sql.session.timeZone": "America/St_Johns"},
}


def check_query(spark, name, folder):
    result_df = QUERIES[name](spark, str(folder))
    expected = Expected(folder)
    if name in sql.names():
        sql_result = expected.run_sql(name)
        assert result_df.columns == sql_result.column_names
        assert_same_rows(rows(result_df), to_tuples(sql_result))
    elif hasattr(expected, name):
        assert_same_rows(rows(result_df), list(getattr(expected, name)()))
    else:
        getattr(tolerances, name)(expected, rows(result_df))


@pytest.fixture(scope="module")
def checks(request, spark, data_root, awkward_dir):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""
    data_dirs = {"sample": data_root / "sf0.01", "odd rows": awkward_dir}

    def run_check(tables, name):
        session = spark.newSession()
        with settings(session, SETTINGS[tables]):
            check_query(session, name, data_dirs[tables])

    cases = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {case.name: pool.submit(run_check, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", SETTINGS)
def test_query(request, checks, tables, name):
    checks[request.node.name].result()
