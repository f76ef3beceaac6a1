"""Check that every query with equivalent SQL returns exactly the same result as that SQL."""

import pytest

from replaylake.jobs import all_jobs
from replaylake.plain_sql import get_equivalent_sql
from replaylake.session import temporary_settings
from tests.support.background import run_cases
from tests.support.compare import to_multiset, run_sql
from tests.support.settings import CLUSTER_LIKE_SETTINGS

QUERIES = [query for query in all_jobs().values() if get_equivalent_sql(query)]
SETTINGS = {"sample_site": {}, "awkward_site": CLUSTER_LIKE_SETTINGS}


@pytest.fixture(scope="module", params=SETTINGS)
def site_and_results(request, spark):
    site = request.getfixturevalue(request.param)

    def run_query(query):
        session = spark.newSession()
        with temporary_settings(session, SETTINGS[request.param]):
            return query(session, site).toArrow()

    return site, run_cases(request, "query", run_query)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_equivalent_sql(site_and_results, query):
    site, results = site_and_results
    actual = results[query].result()
    expected = run_sql(site, get_equivalent_sql(query))
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert actual.num_rows > 0
