import pytest

from tests.duck import compare, run_duckdb
from tests.oracle_cases import CASES


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, sf001, name):
    job, statement = CASES[name]
    got = [r.asDict() for r in job(spark, sf001).collect()]
    expected = run_duckdb(sf001, statement)
    compare(got, expected)
