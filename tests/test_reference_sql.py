"""Every report with a DuckDB statement returns exactly that statement's rows."""

import pytest

from landfall.plans import find_report, reference_sql, reference_sql_names
from tests.compare import assert_same


@pytest.mark.parametrize("name", reference_sql_names())
def test_report_matches_reference_sql_sf0001(spark, sf0001, name):
    assert_same(find_report(name)(spark, sf0001), sf0001, reference_sql(name))


@pytest.mark.parametrize("name", reference_sql_names())
def test_report_matches_reference_sql_sf001(spark, sf001, name):
    assert_same(find_report(name)(spark, sf001), sf001, reference_sql(name))
