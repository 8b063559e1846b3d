"""Queries against the reference SQL over the landed test tables."""

from __future__ import annotations

import pytest

from leadspark import jobs
from leadspark.oracles import ORACLE_SQL

from oracle_compare import assert_same


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql_tiny(spark, tiny, name):
    assert_same(getattr(jobs, name)(spark, tiny), tiny, ORACLE_SQL[name])


def test_speed_to_lead_matches_reference_sql_small(spark, small):
    assert_same(jobs.speed_to_lead(spark, small), small, ORACLE_SQL["speed_to_lead"])


def test_speed_to_lead_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(jobs.speed_to_lead(spark, odd), odd, ORACLE_SQL["speed_to_lead"])


def test_calendar_days_matches_reference_sql_small(spark, small):
    assert_same(jobs.calendar_days(spark, small), small, ORACLE_SQL["calendar_days"])
