"""Physical plans keep the properties the jobs rely on at scale."""

import datetime as dt
import os

import pytest

from gravida.operators import cleaning, reports, worklists
from gravida.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    return lambda name: read_table(spark, root, name)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(tables):
    text = plan(worklists.overdue_appointments(tables("appointments"), tables("mothers"),
                                               dt.date(2025, 1, 1)))
    assert "EqualTo(status,Scheduled)" in text
    assert "reminder_sent" not in text  # pruned: the worklist never reads it


def test_visits_are_counted_per_mother_before_the_join(tables):
    text = plan(reports.village_attendance(tables("appointments"), tables("mothers"),
                                           dt.date(2025, 1, 1)))
    join = min(i for i in (text.find("SortMergeJoin"), text.find("BroadcastHashJoin")) if i >= 0)
    per_mother = text.find("HashAggregate(keys=[mother_id")
    assert per_mother > join  # printed below the join: it runs first


def test_no_cross_products(tables):
    for df in (cleaning.clean_cohort(tables("cohort_raw")),
               reports.dashboard_kpis(tables("mothers"), tables("appointments"))):
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_orphan_search_does_not_shuffle_fact_tables(tables):
    text = plan(reports.registry_orphans(tables("mothers"), tables("vhws"), tables("appointments"),
                                         tables("follow_ups"), tables("notifications")))
    assert text.count("LeftSemi") == 5 and "BroadcastHashJoin" in text
