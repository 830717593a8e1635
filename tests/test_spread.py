"""Steps per location or day use more tasks for more rows, so that each task's memory stays the same."""

import re

import pytest

from panelkit.operators import spread
from panelkit.plans import coverage, policy, totals, vaccination
from panelkit.sources.feeds import feeds
from tests.compare import data_dir


def distinct_reports(spark, src):
    return vaccination.build_distinct_reports(feeds(spark, src).vaccination_daily)


QUERIES = [
    (totals.daily_doses_from_totals, "vaccination_daily", 1),
    (totals.repair_cumulative_doses, "vaccination_daily", 1),
    (vaccination.reporting_gaps, "vaccination_daily", 1),
    (vaccination.latest_vaccination_status, "vaccination_daily", 1),
    (vaccination.location_hierarchy, "vaccination_daily", 1),
    (vaccination.interpolate_cumulative_doses_all_locations, "vaccination_daily", 1),
    (coverage.national_vaccination_rollup, "vaccination_daily", 1),
    (vaccination.subnational_weekly_doses, "vaccination_daily", 1),
    (vaccination.subnational_vaccination_panel, "vaccination_daily", 1),
    (distinct_reports, "vaccination_daily", 1),
    (policy.policy_days_at_level, "policy_daily", 6),
]


@pytest.mark.parametrize("query,feed,rows_each", QUERIES, ids=lambda x: getattr(x, "__name__", None))
def test_tasks_follow_the_rows(spark, monkeypatch, capsys, query, feed, rows_each):
    src = data_dir("sf0.001")
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 100)
    wanted = -(-spark.read.parquet(f"{src}/{feed}.parquet").count() * rows_each // 100)
    query(spark, src).explain()
    dealt = [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)]
    assert set(dealt) == {wanted} and wanted > 8
