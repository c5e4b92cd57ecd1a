"""Physical plans: filters reach the Parquet scans, columns are pruned,
small lookups are broadcast, and Python runs only where it must."""

from __future__ import annotations

import pytest

from stockflow.operators import consumption as C
from stockflow.plans import browse, consumption, dashboards, maintenance, quality
from stockflow.plans import imports as I


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_filter_is_pushed_and_columns_pruned(spark, sf001):
    plan = _plan(dashboards.issues_kpis(spark, sf001))
    assert "EqualTo(codigo,6-06-00017)" in plan
    assert "aclaracion" not in plan and "nombre" not in plan


def test_analysis_scope_is_pushed(spark, sf001):
    plan = _plan(C.mtbo_by_item(consumption.scoped_issues(spark, sf001)))
    assert "StringStartsWith(codigo,6-06-)" in plan
    assert "EqualTo(gerencia,GERENCIA DE OPERACION" in plan


def test_maintenance_lookups_are_broadcast(spark, sf001):
    jobs = maintenance.unplanned_work_orders(spark, sf001)
    jobs.collect()
    # Spark settles on broadcasts once it has measured the lookups.
    plan = _plan(jobs).partition("== Initial Plan ==")[0]
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [browse.list_ledger, browse.sort_columns])
def test_ledger_is_not_sorted_in_one_task(spark, sf001, job):
    for line in _plan(job(spark, sf001)).split("\n"):
        assert "SinglePartition" not in line or "cantidad" not in line


@pytest.mark.parametrize("job", [
                                 consumption.annual_demand_report])
def test_demand_reads_the_ledger_once(spark, sf001, job, monkeypatch):
    readings = []
    scan = C.dated
    monkeypatch.setattr(C, "dated", lambda rows: readings.append(1) or scan(rows))
    job(spark, sf001)
    assert len(readings) == 1


@pytest.mark.parametrize("job", [
    dashboards.unified_kpis, browse.report_labels,
    maintenance.unplanned_counts_by_line_system,
    quality.ledger_quality_report, consumption.issue_gaps,
])
def test_no_python_in_analyses(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_python_only_in_issue_cleaning(spark, sf001):
    assert "ArrowEvalPython" in _plan(I.staged_issues(spark, sf001))
    from stockflow.sources import sheets
    from stockflow.schemas import RECEIPTS
    receipts = sheets.stage_exports(sheets.read_sheet_rows(spark, sf001), RECEIPTS)
    assert "ArrowEvalPython" not in _plan(receipts)


def test_gaps_need_no_window_over_rows(spark, sf001):
    plan = _plan(consumption.issue_gaps(spark, sf001))
    # The only window runs over (code, day) pairs, after their aggregate.
    assert plan.count("Window [lag(") == 1
    assert "HashAggregate(keys=[codigo" in plan
