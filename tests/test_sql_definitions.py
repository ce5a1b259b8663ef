"""Test that each report with an SQL definition matches DuckDB's result and avoids expensive physical operators."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from loanweave.plans.exploration import (
    applications,
    behaviour,
    report,
    risk_drivers,
    tables,
)
from loanweave.plans.preparation import steps
from loanweave.plans.scoring import explanations, predictions
from loanweave.plans.sql_definitions import load_sql_definitions
from tests.support import assert_same_table, get_physical_plan, run_sql

SQL = load_sql_definitions()
MODULES = (
    *(applications, behaviour, report, risk_drivers, tables),
    *(explanations, predictions),
)
REPORTS = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if name in SQL and function.__module__ == module.__name__
}


@pytest.fixture(scope="module")
def outcomes(spark, untidy_dir, request):
    """Return a future of (physical plan, actual, expected) per selected report, run concurrently to save time."""

    def run_report(name):
        report_df = REPORTS[name](spark, untidy_dir)
        return (
            get_physical_plan(report_df),
            report_df.toArrow(),
            run_sql(SQL[name], untidy_dir),
        )

    report_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_report, name) for name in report_names}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_definition(outcomes, name):
    plan, actual, expected = outcomes[name].result()
    assert not [
        op
        for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if op in plan
    ]
    assert_same_table(actual, expected)
