"""Physical plans: no per-row Python, top-k without a global sort, aggregation before dimension joins."""

import pytest

from dispensary import queries


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", [
    "store_revenue_rank", "monthly_sales_trend", "top_categories", "payment_mix", "top_drugs",
    "insurer_rank", "stockout_by_region", "reorder_alerts",
    "store_scorecard", "orphan_references", "issue_code_counts", "validate_sales",
    "sale_total_reconciliation",
])
def test_no_python_in_plan(spark, sf_tiny, capsys, name):
    plan = _plan(getattr(queries, name)(spark, sf_tiny), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_sales_are_aggregated_before_the_store_join(spark, sf_tiny, capsys):
    plan = _plan(queries.store_revenue_rank(spark, sf_tiny), capsys)
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]


def test_refill_gaps_put_only_ends_of_days_in_one_task_per_group(spark, sf_tiny, capsys):
    plan = _plan(queries.refill_gap_analysis(spark, sf_tiny), capsys)
    lines = [line for line in plan.splitlines() if "Window [" in line or "Filter (isnull(" in line]
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    whole_groups = [i for i, line in enumerate(lines) if "Window [" in line and "_period" not in line]
    assert len(whole_groups) == 1
    # Below that window, only rows that open or close a day are left.
    assert " OR " in lines[whole_groups[0] + 1]


def test_staged_rows_are_not_shuffled_for_their_keys(spark, sf_tiny, capsys):
    """Rows with a key of their own go from the scan into the payment totals, with the columns these need."""
    plan = _plan(queries.payment_mix(spark, sf_tiny), capsys)
    alone = plan[plan.index("Union"):plan.index("BroadcastExchange")]
    assert "Exchange" not in alone and "Sort" not in alone and "FileScan" in alone and "cashier_id" not in alone
