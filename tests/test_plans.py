"""Plan shape: scans are pruned, no Python in the hot paths, no cartesian products."""

from __future__ import annotations

import pytest

from marketlens.plans import events, gateway, kpi, questions, topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [kpi.compute_daily_metrics, kpi.review_line_facts, questions.top_categories_by_gmv,
                                 questions.repurchase_rate, questions.customer_churn, events.derive_events,
                                 gateway.request_key_attribution, topics.review_dead_letters_frame,
                                 kpi.kpi_quality_rules, kpi.daily_category_sales, gateway.usage_by_period,
                                 gateway.latency_percentiles, gateway.repeated_questions,
                                 topics.order_delivery_check])
def test_no_python_and_no_cartesian(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{node} in plan of {job.__name__}"


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(kpi.compute_daily_metrics(spark, small_dir))
    assert "order_lines.parquet" in plan
    lines_scan = [line for line in plan.splitlines() if "order_lines.parquet" in line][0]
    assert "freight_value" not in lines_scan and "shipping_limit_date" not in lines_scan
    assert "PushedFilters: [IsNotNull(order_id)" in lines_scan


def test_top_k_is_distributed(spark, small_dir):
    plan = _plan(questions.first_commented_reviews(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_head_sample_limits_groups_before_the_shuffle(spark, small_dir):
    plan = _plan(topics.topic_head_sample(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_quality_rules_use_no_global_window(spark, small_dir):
    plan = _plan(kpi.kpi_quality_rules(spark, small_dir))
    assert "Window" not in plan and "SinglePartition" not in plan


def test_order_sales_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(kpi.daily_category_sales(spark, small_dir))
    lines_scan = [line for line in plan.splitlines() if "order_lines.parquet" in line][0]
    assert "seller_id" not in lines_scan and "shipping_limit_date" not in lines_scan
    orders_scan = [line for line in plan.splitlines() if "shop_orders.parquet" in line][0]
    assert "customer_id" not in orders_scan and "order_status" not in orders_scan
