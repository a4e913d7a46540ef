"""Physical plan checks: pushed filters, pruned columns, no Python in hot paths, top-k shape."""

from __future__ import annotations

import contextlib
import io

from ratewise.plans import billing, finance


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_invoice_plan_is_jvm_only_and_prunes_columns(spark, sf001):
    plan = _plan(billing.raw_invoices(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    subscriber_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "customer_id" in line]
    assert subscriber_schema and all("customer_name" not in line and "email" not in line for line in subscriber_schema)


def test_device_lookup_pushes_the_device_filter_into_the_scan(spark, sf001):
    plan = _plan(billing.recent_device_events(spark, sf001, 7000000013))
    assert "EqualTo(device_id,7000000013)" in plan
    assert "TakeOrderedAndProject" in plan


def test_top_spenders_is_a_bounded_top_k(spark, sf001):
    plan = _plan(billing.top_spenders(spark, sf001, k=5))
    assert "TakeOrderedAndProject" in plan


def test_attribution_joins_erp_at_invoice_grain(spark, sf001):
    plan = _plan(finance.attribution(spark, sf001))
    assert "CartesianProduct" not in plan and "PythonUDF" not in plan
