"""Invoice rating on small built tables: boundary cases of the charge rules."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratewise.operators import rating

PLANS = (
    "plan_key int, plan_id string, plan_name string, contract_in_months int, monthly_charges_dollars double, "
    "calls_text string, internet_speed_mbps string, data_limit_gb string, data_outside_allowance_per_mb double, "
    "roam_data_charges_per_mb double, roam_call_charges_per_min double, roam_text_charges double, "
    "international_call_charge_per_min double, international_text_charge double"
)
SUBS = ("customer_id bigint, customer_name string, device_id bigint, phone_number bigint, email string, plan int, "
        "contract_start_dt date")
EVENTS = "device_id bigint, event_type string, minutes decimal(7,2), bytes_transferred decimal(12,0), event_ts timestamp"
MB = 1048576


@pytest.fixture()
def plans(spark):
    rows = [
        (1, "P1", "Ten GB", 12, 20.0, "UNLIMITED", "50", "10", 0.002, 0.004, 0.9, 0.25, 0.55, 0.15),
        (4, "P4", "Unlimited", 24, 50.0, "UNLIMITED", None, "UNLIMITED", 0.002, 0.004, 0.9, 0.25, 0.55, 0.15),
    ]
    return spark.createDataFrame(rows, PLANS)


def _subs(spark, rows):
    return spark.createDataFrame(rows, SUBS)


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


def _dec(x):
    return None if x is None else Decimal(str(x))


def test_documented_example_bill(spark, plans):
    # Made-up subscriber for the test.
    # Plan 1 with 10,740 MB local, 4 roaming minutes (two calls of 1.1 min) and 2 international texts.
    subs = _subs(spark, [(1, "A", 100, 555, "a@example.com", 1, date(2024, 1, 1))])
    ev = _events(spark, [
        (100, "data_local", _dec(0), _dec(10740 * MB), datetime(2024, 3, 5)),
        (100, "call_mins_roaming", _dec("1.1"), _dec(0), datetime(2024, 3, 6)),
        (100, "call_mins_roaming", _dec("1.1"), _dec(0), datetime(2024, 3, 7)),
        (100, "texts_international", _dec(0), _dec(0), datetime(2024, 3, 8)),
        (100, "texts_international", _dec(0), _dec(0), datetime(2024, 3, 9)),
    ])
    inv = rating.invoices(subs, plans, ev).collect()
    assert len(inv) == 1
    row = inv[0]
    assert row["call_mins_roaming"] == 4
    assert row["data_charges_outside_allowance"] == Decimal("1.00")
    assert row["roaming_call_charges"] == Decimal("3.60")
    assert row["international_text_charges"] == Decimal("0.30")
    assert row["total_charges"] == Decimal("24.90")
    assert row["event_count"] == 5


@pytest.mark.parametrize("mb,plan,expected", [(10240, 1, "0.00"), (10740, 1, "1.00"), (99999, 4, "0.00")])
def test_overage_threshold(spark, plans, mb, plan, expected):
    subs = _subs(spark, [(1, "A", 100, 555, None, plan, date(2024, 1, 1))])
    ev = _events(spark, [(100, "data_local", _dec(0), _dec(mb * MB), datetime(2024, 3, 5))])
    row = rating.invoices(subs, plans, ev).first()
    assert row["data_charges_outside_allowance"] == Decimal(expected)


def test_contract_start_and_duplicates_and_unknowns(spark, plans):
    subs = _subs(spark, [
        (1, "A", 100, 555, None, 1, date(2024, 3, 1)),
        (2, "B", 100, 556, None, 1, date(2020, 1, 1)),   # shares device 100: dropped, 1 is lower
        (3, "C", 300, 555, None, 1, date(2020, 1, 1)),   # shares phone 555: dropped
        (4, "D", 400, 557, None, None, date(2020, 1, 1)),  # no plan
        (5, "E", 500, 558, None, 9, date(2020, 1, 1)),   # plan not on the card
    ])
    ev = _events(spark, [
        (100, "texts_roaming", _dec(0), _dec(0), datetime(2024, 3, 1, 0, 0, 0)),
        (100, "texts_roaming", _dec(0), _dec(0), datetime(2024, 2, 29, 23, 59, 59)),
        (100, "texts_roaming", _dec(0), _dec(0), datetime(2024, 3, 1, 0, 0, 0)),  # exact copy
        (100, None, None, None, datetime(2024, 3, 2)),
        (100, "voicemail_deposit", _dec(0), _dec(0), datetime(2024, 3, 3)),
        (100, "call_mins_roaming", None, _dec(0), datetime(2024, 3, 4)),
        (300, "texts_roaming", _dec(0), _dec(0), datetime(2024, 3, 1)),
        (400, "texts_roaming", _dec(0), _dec(0), datetime(2024, 3, 1)),
        (500, "texts_roaming", _dec(0), _dec(0), datetime(2024, 3, 1)),
        (999, "texts_roaming", _dec(0), _dec(0), datetime(2024, 3, 1)),
    ])
    rows = rating.invoices(subs, plans, ev).collect()
    assert [(r["customer_id"], r["event_month"]) for r in rows] == [(1, "2024-03")]
    row = rows[0]
    assert row["texts_roaming"] == 1
    assert row["event_count"] == 4
    assert row["call_mins_roaming"] == 0
    assert row["roaming_text_charges"] == Decimal("0.25")


def test_month_without_events_has_no_invoice(spark, plans):
    subs = _subs(spark, [(1, "A", 100, 555, None, 1, date(2024, 1, 1))])
    ev = _events(spark, [
        (100, "texts_roaming", _dec(0), _dec(0), datetime(2024, 1, 31, 23, 59, 59)),
        (100, "texts_roaming", _dec(0), _dec(0), datetime(2024, 3, 1)),
    ])
    months = sorted(r["event_month"] for r in rating.invoices(subs, plans, ev).collect())
    assert months == ["2024-01", "2024-03"]


def test_megabytes_round_half_up_to_three_places(spark, plans):
    subs = _subs(spark, [(1, "A", 100, 555, None, 1, date(2024, 1, 1))])
    # 0.0005 MB exactly is 524.288 bytes; 525 bytes is just above half a thousandth.
    ev = _events(spark, [(100, "data_roaming", _dec(0), _dec(525), datetime(2024, 1, 5)),
                         (100, "data_local", _dec(0), _dec(524), datetime(2024, 1, 5))])
    row = rating.invoices(subs, plans, ev).first()
    assert row["data_roaming_mb"] == Decimal("0.001")
    assert row["data_local_mb"] == Decimal("0.000")


def test_rates_keep_their_tenth_place(spark):
    usage = spark.range(1).selectExpr(
        "cast(0 as decimal(18,3)) data_local_mb", "cast(0 as decimal(18,3)) data_roaming_mb", "1L call_mins_roaming",
        "1L texts_roaming", "1L call_mins_international", "1L texts_international")
    rates = {c: F.lit("0.0049999999").cast(rating.RATE_TYPE) for c in rating.PLAN_RATE_COLUMNS}
    charges = rating.charges_for(rates, F.lit("1").cast(rating.LIMIT_TYPE))
    assert set(usage.select(*charges.values()).first()) == {0}
