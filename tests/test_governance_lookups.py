"""Governance policy resolution, tag upkeep, id parsing and governed outputs."""

from __future__ import annotations

from datetime import datetime

from ratewise.functions.ids import parse_whole_id_literal
from ratewise.operators import canonical, governance, lookups

ASSETS = "catalog_name string, schema_name string, table_name string"


def test_effective_policy_takes_first_level_with_any_tag(spark):
    assets = spark.createDataFrame([("c", "s", "invoice"), ("c", "s", "customers"), ("c", "t", "other")], ASSETS)
    tags = spark.createDataFrame([
        ("c", "s", "invoice", "gov.pii.level", "high", datetime(2024, 1, 1)),
        ("c", "s", "", "gov.identity.mode", "required", datetime(2024, 1, 1)),
        ("c", "s", "", "gov.audit.required", "true", datetime(2024, 1, 1)),
        ("c", "s", "", "gov.write.policy", "blocked", datetime(2024, 1, 1)),
        ("c", "", "", "gov.data.classification", "confidential", datetime(2024, 1, 1)),
    ], governance.TAG_SCHEMA)
    rows = {r["table_name"]: r for r in governance.effective_policy(assets, tags).collect()}
    inv = rows["invoice"]
    assert (inv["pii_level"], inv["identity_mode"], inv["audit_required"], inv["write_policy"]) == (
        "high", "none", False, "user_confirmed")
    assert inv["policy_source"] == "object"
    cust = rows["customers"]
    assert (cust["identity_mode"], cust["audit_required"], cust["write_policy"], cust["policy_source"]) == (
        "required", True, "blocked", "schema")
    assert rows["other"]["data_classification"] == "confidential" and rows["other"]["policy_source"] == "catalog"


def test_apply_tags_later_value_wins_and_coverage(spark):
    assets = spark.createDataFrame([("c", "s", "a"), ("c", "s", "b")], ASSETS)
    empty = spark.createDataFrame([], governance.TAG_SCHEMA)
    t1 = governance.apply_tags(empty, assets, {"gov.pii.level": "low", "gov.identity.mode": "none"},
                               datetime(2024, 1, 1))
    t2 = governance.apply_tags(t1, assets, {"gov.pii.level": "high", "gov.audit.required": "true"},
                               datetime(2024, 2, 1), tables=["a"])
    rows = {(r["table_name"], r["tag_name"]): r["tag_value"] for r in t2.collect()}
    assert rows[("a", "gov.pii.level")] == "high" and rows[("b", "gov.pii.level")] == "low"
    coverage = {r["table_name"]: list(r["missing_tags"]) for r in governance.tag_coverage(assets, t2).collect()}
    assert coverage == {"b": ["gov.audit.required"]}
    snap = governance.export_tags(t2, datetime(2024, 3, 1))
    assert snap.count() == t2.count()


def test_whole_number_ids():
    assert parse_whole_id_literal(" 42 ") == 42
    for bad in ["abc", "7.6", "", None, "1e3"]:
        assert parse_whole_id_literal(bad) is None


def test_lookup_requests_match_only_whole_numbers(spark):
    # Made-up subscribers for the test.
    subs = spark.createDataFrame(
        [(7, "Made Up Name", 70, 555, "x@example.com", 1, None), (8, "Other", 80, 556, None, 2, None)],
        "customer_id bigint, customer_name string, device_id bigint, phone_number bigint, email string, "
        "plan int, contract_start_dt date")
    reqs = spark.createDataFrame([("7",), (" 7 ",), ("7",), ("7.6",), ("abc",), ("",), ("9",)], "request string")
    rows = lookups.customer_lookup(reqs, subs).collect()
    assert sorted(r["request"] for r in rows) == [" 7 ", "7"]
    assert not {"customer_name", "phone_number", "email"} & set(lookups.customer_lookup(reqs, subs).columns)


def test_governed_view_redacts_only_under_policy(spark):
    # A made-up subscriber for the test.
    subs = spark.createDataFrame([(7, "Made Up Name", 70, 555, None, 1, None)],
                                 "customer_id bigint, customer_name string, device_id bigint, phone_number bigint, "
                                 "email string, plan int, contract_start_dt date")
    profile = canonical.canonical_customer_profile(subs)
    assert canonical.governed_view(profile).columns == ["customer_id", "product_identifier", "plan_key", "start_date"]
    assert canonical.governed_view(profile, "preferred", "high").columns == profile.columns
    assert profile.first()["account_identifier"] == "555"


def test_every_domain_mapping_yields_one_summary_schema(spark):
    from decimal import Decimal

    from dataclasses import replace

    # A made-up domain that names every column its own way.
    parking = replace(canonical.TELECOM, name="parking", customer_id="driver", event_month="month", plan_name="permit",
                      base_charge="permit_fee", total_charges="due",
                      charge_categories=("day", "night", "event", "fine", "towing", "card"))
    shapes = set()
    for mapping in (canonical.TELECOM, parking):
        cols = [mapping.customer_id, mapping.event_month, mapping.plan_name, mapping.base_charge,
                *mapping.charge_categories, mapping.total_charges]
        types = ["bigint", "string", "string"] + ["double"] * 8
        row = (1, "2024-01", "Tier", 10.0, 1.0, None, 0.5, 0.0, 0.0, 0.0, 11.5)
        df = spark.createDataFrame([row], ", ".join(f"{c} {t}" for c, t in zip(cols, types)))
        out = canonical.canonical_billing_summary(df, mapping)
        shapes.add(out.schema.simpleString())
        first = out.first()
        assert first["charge_category_2"] == Decimal("0.00") and first["total_charges"] == Decimal("11.50")
    assert len(shapes) == 1


def test_rate_card_json_and_validation(spark, scratch):
    import json
    import os

    import pytest

    path = os.path.join(scratch, "plans.jsonl")
    card = {"plan_key": 1, "plan_id": "P1", "plan_name": "One ", "contract_in_months": 12,
            "monthly_charges_dollars": 9.995, "calls_text": "UNLIMITED", "internet_speed_mbps": None,
            "data_limit_gb": "0.5", "data_outside_allowance_per_mb": 0.0125, "roam_data_charges_per_mb": 0.1,
            "roam_call_charges_per_min": 0.9, "roam_text_charges": 0.3, "international_call_charge_per_min": 0.6,
            "international_text_charge": 0.2}
    with open(path, "w") as fh:
        fh.write(json.dumps(card) + "\n")
    served = lookups.rate_card(lookups.read_rate_card_json(spark, path)).first()
    assert str(served["monthly_charges_dollars"]) == "10.00" and served["plan_name"] == "One "
    broken = lookups.read_rate_card_json(spark, path).withColumn("plan_id", lookups.F.lit(None).cast("string"))
    with pytest.raises(lookups.RateCardError):
        lookups.rate_card(broken)
    with pytest.raises(lookups.RateCardError):
        lookups.rate_card(broken.drop("calls_text"))


def test_read_window_and_ensure_columns(spark):
    from ratewise.sources.store import ensure_columns
    from ratewise.sources.tables import read_window

    df = spark.createDataFrame([(1, datetime(2024, 1, 1, 0, 0)), (2, datetime(2024, 1, 31, 23, 59, 59)),
                                (3, datetime(2024, 2, 1, 0, 0)), (4, datetime(2023, 12, 31, 23, 59, 59))],
                               "workspace_id int, ts timestamp")
    assert sorted(r[0] for r in read_window(df, "ts", "2024-01-01", "2024-01-31").collect()) == [1, 2]
    assert [r[0] for r in read_window(df, "ts", "2024-01-01", "2024-01-31", "workspace_id", 2).collect()] == [2]
    once = ensure_columns(df, {"note": "string", "ts": "timestamp"})
    twice = ensure_columns(once, {"note": "string"})
    assert once.columns == ["workspace_id", "ts", "note"] and twice.columns == once.columns
