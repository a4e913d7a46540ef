"""Requests judged by the policy in force: one case for every reason, and tags that come later."""

from __future__ import annotations

from datetime import datetime

from ratewise.operators import governance

PERSONAS = [("ops", ["admins", "billing"]), ("care", [])]


def day(n):
    return datetime(2026, 1, n)


def judge(spark, tags, requests):
    """Verdicts on made-up requests ``(day, table, user, persona, groups)`` of the schema c.s."""
    rows = [(i, day(d), "c", "s", table, user, persona, groups) for i, (d, table, user, persona, groups) in enumerate(requests)]
    requests = spark.createDataFrame(rows, "action_id long, ts timestamp, catalog_name string, schema_name string, "
                                           "table_name string, user_email string, persona string, user_groups array<string>")
    log = spark.createDataFrame([(i, *place, f"gov.{name}", value, day(d)) for i, (d, place, name, value) in enumerate(tags)],
                                "assignment_id long, catalog_name string, schema_name string, table_name string, "
                                "tag_name string, tag_value string, tagged_at timestamp")
    personas = spark.createDataFrame(PERSONAS, "persona string, groups array<string>")
    found = governance.audit_access(requests, log, personas).orderBy("action_id").collect()
    return [(r["policy_level"], r["reason"], r["audit_required"]) for r in found]


TABLE, STAR, SCHEMA, CATALOG = ("c", "s", "t"), ("c", "s", "*"), ("c", "s", None), ("c", None, None)


def test_every_reason(spark):
    tags = [(1, TABLE, "identity.mode", "required"), (1, TABLE, "allowed.personas", " care, ,x")]
    requests = [(2, "t", None, "ops", ["admins"]), (2, "t", "u", None, []), (2, "t", "u", "Ops", ["admins"]),
                (2, "t", "u", "ops", ["none"]), (2, "t", "u", "ops", ["billing"]), (2, "t", "u", "care", []),
                (2, "other", None, "ops", ["admins"])]
    assert judge(spark, tags, requests) == [
        ("TABLE", "no_identity", False), ("TABLE", "unknown_persona", False), ("TABLE", "unknown_persona", False),
        ("TABLE", "wrong_group", False), ("TABLE", "persona_not_allowed", False), ("TABLE", None, False), ("NONE", None, False)]


def test_only_tags_set_by_then_count(spark):
    tags = [(1, CATALOG, "audit.required", "TRUE"), (3, SCHEMA, "identity.mode", "required"), (5, STAR, "pii.level", "high"),
            (7, STAR, "pii.level", ""), (9, TABLE, "audit.required", "no"), (9, TABLE, "audit.required", "true")]
    requests = [(d, "t", None, "care", []) for d in (1, 2, 3, 5, 8, 9)]
    assert judge(spark, tags, requests) == [
        ("CATALOG", None, True), ("CATALOG", None, True), ("SCHEMA", "no_identity", False), ("TABLE", None, False),
        ("SCHEMA", "no_identity", False), ("TABLE", None, True)]
    assert judge(spark, [], requests[:1]) == [("NONE", None, False)]
