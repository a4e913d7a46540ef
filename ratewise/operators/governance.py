"""Governance tags on billing assets and the access policy they resolve to.

Tags are ordinary rows (catalog_name, schema_name, table_name, tag_name,
tag_value, tagged_at); an empty table_name tags the schema, an empty
schema_name the catalog.  Upserts keep the latest value per asset and tag
name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TAG_PREFIX = "gov."
ALL_TABLES = "*"
REQUIRED_TAGS = ("gov.identity.mode", "gov.pii.level", "gov.audit.required")

# The seven policy fields and their defaults when no tag sets them.
POLICY_DEFAULTS = {
    "gov.identity.mode": "none",
    "gov.pii.level": "none",
    "gov.audit.required": "false",
    "gov.allowed.personas": "",
    "gov.projection.policy": "full",
    "gov.write.policy": "user_confirmed",
    "gov.data.classification": "internal",
}

TAG_SCHEMA = (
    "catalog_name string, schema_name string, table_name string, tag_name string, tag_value string, "
    "tagged_at timestamp"
)
ASSET_KEYS = ["catalog_name", "schema_name", "table_name"]


def apply_tags(current: DataFrame, assets: DataFrame, tags: Mapping[str, str], tagged_at: datetime,
               tables: Sequence[str] | None = None) -> DataFrame:
    """Upsert ``tags`` on the named tables (or every asset) and return the whole current tag table.

    For each asset and tag name the value with the latest ``tagged_at`` wins.
    """
    targets = assets.select(*ASSET_KEYS)
    if tables is not None:
        targets = targets.where(F.col("table_name").isin(list(tables)))
    pairs = F.array(*[F.struct(F.lit(k).alias("tag_name"), F.lit(v).alias("tag_value")) for k, v in tags.items()])
    new = targets.select(*ASSET_KEYS, F.inline(pairs)).withColumn("tagged_at", F.lit(tagged_at).cast("timestamp"))
    both = current.select(*ASSET_KEYS, "tag_name", "tag_value", "tagged_at").unionByName(new)
    latest = both.groupBy(*ASSET_KEYS, "tag_name").agg(
        F.max_by(F.struct("tag_value", "tagged_at"), F.struct("tagged_at", "tag_value")).alias("t")
    )
    return latest.select(*ASSET_KEYS, "tag_name", F.col("t.tag_value").alias("tag_value"),
                         F.col("t.tagged_at").alias("tagged_at"))


def current_tags(assets: DataFrame, log: DataFrame) -> DataFrame:
    """The tags in force from a log of assignments, where the latest value of a tag wins.

    A ``table_name`` of ``*`` sets the tag on every registered table of the schema.  Of assignments made
    at the same time the one with the highest ``assignment_id`` wins.  Tags of tables that are no longer
    registered are left out; those of schemas and catalogs stay.
    """
    registered = assets.select(*ASSET_KEYS).distinct()
    columns = [*ASSET_KEYS, "tag_name", "tag_value", "tagged_at", "assignment_id"]
    named = log.where(F.col("table_name") != ALL_TABLES).join(registered, ASSET_KEYS, "left_semi")
    spread = log.where(F.col("table_name") == ALL_TABLES).drop("table_name").join(
        registered, ["catalog_name", "schema_name"])
    above = log.where(F.col("table_name").isNull())
    every = named.select(*columns).unionByName(spread.select(*columns)).unionByName(above.select(*columns))
    latest = every.groupBy(*ASSET_KEYS, "tag_name").agg(
        F.max_by(F.struct("tag_value", "tagged_at"), F.struct("tagged_at", "assignment_id")).alias("t"))
    return latest.select(*ASSET_KEYS, "tag_name", "t.tag_value", "t.tagged_at")


def tag_coverage(assets: DataFrame, tags: DataFrame, required: Sequence[str] = REQUIRED_TAGS) -> DataFrame:
    """Assets lacking any required tag, with the missing and present tag names."""
    present = tags.where(F.col("tag_name").startswith(TAG_PREFIX)).groupBy(*ASSET_KEYS).agg(
        F.array_sort(F.collect_set("tag_name")).alias("present_tags")
    )
    joined = assets.select(*ASSET_KEYS).join(present, ASSET_KEYS, "left").withColumn(
        "present_tags", F.coalesce("present_tags", F.array().cast("array<string>"))
    )
    missing = F.array_except(F.array(*[F.lit(t) for t in required]), F.col("present_tags"))
    return joined.select(*ASSET_KEYS, missing.alias("missing_tags"), "present_tags").where(
        F.size("missing_tags") > 0
    )


def export_tags(tags: DataFrame, as_of: datetime) -> DataFrame:
    """A timestamped snapshot of every ``gov.`` tag, for audit."""
    return tags.where(F.col("tag_name").like("gov.%")).select(
        *ASSET_KEYS, "tag_name", "tag_value", F.lit(as_of).cast("timestamp").alias("snapshot_at")
    )


def effective_policy(assets: DataFrame, tags: DataFrame) -> DataFrame:
    """Seven policy fields per asset from the first of object, schema or catalog that has any tag.

    Tags are read from exactly one level: the most specific level holding any
    ``gov.`` tag with a value for the asset; fields it leaves unset take their defaults.
    """
    gov = tags.where(F.col("tag_name").startswith(TAG_PREFIX) & (F.trim("tag_value") != ""))
    as_map = F.map_from_entries(F.collect_list(F.struct("tag_name", "tag_value")))
    obj = gov.where(F.coalesce(F.col("table_name"), F.lit("")) != "").groupBy(*ASSET_KEYS).agg(as_map.alias("obj"))
    sch = gov.where((F.coalesce(F.col("table_name"), F.lit("")) == "")
                    & (F.coalesce(F.col("schema_name"), F.lit("")) != "")).groupBy(
        "catalog_name", "schema_name").agg(as_map.alias("sch"))
    cat = gov.where((F.coalesce(F.col("table_name"), F.lit("")) == "")
                    & (F.coalesce(F.col("schema_name"), F.lit("")) == "")).groupBy("catalog_name").agg(
        as_map.alias("cat"))
    joined = (
        assets.select(*ASSET_KEYS)
        .join(obj, ASSET_KEYS, "left")
        .join(sch, ["catalog_name", "schema_name"], "left")
        .join(cat, ["catalog_name"], "left")
    )
    chosen = F.coalesce(F.col("obj"), F.col("sch"), F.col("cat"), F.create_map().cast("map<string,string>"))
    level = (F.when(F.col("obj").isNotNull(), F.lit("object")).when(F.col("sch").isNotNull(), F.lit("schema"))
             .when(F.col("cat").isNotNull(), F.lit("catalog")).otherwise(F.lit("default")))
    fields = {
        key.removeprefix(TAG_PREFIX).replace(".", "_"): F.coalesce(F.col("_tags")[key], F.lit(default))
        for key, default in POLICY_DEFAULTS.items()
    }
    out = joined.select(*ASSET_KEYS, chosen.alias("_tags"), level.alias("policy_source"))
    return out.select(
        *ASSET_KEYS,
        fields["identity_mode"].alias("identity_mode"),
        fields["pii_level"].alias("pii_level"),
        (F.lower(F.trim(fields["audit_required"])) == "true").alias("audit_required"),
        F.filter(F.transform(F.split(fields["allowed_personas"], ","), lambda p: F.trim(p)),
                 lambda p: p != "").alias("allowed_personas"),
        fields["projection_policy"].alias("projection_policy"),
        fields["write_policy"].alias("write_policy"),
        fields["data_classification"].alias("data_classification"),
        "policy_source",
    )


POLICY_LEVELS = ["TABLE", "SCHEMA", "CATALOG"]


def tag_periods(tags: DataFrame) -> DataFrame:
    """From when until when each ``gov.`` tag of a place held its value; of tags set at once, the last assigned holds."""
    following = Window.partitionBy(*ASSET_KEYS, "tag_name").orderBy("tagged_at", "assignment_id")
    return (tags.where(F.col("tag_name").startswith(TAG_PREFIX))
            .withColumn("until", F.lead("tagged_at").over(following))
            .where(F.col("until").isNull() | (F.col("until") > F.col("tagged_at"))))


def policies_in_force(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """``action_id, policy_level, identity_mode, allowed_personas, audit_required`` by the tags set up to each request.

    A request looks at its table (with what is set on all tables of the schema), then at the schema, then
    at the catalog; the first of them with a tag decides alone, and tags that it lacks are null.  A tag
    with an empty value is none.
    """
    own, star, schema, catalog = (
        F.struct(F.lit(level).alias("level"), F.col("catalog_name").alias("c"), s.alias("s"), t.alias("t"))
        for level, s, t in ((0, F.col("schema_name"), F.col("table_name")), (0, F.col("schema_name"), F.lit("*")),
                            (1, F.col("schema_name"), F.lit(None).cast("string")),
                            (2, F.lit(None).cast("string"), F.lit(None).cast("string"))))
    places = requests.select("action_id", "ts", F.inline(F.array(own, star, schema, catalog)))
    periods = tag_periods(tags)
    held = places.join(periods, places["c"].eqNullSafe(periods["catalog_name"]) & places["s"].eqNullSafe(periods["schema_name"])
                       & places["t"].eqNullSafe(periods["table_name"]) & (periods["tagged_at"] <= places["ts"])
                       & (periods["until"].isNull() | (places["ts"] < periods["until"])))
    latest = held.groupBy("action_id", "level", "tag_name").agg(
        F.max_by("tag_value", F.struct("tagged_at", "assignment_id")).alias("value")).where(F.col("value") != "")

    def value(tag: str) -> F.Column:
        return F.max(F.when(F.col("tag_name") == TAG_PREFIX + tag, F.col("value")))

    levels = latest.groupBy("action_id", "level").agg(
        value("identity.mode").alias("identity_mode"), value("allowed.personas").alias("allowed_personas"),
        value("audit.required").alias("audit_required"))
    first = levels.groupBy("action_id").agg(
        F.min(F.struct("level", "identity_mode", "allowed_personas", "audit_required")).alias("p"))
    names = F.array(*map(F.lit, POLICY_LEVELS))
    return requests.select("action_id").join(first, "action_id", "left").select(
        "action_id", F.coalesce(F.get(names, F.col("p.level")), F.lit("NONE")).alias("policy_level"),
        "p.identity_mode", "p.allowed_personas", "p.audit_required")


def audit_access(requests: DataFrame, tags: DataFrame, personas: DataFrame) -> DataFrame:
    """Every request for an asset, ALLOWED or DENIED by the policy in force at its time, with the first reason against it.

    ``requests`` has ``action_id`` (distinct), ``ts``, the asset's three names, ``user_email``, ``persona`` and
    ``user_groups``; ``personas`` has each known ``persona`` with the ``groups`` of which its users need one,
    or an empty list.  ``audit_required`` tells whether allowed requests must be logged.
    """
    known = personas.select(F.col("persona").alias("known"), "groups")
    judged = requests.join(policies_in_force(requests, tags), "action_id").join(
        known, F.col("persona") == F.col("known"), "left")
    listed = F.filter(F.transform(F.split("allowed_personas", ","), lambda p: F.trim(p)), lambda p: p != "")
    reason = (
        F.when((F.col("identity_mode") == "required") & F.col("user_email").isNull(), "no_identity")
        .when(F.col("known").isNull(), "unknown_persona")
        .when((F.size("groups") > 0) & ~F.coalesce(F.arrays_overlap("groups", "user_groups"), F.lit(False)), "wrong_group")
        .when((F.size(listed) > 0) & ~F.array_contains(listed, F.col("persona")), "persona_not_allowed"))
    return judged.withColumn("reason", reason).select(
        "action_id", *ASSET_KEYS, "policy_level", F.when(F.col("reason").isNull(), "ALLOWED").otherwise("DENIED").alias("decision"),
        "reason", F.coalesce(F.lower("audit_required") == "true", F.lit(False)).alias("audit_required"))


def projection_tag(catalog: str, schema: str, table: str, policy: str, tagged_at: datetime, spark) -> DataFrame:
    """The tag row recording a view's projection policy."""
    return spark.createDataFrame(
        [(catalog, schema, table, "gov.projection.policy", policy, tagged_at)], TAG_SCHEMA
    )
