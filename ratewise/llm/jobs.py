"""Jobs over a data folder: each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import (
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeats,
    search,
    secret_scan,
    token_files,
)
from ratewise.llm.storage import new_shared_folder


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of known secrets in every document, a digest of their places, and the places of all secrets."""
    scanned = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.KNOWN_KINDS))
    return scanned.select(
        "doc_id", *(secret_scan.count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in secret_scan.KNOWN_KINDS),
        F.sha2(secret_scan.spans_text(known), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("secrets")).alias("spans"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and the one document that is kept of each."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of sources takes from every document."""
    plan = mixing.plan_mix(_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    scanned = licenses.scan_licenses(_table(spark, data_dir, "documents"))
    starts, labels = F.col("found.start"), F.col("found.label")
    return scanned.select(
        "doc_id", "n_words", F.size("found").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), _listed(labels).alias("base_labels"),
        _listed(F.concat(labels, "notices")).alias("labels"), "score")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, and list every document from the files."""
    path = new_shared_folder(spark, "token-ids")
    tokenizer = token_files.default_tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer, end_id=2)
    return token_files.token_index(spark, path)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document and whether it is good enough to keep."""
    docs = _table(spark, data_dir, "documents")
    model = quality.train_quality(docs, _table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", "quality_score", (F.col("quality_score") >= quality.REJECT_BELOW).alias("kept"))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, or its pieces, in training sequences of 2,048 words, near copies apart."""
    docs = _table(spark, data_dir, "documents")
    # In lower case, so that copies that differ in the case of any letter are in one group.
    groups = near_duplicates.near_duplicate_groups(docs.withColumn("text", F.lower("text")))
    return packing.pack_documents(docs, groups=groups.select("doc_id", F.col("component_id").alias("cluster")).distinct())


def similar_document_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most similar to every twentieth document, by BM25 over all its words."""
    return search.similar_documents(_table(spark, data_dir, "documents"), "doc_id % 20 = 0")


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty vectors nearest to every twentieth vector."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what remains."""
    docs = _table(spark, data_dir, "documents")
    cut = repeats.without_repeats(docs).select(
        F.col("id").alias("doc_id"), F.sha2("kept", 256).alias("cut_sha256"), F.size("spans").alias("n_spans"),
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"]).alias("n_removed"))
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("cut_sha256", "sha256").alias("kept_sha256"))
