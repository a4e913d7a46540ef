"""FAQ retrieval jobs over support conversations, documents and stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import retrieval as rv
from ratewise.session import checkpoint_root, prepare
from ratewise.sources.store import TableStore, default_store, lasting_store
from ratewise.sources.tables import read_table

INDEX_TABLE = "faq_index"
POSTINGS_TABLE = "faq_postings"
VERSIONS_TABLE = "faq_versions"
INDEX_SCHEMA = "conv_id bigint, turn bigint, terms array<string>, term_count bigint, content_hash string"


def faq_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return rv.faq_entries(read_table(spark, data_dir, "conversations"))


def faq_index_sync(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bring the stored term index in line with the FAQ entries, re-encoding only added or
    changed entries; a sync that finds no change writes nothing.  Returns the index."""
    store = store or default_store(spark, "faq")
    schema = spark.createDataFrame([], INDEX_SCHEMA).schema
    previous = store.read_or_empty(INDEX_TABLE, schema)
    index, changes = rv.sync_index(previous, faq_entries(spark, data_dir))
    if changes.limit(1).count() == 0 and store.exists(INDEX_TABLE):
        return previous
    return store.write_snapshot(INDEX_TABLE, index)


def faq_vector_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    prepare(spark)
    return rv.vector_search(read_table(spark, data_dir, "embeddings"), k)


def faq_keyword_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    prepare(spark)
    return rv.keyword_search(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"), k)


def synced_search_index(entries: DataFrame, store: TableStore | None = None) -> rv.EntryIndex | None:
    """The stored word index of ``entries``, after counting the words of those that are new or changed.

    Words are only ever appended, and the list of entry versions is written last, so that searches
    never see half an update.  None without a store: a single search then counts for itself.
    """
    store = store or lasting_store(entries.sparkSession)
    if store is None:
        return None
    empty = rv.index_entries(rv.count_entry_terms(entries.limit(0))).versions
    versions = store.read_or_empty(VERSIONS_TABLE, empty.schema)
    fresh, known = rv.index_updates(versions, entries)
    added = rv.count_entry_terms(fresh).checkpoint()
    if not store.exists(POSTINGS_TABLE) or not added.isEmpty() or not known.exceptAll(versions).isEmpty():
        new = rv.index_entries(added)
        store.append_rows(POSTINGS_TABLE, new.postings.repartition("bucket"), ["bucket"])
        versions = store.write_snapshot(VERSIONS_TABLE, known.unionByName(new.versions))
    return rv.EntryIndex(store.read(POSTINGS_TABLE), versions)


def _searched_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return faq_entries(spark, data_dir).checkpoint()


def faq_hybrid_search(spark: SparkSession, data_dir: str, k: int = 5, store: TableStore | None = None) -> DataFrame:
    entries = _searched_entries(spark, data_dir)
    return rv.hybrid_search(read_table(spark, data_dir, "benchmark"), entries, k, synced_search_index(entries, store))


def billing_faq_answer(spark: SparkSession, data_dir: str, k: int = 1, store: TableStore | None = None) -> DataFrame:
    entries = _searched_entries(spark, data_dir)
    return rv.faq_answers(read_table(spark, data_dir, "benchmark"), entries, k, synced_search_index(entries, store))

