"""The stages from raw documents to training sequences."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from ratewise.session import BATCH_ROWS_CONF, TEXTS_AT_ONCE


def test_python_tasks_hold_few_texts_at_once(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["size"])

    monkeypatch.setattr(corpus_pipeline, "without_near_duplicates", lambda docs: docs.mapInArrow(sizes, "size long"))
    before = spark.conf.get(BATCH_ROWS_CONF)
    try:
        found = [r["size"] for r in corpus_pipeline.drop_near_duplicates(
            spark, spark.range(5000).coalesce(1), "").collect()]
    finally:
        spark.conf.set(BATCH_ROWS_CONF, before)
    assert sum(found) == 5000 and max(found) <= TEXTS_AT_ONCE
