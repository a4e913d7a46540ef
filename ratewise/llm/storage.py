"""Cutting lineage and placing files in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and stored in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_shared_folder(spark: SparkSession, label: str) -> str:
    """A path in the shared checkpoint folder that nothing uses yet."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


BROADCAST_IDS = 1_000_000


def rows_with_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is among ``ids`` (one column of the same name, distinct).

    Up to ``BROADCAST_IDS`` ids are broadcast, so that the wide rows of ``df`` aren't
    shuffled to find them; more are joined by a shuffle.
    """
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if few else ids, column, "left_semi")
