"""From raw documents to packed training sequences.

Low-quality documents go, one document of each near-duplicate group stays, secrets are masked,
sources are mixed to their target weights, and the mix is packed into sequences.  Every stage
takes what the one before it kept, as a table with the columns of ``documents``; the last returns
the places of documents in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.mixing import mix_sources
from ratewise.llm.near_duplicates import without_near_duplicates
from ratewise.llm.packing import pack_documents
from ratewise.llm.quality import REJECT_BELOW, score_quality, train_quality
from ratewise.llm.secret_scan import mask_secrets
from ratewise.llm.storage import new_shared_folder
from ratewise.session import hand_over_few_texts


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels of the folder, accepts."""
    hand_over_few_texts(spark)
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("quality_score") >= REJECT_BELOW).drop("quality_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each near-duplicate group."""
    hand_over_few_texts(spark)
    return without_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by the name of their kind."""
    hand_over_few_texts(spark)
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret masking", hide_secrets),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
