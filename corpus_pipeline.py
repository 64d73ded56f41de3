"""From raw documents to training ids, in five stages.

Each stage takes (spark, docs, root), works on all documents that the stage
before it kept, and returns a DataFrame. ``run`` writes every stage's result
as Parquet to the shared work folder and reads it back for the next one.

Documents are told apart by a number given to every row, so missing and
repeated ids are no trouble: a decision on one row never touches another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.contamination import find_contamination
from reelflow.llm.near_duplicates import duplicate_classes
from reelflow.llm.pieces import encode_documents
from reelflow.llm.quality import LEAST_QUALITY, score_quality
from reelflow.llm.secrets import redacted
from reelflow.session import materialize
from reelflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of sufficient quality."""
    labels = read_table(spark, root, "labels", "doc_id", "quality")
    return score_quality(docs, labels).where(F.col("quality_score") >= LEAST_QUALITY).select(docs.columns)


ROW = "corpus_row"


def with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of each row, stored, so that it stays the same however often it is read."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus_rows")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates."""
    rows = with_rows(docs)
    dropped = duplicate_classes(rows, key=ROW).where(F.col(ROW) != F.col("class_id")).select(ROW)
    return rows.join(dropped, ROW, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a benchmark phrase."""
    rows = with_rows(docs)
    found = find_contamination(rows.select(ROW, F.col(ROW).alias("doc_id"), "text"),
                               read_table(spark, root, "benchmark", "item_id", "text"), key=ROW)
    return rows.join(found.where("n_hit > 0").select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, secrets in their texts replaced by a mark."""
    return docs.withColumn("text", redacted(F.col("text"))).withColumn("n_chars", F.char_length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    return encode_documents(docs).select("doc_id", "lang", "source", "piece_ids", "decodes")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("contamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"corpus_{name}")
    return docs
