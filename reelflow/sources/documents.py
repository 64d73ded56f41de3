"""Writing and reading the joined rating documents as JSON.

Documents are written as JSON Lines (one object per line), which every task
can write and read in parallel. A single JSON array of objects is also
accepted on read (``multiLine``), though such a file is read by one task.
The declared document schema is always used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.schemas import DOCUMENT_FIELDS, DOCUMENT_SCHEMA


def write_documents(documents: DataFrame, path: str) -> None:
    """Write documents as JSON Lines files (null fields are written as JSON null)."""
    (documents.select(*DOCUMENT_FIELDS).write.mode("overwrite")
     .option("ignoreNullFields", "false").json(path))


def read_documents(spark: SparkSession, path: str, as_array: bool = False) -> DataFrame:
    """Read documents written as JSON Lines, or as one JSON array when ``as_array``."""
    reader = spark.read.schema(DOCUMENT_SCHEMA).option("mode", "PERMISSIVE")
    if as_array:
        reader = reader.option("multiLine", "true")
    return reader.json(path).select(*DOCUMENT_FIELDS)


def document_json(documents: DataFrame) -> DataFrame:
    """pos and json, the JSON object text of each document as it is written."""
    body = F.to_json(F.struct(*DOCUMENT_FIELDS), {"ignoreNullFields": "false"})
    return documents.select("pos", body.alias("json"))


def export_json(documents: DataFrame, path: str) -> DataFrame:
    """Write documents as JSON Lines text and return the written lines (pos, json)."""
    lines = document_json(documents)
    lines.select("json").write.mode("overwrite").text(path)
    spark = documents.sparkSession
    written = spark.read.text(path).select(F.col("value").alias("json"))
    pos = F.get_json_object(F.col("json"), "$.pos").cast("bigint")
    return written.select(pos.alias("pos"), "json")
