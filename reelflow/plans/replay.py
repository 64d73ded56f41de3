"""Replaying the joined documents as feed messages.

Documents from a start rank on (0-based, in pos order) become messages with
a constant key and the document as JSON text, written as Parquet files in
seq order: a range-partitioned sort, so file i holds a contiguous run of
seq values. A file stream takes files by their time, and parallel tasks finish
in any order, so the files' times are set to rise with their number after the
write. Where the storage can't set times, only ``msg_offset`` gives the order.
The feed stops after the last document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.defaults import MESSAGE_KEY, REPLAY_START as DEFAULT_START
from reelflow.operators.ranking import number_rows
from reelflow.plans import inputs
from reelflow.session import new_run_folder


MESSAGE_FIELDS_ORDER = ["age", "function", "gender", "genre", "movieId", "name", "number",
                        "rating", "release_date", "timestamp", "url", "userId"]


def feed_messages(documents: DataFrame, start: int = DEFAULT_START) -> DataFrame:
    """(seq, pos, msg_key, msg_value) for documents of rank >= start."""
    ranked = number_rows(documents, "pos", name="seq", start=0).where(F.col("seq") >= start)
    value = F.to_json(F.struct(*MESSAGE_FIELDS_ORDER), {"ignoreNullFields": "false"})
    return ranked.select("seq", "pos", F.lit(MESSAGE_KEY).alias("msg_key"), value.alias("msg_value"))


def write_feed(messages: DataFrame, path: str, files: int | None = None) -> None:
    """Write messages as Parquet files in seq order, with msg_offset = seq for the stream."""
    out = messages.withColumn("msg_offset", F.col("seq"))
    out = out.repartitionByRange(files, "seq") if files else out.orderBy("seq")
    out.sortWithinPartitions("seq").write.mode("overwrite").parquet(path)
    order_file_times(messages.sparkSession, path)


def order_file_times(spark: SparkSession, path: str) -> None:
    """Let the times of the part files below ``path`` rise by one second with their number."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted((f for f in storage.listStatus(folder) if f.getPath().getName().startswith("part-")),
                   key=lambda f: f.getPath().getName())
    newest = max((f.getModificationTime() for f in parts), default=0)
    for behind, part in enumerate(reversed(parts)):
        storage.setTimes(part.getPath(), newest - 1000 * behind, -1)


def replay_feed(spark: SparkSession, root: str, start: int = DEFAULT_START) -> DataFrame:
    """Publish documents from rank ``start`` as message files; return the messages."""
    path = new_run_folder(spark, "replay_feed")
    write_feed(feed_messages(inputs.stored_documents(spark, root), start), path)
    return spark.read.parquet(path).select("seq", "pos", "msg_key", "msg_value")
