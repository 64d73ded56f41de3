"""Feed ingestion: one stream fanned out to four tables plus a quarantine.

Each micro-batch is read once, parsed once and stored in the shared work folder,
then written to those of

* ``all_in_one`` - every valid message, appended;
* ``movies``, ``users``, ``ratings`` - the newest row per key within the
  batch (last write wins);
* ``quarantine`` - invalid messages with offset, raw value and reason.

Every write goes to ``<table>/batch_id=N`` in overwrite mode, so a batch that
is retried after a failure replaces its own output instead of adding to it,
and the stream checkpoint (offsets and commits) makes a stop and restart
resume after the last committed batch. Keyed tables are read back as the
newest row per key across all batch folders (``read_table``); at the end of a
run ``compact`` folds the batch folders into one base folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.documents import all_in_one_rows
from reelflow.operators.latest import (MOVIES_COLUMNS, RATINGS_COLUMNS, USERS_COLUMNS, latest_by,
                                       movies_table, ratings_table, users_table)
from reelflow.schemas import ALL_IN_ONE_FIELDS
from reelflow.sources.feed import is_valid, parse_with_value, quarantine_reason, read_feed_stream
from reelflow.session import materialize, run_concurrently
from reelflow.sources.tables import read_if_written

TABLES = ("movies", "users", "ratings", "all_in_one")
KEYS = {"movies": ["movieId"], "users": ["userId"], "ratings": ["movieId", "userId"]}
COLUMNS = {"movies": MOVIES_COLUMNS, "users": USERS_COLUMNS, "ratings": RATINGS_COLUMNS,
           "all_in_one": ALL_IN_ONE_FIELDS}


@dataclass(frozen=True)
class FeedTables:
    """Folder layout of the ingested tables under one root.

    ``position`` is the type of the messages' ``msg_offset``.
    """

    root: str
    position: str = "bigint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def write_batch(batch: DataFrame, batch_id: int, tables: FeedTables,
                wanted: tuple[str, ...] = TABLES) -> None:
    """Write one micro-batch to the ``wanted`` tables and the quarantine, idempotently.

    The batch is parsed once and the parsed rows are stored; the writes then
    run as concurrent Spark jobs over the stored rows, so the small keyed
    tables do not wait for the all-in-one append.
    """
    parsed = materialize(parse_with_value(batch.select("msg_offset", "msg_key", "msg_value"))
                         .withColumn("reason", quarantine_reason()), "parsed_batches")
    rows = _batch_outputs(parsed.where(is_valid()))
    outputs = {tables.table(name): rows[name] for name in wanted}
    outputs[tables.quarantine] = (parsed.where(F.col("reason").isNotNull())
                                  .select("msg_offset", "msg_value", "reason"))
    run_concurrently(*[
        (lambda df=df, path=path:
         df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))
        for path, df in outputs.items()])


def start_ingest(stream: DataFrame, tables: FeedTables, available_now: bool = True,
                 processing_time: str | None = None, wanted: tuple[str, ...] = TABLES):
    """Start the fan-out stream; returns the StreamingQuery."""
    writer = (stream.writeStream.foreachBatch(lambda df, i: write_batch(df, i, tables, wanted))
              .option("checkpointLocation", tables.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Stream (msg_offset, msg_key, msg_value) rows from Parquet message files."""
    return read_feed_stream(spark, path, max_files_per_trigger)


def run_ingest(spark: SparkSession, source_path: str, tables: FeedTables,
               max_files_per_trigger: int | None = None, timeout_s: float = 3600.0,
               wanted: tuple[str, ...] = TABLES) -> None:
    """Ingest every message now available at ``source_path`` into the ``wanted`` tables, then compact them."""
    ingest_available(feed_stream(spark, source_path, max_files_per_trigger), tables, timeout_s, wanted)


def ingest_available(stream: DataFrame, tables: FeedTables, timeout_s: float = 3600.0,
                     wanted: tuple[str, ...] = TABLES) -> None:
    """Ingest every message that ``stream`` now has into the ``wanted`` tables, then compact them."""
    spark = stream.sparkSession
    query = start_ingest(stream, tables, wanted=wanted)
    finished = query.awaitTermination(timeout_s)
    if not finished:
        query.stop()
        raise TimeoutError(f"feed ingest did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    run_concurrently(*[(lambda name=name: compact(spark, tables, name)) for name in wanted if name in KEYS])


def _base_version(spark: SparkSession, tables: FeedTables, name: str) -> int | None:
    """The newest compacted snapshot of a keyed table: the last batch id it covers."""
    base = read_if_written(spark, f"{tables.table(name)}/_base")
    if base is None:
        return None
    return base.agg(F.max("upto")).first()[0]


def _batch_outputs(valid: DataFrame) -> dict[str, DataFrame]:
    return {"all_in_one": all_in_one_rows(valid), "movies": movies_table(valid),
            "users": users_table(valid), "ratings": ratings_table(valid)}


def _empty_table(spark: SparkSession, name: str, position: str) -> DataFrame:
    """A table with no rows and the columns a batch would write."""
    raw = spark.createDataFrame([], f"msg_offset {position}, msg_key string, msg_value string")
    empty = _batch_outputs(parse_with_value(raw).where(is_valid()))[name]
    return spark.createDataFrame([], empty.schema).select(*COLUMNS[name])


def read_table(spark: SparkSession, tables: FeedTables, name: str) -> DataFrame:
    """The current content of an ingested table (no rows before the first batch).

    Keyed tables: the newest row per key over the latest compacted snapshot
    and the batch folders written after it (older batch folders are pruned
    by partition filter, not read). all_in_one: every appended row.
    """
    batches = read_if_written(spark, tables.table(name))
    if batches is None:
        return _empty_table(spark, name, tables.position)
    if name == "all_in_one":
        return batches.select(*COLUMNS[name])
    upto = _base_version(spark, tables, name)
    current = batches
    if upto is not None:
        base = (spark.read.parquet(f"{tables.table(name)}/_base")
                .where(F.col("upto") == upto).select(*COLUMNS[name]))
        current = batches.where(F.col("batch_id") > upto).select(*COLUMNS[name]).unionByName(base)
    return latest_by(current.select(*COLUMNS[name]), KEYS[name], "msg_offset", COLUMNS[name])


def read_quarantine(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Every quarantined message: msg_offset, msg_value, reason."""
    df = read_if_written(spark, tables.quarantine)
    if df is None:
        return spark.createDataFrame([], f"msg_offset {tables.position}, msg_value string, reason string")
    return df.select("msg_offset", "msg_value", "reason")


def compact(spark: SparkSession, tables: FeedTables, name: str) -> int | None:
    """Fold the batch folders of a keyed table into a snapshot; returns the batch id it covers.

    The snapshot goes to ``<table>/_base/upto=N`` (a folder Spark's reader of
    the batch folders skips), N being the newest batch folded in. Readers
    then take the newest snapshot plus only later batches. Compacting again
    with no new batch leaves the snapshot as it is.
    """
    batches = read_if_written(spark, tables.table(name))
    if batches is None or name not in KEYS:
        return None
    upto = batches.agg(F.max("batch_id")).first()[0]
    if _base_version(spark, tables, name) == upto:
        return upto
    current = read_table(spark, tables, name)
    current.write.mode("overwrite").parquet(f"{tables.table(name)}/_base/upto={upto}")
    return upto
