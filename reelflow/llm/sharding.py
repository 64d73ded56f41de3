"""Documents dealt into shards of bounded size by extendible hashing.

A directory of hash prefixes says which shard a document belongs to. A bucket
that exceeds the byte limit is split on its next hash bit, all others stay, so
every shard's prefix is the shortest whose documents fit. The sizes of all
prefixes come from one grouped aggregation over a bounded number of finest
prefixes; no row is looked at twice.

Documents that share a key cannot be told apart by its hash. Where a finest
prefix is still too large, it is split again in the same way on a hash of the
row's place in the table. A single document above the limit has a shard of its
own.

Defined results for odd input: a null text has no bytes; null and repeated keys
are keys like any other; an empty table has no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.session import materialize

SHARD_BYTES = 64 * 1024 * 1024
#: Bits of the finest prefix, which bound the directory to 2**20 entries a level.
DIRECTORY_BITS = 20


def bits(hashed: Column, depth: Column) -> Column:
    """The first ``depth`` bits of the ``DIRECTORY_BITS``-bit number ``hashed`` as text."""
    return F.substring(F.lpad(F.bin(hashed), DIRECTORY_BITS, "0"), F.lit(1), depth)


def directory(sizes: DataFrame, limit: int) -> DataFrame:
    """Per (bucket, slot) of ``sizes`` (bucket, slot, n_bytes): its prefix, and whether that fits.

    ``slot`` holds the first ``DIRECTORY_BITS`` bits of a hash. Buckets are
    independent of each other.
    """
    slots = materialize(sizes.groupBy("bucket", "slot").agg(F.sum("n_bytes").alias("n_bytes")), "shard_slots")
    depths = F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS))).alias("depth")
    prefixes = (slots.select("bucket", "slot", "n_bytes", depths)
                .groupBy("bucket", "depth", bits(F.col("slot"), F.col("depth")).alias("prefix"))
                .agg(F.sum("n_bytes").alias("total")).where(F.col("total") <= limit))
    fitting = (slots.select("bucket", "slot", depths).withColumn("prefix", bits(F.col("slot"), F.col("depth")))
               .join(prefixes, ["bucket", "depth", "prefix"])
               .groupBy("bucket", "slot").agg(F.min("depth").alias("depth")))
    return materialize(
        slots.join(fitting, ["bucket", "slot"], "left")
        .select("bucket", "slot", F.col("depth").isNotNull().alias("fits"),
                bits(F.col("slot"), F.coalesce("depth", F.lit(DIRECTORY_BITS))).alias("prefix")), "shard_directory")


def assign_shards(documents: DataFrame, key: str = "doc_id", text: str = "text",
                  limit: int = SHARD_BYTES) -> DataFrame:
    """Shard of every document: (``key``, shard, n_bytes).

    ``shard`` is the hash prefix, followed by ``+`` and a second prefix where
    the key's hash could not split the bucket.
    """
    slot = lambda column: F.shiftrightunsigned(F.xxhash64(column), 64 - DIRECTORY_BITS)
    rows = materialize(documents.select(
        key, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), slot(F.col(key)).alias("slot"),
        slot(F.monotonically_increasing_id()).alias("row_slot")), "shard_rows")
    first = directory(rows.select(F.lit("").alias("bucket"), "slot", "n_bytes"), limit).drop("bucket")
    placed = rows.join(first, "slot")
    whole = placed.where("fits").select(key, F.col("prefix").alias("shard"), "n_bytes")
    rest = placed.where("NOT fits").select(key, "n_bytes", F.col("prefix").alias("bucket"), F.col("row_slot").alias("slot"))
    second = directory(rest, limit)
    return whole.union(rest.join(second, ["bucket", "slot"])
                       .select(key, F.concat_ws("+", "bucket", "prefix").alias("shard"), "n_bytes"))


def write_shards(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text",
                 limit: int = SHARD_BYTES) -> None:
    """Write ``documents`` to ``path`` with one folder per shard; ``key`` must be unique and not null."""
    shards = assign_shards(documents, key, text, limit).select(key, "shard")
    documents.join(shards, key).repartition("shard").write.partitionBy("shard").parquet(path)
