"""Writing and reading documents, and replaying them as feed messages."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from reelflow.plans import files, inputs, replay
from reelflow.schemas import DOCUMENT_FIELDS
from reelflow.sources import documents as docio


def _docs(spark):
    return inputs.documents(spark, data_dir("odd"))


def test_json_lines_and_array_read_back_alike(spark):
    docs = _docs(spark)
    folder = tempfile.mkdtemp(prefix="docs-")
    docio.write_documents(docs, folder + "/lines")
    back = docio.read_documents(spark, folder + "/lines")
    want = sorted(tuple(r) for r in docs.collect())
    assert sorted(tuple(r) for r in back.collect()) == want
    # The same documents as one JSON array in one file.
    array_path = os.path.join(folder, "array.json")
    with open(array_path, "w", encoding="utf-8") as out:
        out.write("[" + ",".join(r["json"] for r in docio.document_json(docs).collect()) + "]")
    from_array = docio.read_documents(spark, array_path, as_array=True)
    assert sorted(tuple(r) for r in from_array.collect()) == want


def test_export_lines_parse_back_to_documents(spark):
    root = data_dir("odd")
    lines = files.export_json(spark, root).collect()
    docs = {r["pos"]: r.asDict() for r in inputs.documents(spark, root).collect()}
    assert len(lines) == len(docs)
    for r in lines[:500]:
        parsed = json.loads(r["json"])
        assert {k: parsed.get(k) for k in DOCUMENT_FIELDS} == docs[r["pos"]]


def test_replay_messages_give_back_documents(spark):
    docs = inputs.documents(spark, data_dir("odd"))
    messages = replay.feed_messages(docs, start=100)
    n_docs = docs.count()
    assert messages.count() == n_docs - 100
    assert messages.agg(F.min("seq")).first()[0] == 100
    by_pos = {r["pos"]: r.asDict() for r in docs.collect()}
    for r in messages.orderBy("seq").limit(300).collect():
        value = json.loads(r["msg_value"])
        doc = by_pos[r["pos"]]
        assert r["msg_key"] == "key"
        assert set(value) == set(replay.MESSAGE_FIELDS_ORDER)
        assert all(value[k] == doc[k] for k in value)


def test_replayed_files_stream_in_seq_order(spark):
    docs = inputs.documents(spark, data_dir("odd"))
    folder = tempfile.mkdtemp(prefix="replay-")
    replay.write_feed(replay.feed_messages(docs, start=0), folder, files=4)
    names = sorted(n for n in os.listdir(folder) if n.endswith(".parquet"))
    last = -1
    for name in names:
        seqs = [r["seq"] for r in spark.read.parquet(os.path.join(folder, name)).collect()]
        assert seqs == sorted(seqs) and (not seqs or seqs[0] > last)
        last = seqs[-1] if seqs else last


def test_replayed_feed_streams_back_into_the_documents(spark):
    from reelflow.streaming import ingest
    docs = inputs.documents(spark, data_dir("odd"))
    folder = tempfile.mkdtemp(prefix="replay-stream-")
    replay.write_feed(replay.feed_messages(docs, start=0), folder + "/feed", files=5)
    tables = ingest.FeedTables(folder + "/tables")
    ingest.run_ingest(spark, folder + "/feed", tables, max_files_per_trigger=2)
    got = ingest.read_table(spark, tables, "all_in_one")
    assert got.count() == docs.count()
    back = {r["msg_offset"]: r for r in got.collect()}
    ranked = {r["pos"]: r for r in docs.collect()}
    positions = sorted(ranked)
    for seq in (0, len(positions) // 2, len(positions) - 1):
        doc, row = ranked[positions[seq]], back[seq]
        assert (row["movieId"], row["userId"], row["title"], row["zipCode"], row["genre"]) == (
            doc["movieId"], doc["userId"], doc["name"], doc["number"], doc["genre"])
        assert row["rating"] == float(doc["rating"])


def test_a_stream_reads_the_replay_in_order(spark):
    docs = inputs.documents(spark, data_dir("odd"))
    folder = tempfile.mkdtemp(prefix="replay-order-")
    replay.write_feed(replay.feed_messages(docs, start=0), folder + "/feed", files=6)
    starts = []
    query = (spark.readStream.schema(spark.read.parquet(folder + "/feed").schema).option("maxFilesPerTrigger", 1)
             .parquet(folder + "/feed").writeStream
             .foreachBatch(lambda df, i: starts.append(df.agg(F.min("seq"), F.max("seq")).first()))
             .option("checkpointLocation", folder + "/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    ends = [x for low, high in starts if low is not None for x in (low, high)]
    assert len(ends) >= 8 and ends == sorted(ends)
