"""The stages on documents with missing and repeated ids, made up for the test."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline as pipeline
from reelflow.llm import contamination
from reelflow.session import materialize

PHRASE = "the quick brown fox jumps over the lazy dog at noon"


def lines(n: int) -> str:
    return " ".join(f"word{n}x{i}" for i in range(60))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents = [(None, lines(1)), (None, lines(1)), (7, lines(2)), (7, f"{lines(3)} {PHRASE}"), (7, lines(4)), (7, lines(4)),
                 (None, f"{PHRASE} {lines(5)}"), (8, lines(6) + " tail"), (9, lines(6))]
    spark.createDataFrame([(i, text, "en", "s/a", len(text)) for i, text in documents],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, PHRASE)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(7, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_one_of_each_class_stays(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = pipeline.keep_one_of_each_class(spark, docs, root)
    starts = sorted(r.text[:6] for r in kept.collect())
    assert starts == sorted(["word1x", "word2x", "word3x", "word4x", PHRASE[:6], "word6x"]) and kept.columns == docs.columns
    assert pipeline.keep_one_of_each_class(spark, docs.limit(0), root).isEmpty()


def test_only_contaminated_rows_go(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = pipeline.drop_contaminated(spark, docs, root)
    assert sorted(r.text for r in kept.collect()) == sorted(r.text for r in docs.collect() if PHRASE not in r.text)
    assert pipeline.drop_contaminated(spark, docs.limit(0), root).isEmpty()


def test_texts_are_stored_once_to_find_contamination(spark, root, monkeypatch):
    stored = []
    for module in (pipeline, contamination):
        monkeypatch.setattr(module, "materialize", lambda df, job: stored.append("text" in df.columns) or materialize(df, job))
    pipeline.drop_contaminated(spark, spark.read.parquet(f"{root}/documents.parquet"), root)
    assert stored.count(True) == 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_all_stages(spark, root):
    result = pipeline.run(spark, root)
    assert result.columns == ["doc_id", "lang", "source", "piece_ids", "decodes"] and result.where("NOT decodes").isEmpty()
