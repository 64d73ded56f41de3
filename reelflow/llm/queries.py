"""The corpus operators applied to the tables of one folder.

Every function takes (spark, root), reads whole tables and returns one row per
document, vector pair or conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import contamination, quality
from reelflow.llm.language_model import score_texts
from reelflow.llm.near_duplicates import duplicate_classes
from reelflow.llm.nearest import nearest_by_product, quantised
from reelflow.llm.page_text import Trees, extract_texts, learn_trees
from reelflow.llm.pieces import encode_documents
from reelflow.llm.ranked_search import rank_documents
from reelflow.llm.secrets import secret_spans
from reelflow.llm.sharding import assign_shards
from reelflow.llm.toxicity import TOXIC_FROM, score_toxicity
from reelflow.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the benchmark phrases of ten words that they repeat."""
    found = contamination.find_contamination(
        read_table(spark, root, "documents", "doc_id", "text"),
        read_table(spark, root, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_ids").cast("long").alias("n_near_items"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    scored = quality.score_quality(read_table(spark, root, "documents", "doc_id", "text", "source"),
                                   read_table(spark, root, "labels", "doc_id", "quality"))
    return scored.select("doc_id", "quality_evidence", "quality_site", "quality_score",
                         (F.col("quality_score") >= quality.LEAST_QUALITY).alias("keep"))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out by a hash of doc_id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_toxicity(read_table(spark, root, "documents", "doc_id", "text"),
                            read_table(spark, root, "labels", "doc_id", "toxic"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of those spans, and all spans."""
    documents = read_table(spark, root, "documents", "doc_id", "text")
    found = documents.select("doc_id", secret_spans(F.col("text")).alias("found"))
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"), of_kind("hex").alias("n_hex"),
        F.sha2(written(F.filter("found", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all other vectors."""
    vectors = (read_table(spark, root, "embeddings", "vec_id", "embedding")
               .select("vec_id", quantised(F.col("embedding")).alias("vector")))
    return nearest_by_product(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard, none larger than 64 MiB of text."""
    return assign_shards(read_table(spark, root, "documents", "doc_id", "text"))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its text."""
    documents = read_table(spark, root, "documents", "doc_id", "text")
    return encode_documents(documents).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decodes")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return duplicate_classes(read_table(spark, root, "documents", "doc_id", "text"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document; a tenth is held out by a hash of doc_id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(read_table(spark, root, "documents", "doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark text best."""
    return rank_documents(read_table(spark, root, "documents", "doc_id", "text"),
                          read_table(spark, root, "benchmark", "item_id", "text"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, and its length."""
    texts = extract_texts(read_table(spark, root, "pages", "page_id", "url", "html"), Trees(learn_trees(spark)))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
