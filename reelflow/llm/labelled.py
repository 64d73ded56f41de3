"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.session import materialize

#: Labelled documents that a classifier is fitted on, at most (in expectation).
TRAINING_ROWS = 16_000


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    allowed: Column | None = None, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` documents with their 0/1 ``label``: (doc_id, text, label).

    The choice goes by a hash of doc_id, so it does not depend on the order or
    partitioning of the tables. Rows with a null id or label are left out; an
    id with several labels takes the largest.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if allowed is not None:
        known = known.where(allowed)
    share = min(1.0, rows / max(1, known.count()))
    chosen = (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    chosen = materialize(chosen.coalesce(1), "labelled_ids")
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(chosen, "doc_id"))
