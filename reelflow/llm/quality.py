"""Document quality from the text's own evidence and its site's record.

A logistic regression on the make-up of a text (shares of letter case, digits
and symbols, repetition, word length) gives every document its own evidence.
Sites differ, so the evidence is combined with hierarchical priors: the mean
quality of a host is shrunk toward the overall mean, the mean of a path toward
its host's, each by as much as its number of documents and the spread between
groups warrant (empirical Bayes). Only one row per path leaves the grouped
aggregation, so a host with a third of all documents costs no more than others.

Defined results for odd input: null and empty texts are judged by their
make-up like any other; a null site counts as the empty site; without labels
of both kinds every text has evidence 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.labelled import labelled_sample
from reelflow.session import materialize

#: Byte classes whose shares describe a text.
BYTE_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                b" ", b"\n", b".,;:", b"!?", b"'\"()-", b"|", b"#$%&*@^~=+", b"<>{}[]\\/_`",
                bytes(range(128, 256)))
CLASS_OF_BYTE = np.full(256, len(BYTE_CLASSES))
for number, members in enumerate(BYTE_CLASSES):
    CLASS_OF_BYTE[list(members)] = number

#: Weight of a group's own record when the groups show no spread at all.
MOST_SHRINKAGE = 1000.0
#: Documents with a lower score are rejected.
LEAST_QUALITY = 0.5


def make_up(text: str | None) -> list[float]:
    """Numbers that describe how ``text`` is made up."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    by_class = np.bincount(CLASS_OF_BYTE, np.bincount(data, minlength=256),
                           minlength=len(BYTE_CLASSES) + 1)
    words = text.split()
    n = max(1, len(words))
    return [*np.log1p(1000 * by_class / max(1, len(data))),
            np.log1p(len(words)), len(set(words)) / np.sqrt(n), len(set(words)) / n, len(text) / n]


def text_evidence(text: Column, coefficients: list[float], intercept: float) -> Column:
    """Log-odds that ``text`` is of good quality, by its make-up."""
    weights = np.array(coefficients)

    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([float(weights @ make_up(x) + intercept) if len(weights) else 0.0
                             for x in texts], dtype="float64").clip(-12, 12)

    return evidence(text)


def fit_evidence(sample: DataFrame) -> tuple[list[float], float]:
    """Coefficients and intercept fitted on ``sample`` (text, label)."""
    describe = F.pandas_udf(lambda s: s.map(make_up), "array<double>")
    rows = materialize(sample.select("label", describe("text").alias("parts")), "quality_training")
    if rows.select("label").distinct().count() < 2:
        return [], 0.0
    model = LogisticRegression(regParam=0.001, maxIter=60).fit(
        rows.select("label", array_to_vector("parts").alias("features")))
    return [float(x) for x in model.coefficients], float(model.intercept)


def site_parts(site: Column) -> tuple[Column, Column]:
    """Host and first path segment of a site name or URL."""
    bare = F.regexp_replace(F.coalesce(site, F.lit("")), r"^[a-z]+://", "")
    return F.split_part(bare, F.lit("/"), F.lit(1)), F.split_part(bare, F.lit("/"), F.lit(2))


def shrunk(groups: DataFrame, prior: Column) -> DataFrame:
    """Add ``mean``: each group's mean quality drawn toward ``prior``.

    ``groups`` has n, total and squares (count, sum and sum of squares of the
    documents' probabilities). The pull equals that many documents at the
    prior: the spread within groups over the spread between them.
    """
    mean = F.col("total") / F.col("n")
    spread = groups.select("n", mean.alias("m"), prior.alias("p"), "squares").agg(
        F.sum(F.col("squares") - F.col("n") * F.col("m") ** 2).alias("within"),
        F.sum(F.col("n") * (F.col("m") - F.col("p")) ** 2).alias("between"),
        F.sum("n").alias("n"), F.count("*").alias("groups")).first()
    within = max(spread["within"] or 0.0, 1e-9) / max(1, spread["n"] or 1)
    between = max((spread["between"] or 0.0) - within * (spread["groups"] or 0), 0.0) / max(1, spread["n"] or 1)
    pull = min(MOST_SHRINKAGE, within / between) if between else MOST_SHRINKAGE
    return groups.withColumn("mean", (F.col("total") + pull * prior) / (F.col("n") + pull))


def site_priors(scored: DataFrame) -> tuple[DataFrame, float]:
    """Mean quality per (host, path), and the mean of all of ``scored`` (host, path, p)."""
    paths = materialize(
        scored.groupBy("host", "path")
        .agg(F.count("*").alias("n"), F.sum("p").alias("total"), F.sum(F.col("p") ** 2).alias("squares"))
        .coalesce(8), "quality_paths")
    whole = paths.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).first()
    overall = (whole["total"] or 0.0) / whole["n"] if whole["n"] else 0.5
    hosts = shrunk(paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares"))),
                   F.lit(overall)).select("host", F.col("mean").alias("host_mean"))
    by_path = shrunk(paths.join(hosts, "host"), F.col("host_mean"))
    return materialize(by_path.select("host", "path", "host_mean", F.col("mean").alias("path_mean"))
                       .coalesce(8), "quality_sites"), overall


def log_odds(p: Column) -> Column:
    """Log-odds of ``p``, finite at 0 and 1."""
    kept = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(kept / (1 - kept))


def score_quality(documents: DataFrame, labels: DataFrame, site: str = "source") -> DataFrame:
    """``documents`` with quality_evidence, quality_site and quality_score (0 to 1) added.

    quality_evidence is the probability by the text alone, quality_site the
    shrunk mean of its path, quality_score the two combined.
    """
    coefficients, intercept = fit_evidence(labelled_sample(documents, labels, "quality"))
    evidence = text_evidence(F.col("text"), coefficients, intercept)
    host, path = site_parts(F.col(site))
    sites, overall = site_priors(documents.select(
        host.alias("host"), path.alias("path"), (1 / (1 + F.exp(-evidence))).alias("p")))
    sites = sites.select(*(F.col(c).alias(f"quality_{c}") for c in ("host", "path", "path_mean")))
    joined = (documents.withColumns({"quality_host": host, "quality_path": path})
              .join(sites, ["quality_host", "quality_path"])
              .withColumn("quality_log_odds", evidence))
    combined = F.col("quality_log_odds") + log_odds(F.col("quality_path_mean")) - log_odds(F.lit(overall))
    return joined.select(
        *(F.col(c) for c in documents.columns),
        (1 / (1 + F.exp(-F.col("quality_log_odds")))).alias("quality_evidence"),
        F.col("quality_path_mean").alias("quality_site"),
        (1 / (1 + F.exp(-combined))).alias("quality_score"))
