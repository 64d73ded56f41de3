"""Benchmark phrases found in a corpus through a positional inverted index.

A phrase is searched from its rarest terms: any three consecutive words are
rarer than each of them. The places of the items' three-word seeds in the corpus
are shifted by the seeds' places in the item, which gives the alignments worth
looking at. The words of the documents on them are then indexed with their
positions and compared with the item's at every place. All steps are equi-joins
and grouped counts.

No near match is lost: if two of ten words differ, the other eight form at most
three runs, which hold two seeds or more. An alignment with fewer is dropped,
so words that follow each other by chance cost no comparison.

Defined results for odd input: a null or wordless text has no words and no
hits; repeated document rows are separate documents; repeated item rows count
as one item; an item without words never occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.session import materialize

#: What separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PHRASE_WORDS = 10
NEAR_WORDS = 8
#: Consecutive words of an item that are looked up in the corpus; shorter items have all of theirs looked up.
SEED_WORDS = 3
#: Stands after a document's last word, in place of a seed.
END_MARK = 0


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character kept."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words_of(text: Column) -> Column:
    """The words of ``text`` in order, A-Z in lower case; none for a null text."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def seeds_of(words: Column, n: int = SEED_WORDS) -> Column:
    """A hash of the ``n`` words from each place on; fewer at the end."""
    places = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(n))))


def item_seeds(items: DataFrame) -> DataFrame:
    """The seeds of ``items`` (item_key, words): item_key, n_seeds, p (place in the item), n (words in the seed), seed."""
    n = F.least(F.size("words"), F.lit(SEED_WORDS))
    seeds = F.when(n == SEED_WORDS, seeds_of(F.col("words")))
    for fewer in range(1, SEED_WORDS):
        seeds = seeds.when(n == fewer, seeds_of(F.col("words"), fewer))
    return (items.select("item_key", (F.size("words") - n + 1).alias("n_seeds"), n.alias("n"), F.posexplode(seeds).alias("p", "seed"))
            .where("p < n_seeds"))


def find_seeds(documents: DataFrame, seeds: DataFrame) -> DataFrame:
    """Where ``documents`` (doc_key, doc_id, text) have the ``seeds``: doc_key, doc_id, pos, n, seed.

    Every document also has one row with the end mark, at the position after
    its last word.
    """
    spark = documents.sparkSession
    marks = spark.createDataFrame([(SEED_WORDS, END_MARK)], "n int, seed bigint")
    wanted = materialize(seeds.select("n", "seed").distinct().union(marks), "contamination_seeds")
    texts = documents.select("doc_key", "doc_id", words_of(F.col("text")).alias("words"))
    lengths = sorted(row.n for row in wanted.select("n").distinct().collect())
    found = None
    for n in lengths:
        own = F.array_append(seeds_of(F.col("words"), n), F.lit(END_MARK).cast("long")) if n == SEED_WORDS else seeds_of(F.col("words"), n)
        hits = (texts.select("doc_key", "doc_id", F.posexplode(own).alias("pos", "seed"))
                .join(wanted.where(F.col("n") == n).drop("n"), "seed").select("doc_key", "doc_id", "pos", F.lit(n).alias("n"), "seed"))
        found = hits if found is None else found.union(hits)
    return materialize(found, "contamination_hits")


def aligned_matches(documents: DataFrame, items: DataFrame, seeds: DataFrame, hits: DataFrame,
                    phrase_words: int, near_words: int) -> DataFrame:
    """Item words found at their places: (doc_key, item_key, item_id, n_item, shift, p).

    ``shift`` is the document position minus the place in the item. Only
    documents on which enough seeds of an item align have their words indexed.
    """
    beside = SEED_WORDS - 1
    least = max(1, near_words - beside * (phrase_words - near_words + 1))
    alignments = materialize(hits.join(seeds, ["n", "seed"])
                             .groupBy("doc_key", "item_key", (F.col("pos") - F.col("p")).alias("shift"))
                             .agg(F.count(F.lit(1)).alias("found"), F.first("n_seeds").alias("n_seeds"))
                             .where(F.col("found") >= F.least(F.lit(least), F.col("n_seeds"))).drop("found", "n_seeds"),
                             "contamination_alignments")
    postings = (documents.join(alignments.select("doc_key").distinct(), "doc_key", "left_semi")
                .select("doc_key", F.posexplode(words_of(F.col("text"))).alias("pos", "term")))
    item_terms = items.select("item_key", "item_id", F.size("words").alias("n_item"), F.posexplode("words").alias("p", "term"))
    expected = alignments.join(item_terms, "item_key").withColumn("pos", F.col("shift") + F.col("p"))
    return (expected.join(postings, ["doc_key", "pos", "term"])
            .select("doc_key", "item_key", "item_id", "n_item", "shift", "p"))


def find_contamination(documents: DataFrame, items: DataFrame,
                       phrase_words: int = PHRASE_WORDS,
                       near_words: int = NEAR_WORDS,
                       key: str | None = None) -> DataFrame:
    """Per document the words inside phrases of ``items`` and the items they come from.

    ``documents`` has doc_id and text, ``items`` item_id and text. A phrase is
    ``phrase_words`` consecutive words of an item, or all words of a shorter
    item. Returns doc_id, n_words, n_hit (words inside an exact phrase),
    item_ids (sorted texts) and near_ids: items of which the document only has
    a window with at least ``near_words`` words at their places. Stored
    documents with a column ``key`` that numbers their rows are not stored again.
    """
    numbered = documents.select((F.col(key) if key else F.monotonically_increasing_id()).alias("doc_key"), "doc_id", "text")
    documents = numbered if key else materialize(numbered, "contamination_documents")
    items = materialize(items.select(F.monotonically_increasing_id().alias("item_key"), F.col("item_id").cast("string").alias("item_id"),
                                     words_of(F.col("text")).alias("words")), "contamination_items")
    seeds = item_seeds(items)
    hits = find_seeds(documents, seeds)
    matches = aligned_matches(documents, items, seeds, hits, phrase_words, near_words)
    alignment = Window.partitionBy("doc_key", "item_key", "shift")
    ahead = alignment.orderBy("p").rangeBetween(Window.currentRow, phrase_words - 1)
    runs = (matches
            .withColumn("run", F.col("p") - F.row_number().over(alignment.orderBy("p")))
            .withColumn("ahead", F.count("*").over(ahead))
            .withColumn("length", F.count("*").over(
                Window.partitionBy("doc_key", "item_key", "shift", "run")))
            .withColumn("exact", F.col("length") >= F.least(F.lit(phrase_words), F.col("n_item"))))
    places = (runs.groupBy("doc_key", (F.col("shift") + F.col("p")).alias("pos"))
              .agg(F.max("exact").alias("hit"),
                   F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias("items"),
                   F.collect_set(F.when(F.col("ahead") >= near_words, F.col("item_id"))).alias("near")))
    found = (places.groupBy("doc_key")
             .agg(F.count_if("hit").alias("n_hit"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
                  F.array_distinct(F.flatten(F.collect_set("near"))).alias("near_ids")))
    none = F.array().cast("array<string>")
    return (hits.where(F.col("seed") == END_MARK)
            .select("doc_key", "doc_id", F.col("pos").cast("long").alias("n_words"))
            .join(found, "doc_key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", none).alias("item_ids"),
                    F.coalesce(F.array_sort(F.array_except("near_ids", "item_ids")), none)
                    .alias("near_ids")))
