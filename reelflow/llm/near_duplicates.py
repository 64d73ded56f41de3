"""Near-duplicate documents through DartMinHash signatures.

A text is a weighted set of word shingles. Hashed darts are thrown into each
shingle's region, whose width is the shingle's weight, and every coordinate of
the signature keeps the earliest dart that hit it. Two texts agree in a
coordinate with the probability of their weighted Jaccard similarity, and a
text takes about k log k darts instead of k hashes for each shingle.

Texts that agree in a band of coordinates are candidates. Inside such a group
each text is compared with the group's shortest text, so a group of thousands
of copies costs one link per copy. Where a group still holds several classes,
an exact set-similarity join finds all links between them: similar texts share
one of their rarest shingles, and have about as many shingles. The shingle sets
of every candidate pair are compared exactly before the pair counts as a link.

Defined results for odd input: null and empty texts are copies of each other;
texts of fewer words than a shingle are one shingle; texts without words are
only like exact copies; repeated rows stay separate members of one class.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelflow.llm.components import connected_components
from reelflow.session import materialize

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: At similarity 0.8 a pair misses all of 24 bands of 4 coordinates 3 times in a million.
BANDS, BAND_SIZE = 24, 4
#: Texts are joined by classes of size; each class reaches to this many times its smallest size.
SIZE_STEP = 1.05
#: Bits of a set's sketch, which bounds how many shingles two sets don't share.
SKETCH_BITS = 1024
#: Texts that each text meets at a shingle, about, before all that can be similar do.
FEW = 3
#: Keeps rounding from excluding a pair that is just similar enough.
MARGIN = 1e-6

WORD = re.compile(r"\w+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Cumulated probabilities of 0, 1, 2 … darts in a region of area one.
DARTS_IN_REGION = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers from 0 to 1."""
    return (x >> np.uint64(11)) * 2.0**-53


class WordHashes(dict):
    """Hashes of words, each worked out once and kept for a while."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value


WORD_HASHES = WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``text``."""
    words = WORD.findall((text or "").lower())
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    n = min(SHINGLE_WORDS, len(words))
    joined = np.zeros(len(words) - n + 1 if n else 0, np.uint64)
    for i in range(n):
        joined = mixed(joined * MULTIPLIER + hashes[i:i + len(joined)])
    return np.unique(joined)


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates for a set of positive weights.

    An element's plane (weight by time) consists of regions of area one, each
    with its own darts. Only regions up to the time by which all coordinates
    should be hit are opened, and later ones when one was not.
    """
    regions = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), regions)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(regions) - regions, regions)
    base = mixed(elements[owner] + place.astype(np.uint64) * MULTIPLIER)
    until = size * (math.log(size) + 3) / weights.sum()
    while True:
        times = np.arange(math.ceil(until))
        region = mixed(base[:, None] + (times.astype(np.uint64) + np.uint64(1)) * MULTIPLIER).ravel()
        darts = np.searchsorted(DARTS_IN_REGION, unit(region))
        hit = np.repeat(np.arange(len(region)), darts)
        number = np.arange(len(hit)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mixed(region[hit] + (number.astype(np.uint64) + np.uint64(1)) * MULTIPLIER)
        time = times[hit % len(times)] + unit(dart)
        source = hit // len(times)
        inside = (time < until) & (place[source] + unit(mixed(dart + MULTIPLIER)) < weights[owner[source]])
        dart, time = dart[inside], time[inside]
        latest_first = np.argsort(-time, kind="stable")
        coordinate = (mixed(dart ^ MULTIPLIER) % np.uint64(size)).astype(np.int64)
        signature, seen = np.zeros(size, np.uint64), np.zeros(size, bool)
        signature[coordinate[latest_first]] = dart[latest_first]
        seen[coordinate] = True
        if seen.all():
            return signature
        until *= 2


def band_keys(text: str | None) -> list[int]:
    """One key for each band of the signature of ``text``; none without words."""
    own = shingles(text)
    if not len(own):
        return []
    rows = dart_signature(own, np.ones(len(own)), BANDS * BAND_SIZE).reshape(BANDS, BAND_SIZE)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        keys = mixed(keys * MULTIPLIER + column)
    return keys.astype(np.int64).tolist()


def alike(first: Column, second: Column, least: float) -> Column:
    """Whether the shingle sets of two texts have a Jaccard similarity of ``least`` or more."""

    @F.pandas_udf("boolean")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(map(shingles, a), map(shingles, b), strict=True):
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(bool(common >= least * (len(x) + len(y) - common)) and common > 0)
        return pd.Series(out, dtype="bool")

    return compared(first, second)


def verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts (node, text) are alike."""
    first, second = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return materialize(pairs.join(first, "a").join(second, "b")
                       .where(alike(F.col("text_a"), F.col("text_b"), least)).select("a", "b"), "duplicate_links")


def texts_apart(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Members (node) of the groups that hold several classes."""
    members = (groups.where("n > 2").join(classes, "node", "left")
               .select("band", "node", F.coalesce("root", "node").alias("root")))
    mixed_groups = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return members.join(mixed_groups, "band", "left_semi").select("node").distinct()


def sketch(elements: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of ``elements`` falls on each: 16 numbers of 64 bits.

    Each element that only one of two sets has changes one bit, so the sketches
    of two sets differ in no more bits than the sets do in elements.
    """
    odd = np.bincount((elements.view(np.uint64) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def near_enough(first: str, second: str, least: float) -> Column:
    """Whether the sketches of two entries allow for a similarity of ``least``: no pair that has it is lost."""
    bits = F.aggregate(F.zip_with(f"{first}.sketch", f"{second}.sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b))),
                       F.lit(0), lambda total, n: total + n)
    return bits <= (F.col(f"{first}.size") + F.col(f"{second}.size")) * ((1 - least) / (1 + least)) + MARGIN


def rarest_shingles(texts: DataFrame, least: float) -> DataFrame:
    """The shingles by which similar ``texts`` (node, text) find each other.

    Sorted from rare to frequent, two similar sets share a shingle among the
    first of each, ``firsts``: (node, size, shingle, firsts, reach, sketch),
    ``reach`` being the largest set that can be similar if this is the first
    common shingle.
    Shingles of only one text come first and lead to no other.
    """
    sets = F.pandas_udf(lambda texts: texts.map(lambda x: shingles(x).view(np.int64)), "array<long>")
    sketches = F.pandas_udf(lambda sets: sets.map(sketch), "array<long>")
    stored = materialize(texts.select("node", sets("text").alias("shingles")), "duplicate_shingles")
    own = stored.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = own.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    ordered = (own.join(shared, "shingle").groupBy("node", "size")
               .agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("shared"))
               .withColumn("alone", F.col("size") - F.size("shared")))
    length = F.col("size") - F.ceil(F.col("size") * least - MARGIN) + 1 - F.col("alone")
    left = F.col("size") - F.col("alone") - F.col("place")
    return (ordered.withColumn("length", length.cast("int")).where("length > 0")
            .withColumn("firsts", F.slice("shared", F.lit(1), F.col("length"))["shingle"])
            .select("node", "size", "alone", "firsts", F.posexplode("firsts").alias("place", "shingle"))
            .select("node", "size", "shingle", "firsts",
                    F.floor(left * ((1 + least) / least) - F.col("size") + MARGIN).alias("reach"))
            .where(F.col("reach") >= F.col("size") * least - MARGIN)
            .join(stored.select("node", sketches("shingles").alias("sketch")), "node"))


def missed_pairs(entries: DataFrame, classes: DataFrame, least: float, few: bool) -> DataFrame:
    """Pairs (a, b) of texts in different classes that can be similar, by their rarest shingles ``entries``.

    Members of a shingle's most frequent class need not look for each other,
    so only the others look for partners. They meet all that can be similar,
    each pair at its first common shingle only, or with ``few`` about three of
    those that share shingle and size, other ones for every text.
    """
    step = lambda size: F.floor(F.log(size) / math.log(SIZE_STEP) + MARGIN)
    entries = entries.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    usual = (entries.groupBy("shingle").agg(F.mode("root", True).alias("usual"), F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low < high").select("shingle", "usual"))
    smallest = F.greatest(F.lit(1.0), F.col("size") * least - MARGIN)
    largest = F.least(F.col("reach"), F.col("size") / least + MARGIN)
    fields = ["node", "root", "size", "reach", "sketch"] + ([] if few else ["firsts"])
    seeking = (entries.join(usual, "shingle").where("root <> usual")
               .select("shingle", F.struct(*fields).alias("own"),
                       F.explode(F.sequence(step(smallest) - 1, step(largest))).alias("step")))
    others = entries.select("shingle", F.struct(*fields).alias("other"), step(F.col("size")).alias("step"))
    keys = ["shingle", "step"]
    if few:
        parts = others.groupBy(*keys).agg(F.ceil(F.count("*") / FEW).alias("parts"))
        part = lambda node: F.pmod(F.xxhash64(node, "shingle"), F.col("parts")).alias("part")
        seeking = seeking.join(parts, keys).select(*keys, "own", part("own.node"))
        others = others.join(parts, keys).select(*keys, "other", part("other.node"))
        keys = [*keys, "part"]
    can_be = ((F.col("own.root") != F.col("other.root")) & (F.col("own.size") <= F.col("other.reach"))
              & (F.col("other.size") <= F.col("own.reach")) & near_enough("own", "other", least))
    if not few:
        can_be &= F.col("shingle") == F.get(F.array_intersect("own.firsts", "other.firsts"), F.lit(0))
    return (seeking.join(others, keys).where(can_be)
            .select(F.greatest("own.node", "other.node").alias("a"), F.least("own.node", "other.node").alias("b")).distinct())


def duplicate_classes(documents: DataFrame, key: str = "doc_id", text: str = "text",
                      least: float = LEAST_SIMILARITY) -> DataFrame:
    """The class of every document: (``key``, class_id, class_size).

    ``class_id`` is the smallest key of the class. Documents are in one class
    if a chain of similar texts connects them.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.md5(content))
    keys = F.pandas_udf(lambda texts: texts.map(band_keys), "array<long>")
    rows = materialize(documents.select(F.monotonically_increasing_id().alias("row"), F.col(key), digest.alias("digest"),
                                        F.char_length(content).alias("length"), keys(content).alias("bands")), "duplicate_signatures")
    nodes = materialize(rows.groupBy("digest").agg(F.min("row").alias("node")), "duplicate_texts")
    bands = (rows.join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
             .select(F.col("row").alias("node"), "length", F.explode("bands").alias("band")))
    first = (bands.groupBy("band").agg(F.min(F.struct("length", "node"))["node"].alias("first"), F.count("*").alias("n"))
             .where("n > 1"))
    groups = materialize(bands.join(first, "band").select("band", "node", "first", "n"), "duplicate_groups")

    pairs = groups.where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    wanted = nodes.join(groups.select("node").distinct(), "node")
    texts = materialize(documents.select(digest.alias("digest"), content.alias("text")).join(wanted, "digest")
                        .groupBy("node").agg(F.first("text").alias("text")), "duplicate_candidates")
    links = verified(pairs, texts, least)
    classes = connected_components(links)
    entries = materialize(rarest_shingles(texts.join(texts_apart(groups, classes), "node"), least), "duplicate_prefixes")
    for few in (True, False):  # few links join most texts of a large class, which leaves few pairs for the whole search
        links = links.union(verified(missed_pairs(entries, classes, least, few), texts, least))
        classes = connected_components(links)

    members = (rows.select(key, "digest").join(nodes, "digest").join(classes, "node", "left")
               .select(key, F.coalesce("root", "node").alias("root")))
    named = members.groupBy("root").agg(F.min(key).alias("class_id"), F.count("*").alias("class_size"))
    return members.join(named, "root").select(key, "class_id", "class_size")
