"""The trie, base scores and the model's probabilities. All texts are made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reelflow.llm import language_model as lm
from reelflow.llm.successor_trie import COUNTS, WORD_BITS, SuccessorTrie, quantise


def test_trie_finds_its_grams_and_no_others():
    rng = np.random.default_rng(3)
    contexts = rng.integers(0, 2**38, 3000, dtype=np.uint64) + np.uint64(2**39)
    grams = np.unique(rng.choice(contexts, 20000) << np.uint64(WORD_BITS) | rng.integers(0, 2**WORD_BITS, 20000, dtype=np.uint64))
    counts = rng.geometric(0.05, len(grams))
    trie = SuccessorTrie(grams, counts, 2**63, 2**63)
    found = COUNTS[trie.find(grams)]
    assert (found <= counts).all() and (found >= counts / 1.1 - 1).all() and (found == counts)[counts < 14].all()
    others = np.setdiff1d(np.concatenate([grams + np.uint64(1), rng.integers(2**63, 2**64, 999, dtype=np.uint64)]), grams)
    assert not trie.find(others).any()
    assert not SuccessorTrie(grams[:0], counts[:0]).find(grams).any()


def plain_scores(docs, learned):
    """(tokens, known tokens, all training tokens, base score, score) of each text by the formulas alone."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    own = [[*(text or "").translate(lower).split(), ""] for _, text in docs]
    trained = [words for (i, _), words in zip(docs, own) if learned(i)]
    counts = Counter(w for words in trained for w in words)
    pairs = Counter(p for words in trained for p in zip(["", *words], words))
    triples = Counter(t for words in trained for t in zip(["", *words], words, words[1:]))
    for stored in (pairs, triples):
        stored.update({k: int(COUNTS[quantise(n)]) - n for k, n in stored.items()})
    n, kinds = sum(counts.values()), len(counts)
    for words in own:
        base = score = 0.0
        for i, word in enumerate(words):
            single = (counts[word] + 0.1) / (n + 0.1 * (kinds + 1))
            before = words[i - 1] if i else ""
            chance = (pairs[before, word] + lm.PAIR_WEIGHT * single) / (counts[before] + lm.PAIR_WEIGHT)
            if i:
                context = (words[i - 2] if i > 1 else "", before)
                chance = (triples[(*context, word)] + lm.TRIPLE_WEIGHT * chance) / (pairs[context] + lm.TRIPLE_WEIGHT)
            base, score = base + math.log10(single), score + math.log10(chance)
        yield len(words), sum(w in counts for w in words), n, base, score


def test_scores_equal_the_formulas(spark):
    rng = random.Random(6)
    docs = [(i, " ".join(rng.choice(["a b", "The\tdog", "É é", *[f"w{rng.randrange(900)}"] * 40]) for _ in range(12))) for i in range(90)]
    docs += [(1000, None), (1001, ""), (1002, "unseen Unseen"), (1002, "w1 w2 w3")]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3, "doc_id")
    expected = sorted((i, *rest) for (i, _), rest in zip(docs, plain_scores(docs, lambda i: i % 5 != 0)))
    for sizes in ((), (100, 200)):  # one chunk a task, and many chunks in many parts
        rows = lm.score_texts(df, F.col("doc_id") % 5 != 0, *sizes).select(
            "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").collect()
        assert np.allclose(sorted(map(tuple, rows)), expected, rtol=1e-9)


def test_order_of_rare_words_counts(spark):
    text = " ".join(f"w{i}" for i in range(300))
    docs = [(i, text) for i in range(1, 5)] + [(10, text), (20, " ".join(reversed(text.split()))), (30, text + " a b c" * 50000)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    score = {r.doc_id: r.score for r in lm.score_texts(df, F.col("doc_id") < 10).collect()}
    assert score[10] > score[20] + 100 and score[30] < score[20]


def test_no_training_text_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    assert [(r.n_known, r.score) for r in lm.score_texts(df, F.lit(False)).collect()] == [(0, 0), (0, 0)]
    assert lm.score_texts(df.limit(0), F.lit(True)).count() == 0


def test_shuffled_documents_keep_their_scores(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 50).cast("int")).alias("text"))
    rows = lm.score_texts(docs.repartition("doc_id"), F.lit(True)).select("doc_id", "n_tokens").collect()
    assert sorted(tuple(r) for r in rows) == [(i, i % 50 + 1) for i in range(3000)]
