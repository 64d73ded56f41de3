"""The clause grammar and its learned stems. All insults and texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelflow.llm.toxicity import (DEFAULT_WEIGHTS, INSULT_STEMS, Lexicon, ToxicityModel, clause_readings,
                                   score_toxicity)

LEXICON = Lexicon(frozenset(INSULT_STEMS))


def test_readings_of_clauses():
    read = lambda text: dict(clause_readings(text, LEXICON))
    assert read("You are an idiot. What a moron!") == {"D": 1, "I": 1}
    assert read("This is not stupid.") == {"d": 1}
    assert read("She said that he is an idiot.") == {"q": 1}
    assert read("I will kill you.") == {"T": 1}
    assert read("I kill time. You read.") == {}
    assert read("") == read(None) == {}


def test_insults_beside_marks_and_elisions():
    read = lambda text: dict(clause_readings(text, LEXICON))
    for text in ("tant d'idiots", "l'imbécile", "l’imbécile", "¡imbécil!", "„Idiot“", "«connard»", "_idiot_"):
        assert read(text) == {"I": 1}, text
    assert read("you/idiot") == read("You’re an idiot") == read("you're 1.5 idiots") == {"D": 1}
    assert read("I don't see idiots") == read("It isn’t stupid") == {"d": 1}


def test_denied_insults_weigh_less():
    model = ToxicityModel(weights=dict(DEFAULT_WEIGHTS))
    score = lambda text: model.score(text, LEXICON)
    assert score("you idiot") > score("an idiot") > score("not an idiot") > score("a day")


def test_learns_new_stems_and_holds_on_unseen_rows(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        words = ["".join(rng.choices("abcdefghijkl", k=rng.randint(2, 8))) for _ in range(50)]
        if i % 5 == 0:
            words[rng.randrange(50)] = "zuplork" + rng.choice(["", "en", "ish", "a"])
        rows.append((i, " ".join(words), i % 5 == 0))
    odd = [(2000, None), (2001, ""), (2002, "word " * 60000 + "zuplorken")]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], int(r[2])) for r in rows] + [(None, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels, F.col("doc_id") < 600).collect()}
    assert len(scores) == 903
    assert all((scores[i] >= 0.7) == toxic for i, _, toxic in rows)
    assert scores[2000] == scores[2001] < 0.5 < scores[2002]


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "you idiot"), (1, "you idiot")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score > 0.7 for r in score_toxicity(docs, labels, F.lit(True)).collect()] == [True, True]
    assert score_toxicity(docs.limit(0), labels, F.lit(True)).count() == 0
