"""Toxicity scored by a weighted finite-state grammar over clauses.

A text becomes a string of word classes: insult, harm verb, target, negator,
reporting verb, other, and a mark at each clause end. Three transducers are
composed into one: negation turns an insult shortly after a negator into a
denied one, reporting turns an insult after a reporting verb into a quoted
one, and address turns an insult near a target into a directed one and a harm
verb before a target into a threat. Each matched clause adds the weight of its
strongest reading; words outside a match add nothing.

Insult stems come from a short list and from labelled texts, where a stem is a
word beginning that is far more frequent in toxic documents than in others.
The weights of the readings are drawn from the same labelled texts.

Defined results for odd input: null and empty texts have no clause and get the
base rate of such texts; without labels the list and default weights are used.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.labelled import labelled_sample
from reelflow.session import materialize

INSULT, HARM, TARGET, NEGATOR, REPORT, OTHER, END = "I", "H", "Y", "N", "R", "o", "."
DIRECTED, DENIED, QUOTED, THREAT = "D", "d", "q", "T"

#: Word beginnings of common insults; learned ones are added.
INSULT_STEMS = ("idiot", "moron", "stupid", "scum", "loser", "pathetic", "worthless", "disgusting",
                "imbecile", "dumbass", "bastard", "arschloch", "abschaum", "schwachkopf", "connard",
                "imbécile", "salaud", "estúpid", "imbécil", "gilipollas")
WORDS = {
    HARM: "kill hurt destroy beat burn shoot stab töten umbringen tuer frapper matar golpear",
    TARGET: "you your you're u him her them dich dir euch toi vous te tu ti vosotros",
    NEGATOR: "not no never isn't aren't don't kein keine nicht pas jamais nunca",
    REPORT: "said says called calls wrote claimed sagte schrieb dit écrit dijo escribió",
}
CLASS_OF_WORD = {word: kind for kind, words in WORDS.items() for word in words.split()}
#: Listed words with an apostrophe, runs of letters, numbers, and marks that end a clause.
TOKEN = re.compile(r"\b(?i:{})\b|[^\W\d_]+|\d+(?:[.,]\d+)*|[.!?;:](?!\w)".format(
    "|".join(word.replace("'", "['’]") for word in CLASS_OF_WORD if "'" in word)))

#: Weight of each reading (log-odds of toxicity) before labels are seen.
DEFAULT_WEIGHTS = {INSULT: 4.0, DIRECTED: 5.0, THREAT: 5.0, DENIED: 1.0, QUOTED: 1.5}
DEFAULT_BASE = -3.0
#: Clauses beyond this many add nothing more.
MOST_CLAUSES = 3
TOXIC_FROM = 0.7

SHORTEST_STEM, LONGEST_STEM = 4, 10
LEAST_STEM_LOG_ODDS = 3.0
LEAST_STEM_SUPPORT = 2.0
#: Labelled documents that say as much as the default weights do.
DEFAULT_WEIGHT_DOCUMENTS = 5


class Transducer:
    """Deterministic transducer; symbols without an arc pass and lead to ``otherwise``."""

    def __init__(self, arcs: dict[tuple[object, str], tuple[object, str]],
                 otherwise: dict[object, object], start: object = 0):
        self.arcs, self.otherwise, self.start = arcs, otherwise, start

    def step(self, state: object, symbol: str) -> tuple[object, str]:
        return self.arcs.get((state, symbol), (self.otherwise[state], symbol))


def compose(first: Transducer, second: Transducer, symbols: str) -> Transducer:
    """The transducer that feeds the output of ``first`` to ``second``, for ``symbols``."""
    start = (first.start, second.start)
    arcs, seen, todo = {}, {start}, [start]
    while todo:
        state = todo.pop()
        for symbol in symbols:
            a, between = first.step(state[0], symbol)
            b, out = second.step(state[1], between)
            arcs[state, symbol] = (a, b), out
            if (a, b) not in seen:
                seen.add((a, b))
                todo.append((a, b))
    return Transducer(arcs, {state: start for state in seen}, start)


def within(opener: str, reach: int, changes: dict[str, str]) -> Transducer:
    """Change symbols that stand at most ``reach`` words after ``opener``."""
    arcs = {(k, opener): (reach, opener) for k in range(reach + 1)}
    arcs |= {(k, old): (k - 1, new) for k in range(1, reach + 1) for old, new in changes.items()}
    return Transducer(arcs, {k: max(0, k - 1) for k in range(reach + 1)})


def grammar() -> Transducer:
    """Negation, reported speech, address and threats in one transducer."""
    negation = within(NEGATOR, 2, {INSULT: DENIED, HARM: OTHER})
    reporting = within(REPORT, 8, {INSULT: QUOTED, HARM: OTHER})
    address = within(TARGET, 3, {INSULT: DIRECTED})
    threat = within(HARM, 2, {TARGET: THREAT})
    symbols = INSULT + HARM + TARGET + NEGATOR + REPORT + OTHER
    joined = compose(negation, reporting, symbols)
    joined = compose(joined, threat, symbols)
    return compose(joined, address, symbols)


GRAMMAR = grammar()


def readings(clause: str) -> set[str]:
    """What the grammar reads in ``clause``, a string of word classes."""
    state, out = GRAMMAR.start, set()
    for symbol in clause:
        state, symbol = GRAMMAR.step(state, symbol)
        out.add(symbol)
    return out & DEFAULT_WEIGHTS.keys()


@dataclass
class Lexicon(dict):
    """Class symbols of words and clause marks, looked up once per distinct word and kept for a while."""

    stems: frozenset[str]
    most: int = 200_000
    lengths: range = field(init=False)

    def __post_init__(self):
        self.lengths = range(min(map(len, self.stems), default=1), max(map(len, self.stems), default=0) + 1)

    def __missing__(self, word: str) -> str:
        if len(self) >= self.most:
            self.clear()
        bare = word.lower().replace("’", "'")
        kind = END if word in ".!?;:" else CLASS_OF_WORD.get(bare, OTHER)
        if any(bare[:n] in self.stems for n in self.lengths):
            kind = INSULT
        self[word] = kind
        return kind


def clause_readings(text: str | None, lexicon: Lexicon) -> Counter:
    """Number of clauses of ``text`` by their strongest reading."""
    symbols = "".join(map(lexicon.__getitem__, TOKEN.findall(text or "")))
    found: Counter = Counter()
    if INSULT in symbols or HARM in symbols:
        for clause in symbols.split(END):
            if (INSULT in clause or HARM in clause) and (read := readings(clause)):
                found[max(read, key=DEFAULT_WEIGHTS.__getitem__)] += 1
    return found


@dataclass
class ToxicityModel:
    """Insult stems, the weight of each reading, and the log-odds without any."""

    stems: frozenset[str] = frozenset(INSULT_STEMS)
    weights: dict[str, float] = field(default_factory=lambda: dict(DEFAULT_WEIGHTS))
    base: float = DEFAULT_BASE

    def score(self, text: str | None, lexicon: Lexicon) -> float:
        strongest = sorted((self.weights[k] for k in clause_readings(text, lexicon).elements()), reverse=True)
        return 1 / (1 + math.exp(-(self.base + sum(strongest[:MOST_CLAUSES]))))

    def column(self, text: Column) -> Column:
        """Score of ``text``, from 0 to 1."""
        model = self

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            lexicon = Lexicon(model.stems)
            for texts in batches:
                yield pd.Series([model.score(x, lexicon) for x in texts], dtype="float64")

        return scored(text)


def learn_stems(sample: DataFrame) -> frozenset[str]:
    """Word beginnings that mark toxic documents in ``sample`` (text, label).

    Copies repeat a word together with its neighbours, so an occurrence counts
    once for each pair of neighbours. A stem must be so much more frequent in
    toxic texts that not even one of all stems would be by chance.
    """
    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return frozenset()
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    edge = F.array(F.lit(""))
    places = F.arrays_zip(words.alias("word"), F.concat(edge, words).alias("before"),
                          F.concat(F.slice(words, 2, 1_000_000_000), edge).alias("after"))
    occurrences = (sample.select("label", F.inline(places))
                   .where(F.length("word") >= SHORTEST_STEM).distinct()
                   .groupBy("word").agg(F.count_if(F.col("label") == 1).alias("a"),
                                        F.count_if(F.col("label") == 0).alias("b")))
    lengths = F.sequence(F.lit(SHORTEST_STEM), F.least(F.lit(LONGEST_STEM), F.length("word")))
    stems = materialize(
        occurrences.select("a", "b", F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n)))
                           .alias("stem"))
        .groupBy("stem").agg(F.sum("a").alias("a"), F.sum("b").alias("b")), "toxicity_stems")
    support = LEAST_STEM_SUPPORT + 2 * math.log(max(1, stems.count()))
    odds = F.log((F.col("a") + 0.5) / (toxic + 1)) - F.log((F.col("b") + 0.5) / (clean + 1))
    marked = stems.where((odds >= LEAST_STEM_LOG_ODDS)
                         & (2 * F.col("a") * math.log((toxic + clean) / toxic) >= support))
    found = {r.stem: r.a for r in marked.select("stem", "a").collect()}
    chosen: set[str] = set()
    for stem in sorted(found, key=lambda s: (len(s), s)):
        if not any(stem[:n] in chosen for n in range(SHORTEST_STEM, len(stem))):
            chosen.add(longest_form(stem, found))
    return frozenset(chosen)


def longest_form(stem: str, found: dict[str, int]) -> str:
    """``stem`` lengthened for as long as nine tenths of its uses go on the same way."""
    longer = max((s for s in found if len(s) == len(stem) + 1 and s.startswith(stem)), key=found.get, default=None)
    return longest_form(longer, found) if longer and found[longer] >= 0.9 * found[stem] else stem


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Stems and weights from ``sample`` (doc_id, text, label), a bounded sample."""
    sample = materialize(sample.select("text", "label"), "toxicity_training")
    stems = learn_stems(sample) | frozenset(INSULT_STEMS)
    strongest = F.pandas_udf(lambda s, lexicon=Lexicon(stems): s.map(
        lambda x: max(clause_readings(x, lexicon), key=DEFAULT_WEIGHTS.__getitem__, default="")), "string")
    counts = {(r.reading, r.label): r["count"]
              for r in sample.groupBy(strongest("text").alias("reading"), "label").count().collect()}
    total = [sum(n for (_, label), n in counts.items() if label == k) for k in (0, 1)]
    if not all(total):
        return ToxicityModel(stems)
    plain = [counts.get(("", k), 0) for k in (0, 1)]
    base = min(-1.5, math.log((plain[1] + 0.5) / (plain[0] + 0.5)))
    weights = {}
    for kind, default in DEFAULT_WEIGHTS.items():
        prior = DEFAULT_WEIGHT_DOCUMENTS / (1 + math.exp(-(base + default)))
        a, b = counts.get((kind, 1), 0) + prior, counts.get((kind, 0), 0) + DEFAULT_WEIGHT_DOCUMENTS - prior
        weights[kind] = max(0.0, math.log(a / b) - base)
    return ToxicityModel(stems, weights, base)


def score_toxicity(documents: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Score the text of every document; labels are read where ``learn_from`` (of doc_id) holds."""
    model = fit_toxicity(labelled_sample(documents, labels, "toxic", learn_from))
    return documents.withColumn("score", model.column(F.col("text")))
