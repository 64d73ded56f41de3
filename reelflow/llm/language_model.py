"""Texts scored by a smoothed n-gram model learned from the corpus.

The model counts every pair and triple of words of the training texts. A word's
probability after the two words before it is its share of what follows them,
mixed with its probability after one word, and that with its own frequency;
the more often a context was seen, the less is mixed in (Dirichlet smoothing).

1. Tasks gather texts into chunks of a few million tokens. A chunk holds its
   words by number and lists each distinct word and n-gram once, with its count.
2. The lists are cut by hash into parts. One task at a time adds up a part over
   all chunks, keeps its n-grams in a trie and answers every chunk's list.
3. Each chunk meets its answers and scores its texts.

The number of parts follows the number of tokens, so a part stays as small
however large the corpus is. A frequent word is one entry of a chunk's list, and
the successors of a frequent context lie in up to 256 places of the hash range.

Words are told apart by a 64-bit hash. Defined results for odd input: a null
text is empty, and an empty text is just an end; without training texts no word
is known and all have probability one; repeated rows are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from reelflow.llm.successor_trie import COUNTS, WORD_BITS, SuccessorTrie
from reelflow.session import materialize

#: Tokens that a task gathers into one chunk, and list entries that one part should hold.
CHUNK_TOKENS = 1_000_000
PART_ENTRIES = 3_000_000
#: Documents read at a time.
ROWS_TOGETHER = 64
#: Added to every count, that of the unseen word included.
ADDED = 0.1
#: Weight of the shorter context's probability, in occurrences, after one word and after two.
PAIR_WEIGHT, TRIPLE_WEIGHT = 100.0, 10.0
#: The token after the last word; no word is empty.
END = b""
END_HASH = np.uint64(xxh3_64_intdigest(END))

CHUNKS = "chunk long, training boolean, n_tokens long, kept binary, sizes binary, tokens binary, words binary"
LISTS = "part long, chunk long, words binary, word_counts binary, grams binary, gram_counts binary"
ANSWERS = "chunk long, part long, kinds long, word_counts binary, gram_counts binary"


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 ``text``, A-Z in lower case, parted by ASCII white space, and the end."""
    return [*(text or b"").lower().split(), END]


def packed(values: np.ndarray) -> bytes:
    """``values`` compressed, with their first bytes together, then their second ones and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The values of type ``kind`` that ``packed`` was given."""
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def mixed(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A 64-bit hash of each pair of ``a`` and ``b``."""
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def gram(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """An n-gram as one number: a hash of its context and of one byte of its word, then two more of the word.

    The last byte is always zero, so it takes no room in the packed lists.
    """
    low = np.uint64((1 << WORD_BITS) - 1)
    return mixed(context, word >> np.uint64(56)) & ~low | word & low & ~np.uint64(0xFF)


def chunk_grams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pair that ends at each of ``words``, where a triple ends too, and those triples."""
    before = np.concatenate([[END_HASH], words[:-1]])
    inner = np.flatnonzero(before != END_HASH)
    return gram(before, words), inner, gram(mixed(before[inner - 1], before[inner]), words[inner])


def distinct(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``values`` in order, with the sum of their ``counts`` (one each by default)."""
    if counts is None:
        values = np.sort(values)
    else:
        order = np.argsort(values)
        values, counts = values[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])
    if counts is None:
        return values[starts], np.diff(starts, append=len(values))
    return values[starts], np.add.reduceat(counts, starts) if len(starts) else counts


class Places(dict):
    """Words numbered in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


class Gathered:
    """Texts on their way into a chunk."""

    def __init__(self):
        self.places = Places()
        self.rows, self.tokens, self.n_tokens = [], [], 0

    def add(self, kept: pa.RecordBatch, texts: pa.Array) -> None:
        self.rows.append(kept)
        place = self.places.__getitem__
        for text in texts:
            words = tokens(text.as_py())
            self.tokens.append(np.fromiter(map(place, words), np.uint32, len(words)))
            self.n_tokens += len(words)

    def chunk(self, number: int, training: bool) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, self.rows[0].schema) as out:
            for rows in self.rows:
                out.write_batch(rows)
        words = np.fromiter(map(xxh3_64_intdigest, self.places), np.uint64, len(self.places))
        row = (number, training, self.n_tokens, sink.getvalue().to_pybytes(), packed(np.array([len(t) for t in self.tokens])),
               packed(np.concatenate(self.tokens)), packed(words))
        return batch_of([row], CHUNKS)


def batch_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """``rows`` with the column names and types of ``schema``."""
    types = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(zip(*rows, strict=True), fields, strict=True)],
                                      names=[name for name, _ in fields])


def in_chunks(chunk_tokens: int):
    """Rows (kept columns, training, text) gathered into chunks, training texts apart from others."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        gathered: dict[bool, Gathered] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_TOGETHER):
                part = batch.slice(start, ROWS_TOGETHER)
                for training in (True, False):
                    own = part.filter(pc.equal(part.column("training"), training))
                    if own.num_rows:
                        chunk = gathered.setdefault(training, Gathered())
                        chunk.add(own.select(["kept"]), own.column("text"))
                        if chunk.n_tokens >= chunk_tokens:
                            yield gathered.pop(training).chunk(number, training)
                            number += 1
        for training, chunk in gathered.items():
            yield chunk.chunk(number, training)
            number += 1

    return chunks


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of ``batches``, one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def listed(part_bits: int):
    """Every chunk's distinct words and n-grams with their counts in training texts, cut into parts."""
    firsts = np.arange(1 << part_bits, dtype=np.uint64) << np.uint64(64 - part_bits)

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            places = unpacked(row["tokens"], np.uint32)
            words = unpacked(row["words"], np.uint64)
            pairs, _, triples = chunk_grams(words[places])
            grams, gram_counts = distinct(np.concatenate([pairs, triples]))
            order = np.argsort(words)
            words, word_counts = words[order], np.bincount(places, minlength=len(words))[order]
            if not row["training"]:
                gram_counts, word_counts = gram_counts * 0, word_counts * 0
            cuts = [np.append(np.searchsorted(values, firsts), len(values)) for values in (words, grams)]
            for part in range(len(firsts)):
                w, g = (slice(c[part], c[part + 1]) for c in cuts)
                if w.start < w.stop or g.start < g.stop:
                    yield batch_of([(part, row["chunk"], packed(words[w]), packed(word_counts[w].astype(np.uint32)),
                                     packed(grams[g]), packed(gram_counts[g].astype(np.uint32)))], LISTS)

    return lists


def added_up(lists: list[dict], name: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct entries of a part that occur in training texts, and their counts over all chunks."""
    values = np.concatenate([unpacked(x[f"{name}s"], np.uint64) for x in lists])
    counts = np.concatenate([unpacked(x[f"{name}_counts"], np.uint32) for x in lists])
    return distinct(values[counts > 0], counts[counts > 0].astype(np.int64))


def part_answers(part: int, part_bits: int, lists: list[dict]) -> Iterator[pa.RecordBatch]:
    """For each chunk's list of one part, the counts over the whole corpus."""
    words, word_counts = added_up(lists, "word")
    trie = SuccessorTrie(*added_up(lists, "gram"), part << (64 - part_bits), 1 << (64 - part_bits))
    kinds = len(words)
    words, word_counts = np.append(words, np.uint64(2**64 - 1)), np.append(word_counts, 0)
    for x in lists:
        asked = unpacked(x["words"], np.uint64)
        place = np.searchsorted(words, asked)
        counts = np.where(words[place] == asked, word_counts[place], 0)
        yield batch_of([(x["chunk"], part, kinds, packed(counts), packed(trie.find(unpacked(x["grams"], np.uint64))))], ANSWERS)
        kinds = 0


def answered(part_bits: int):
    """Answers to the lists of every part; the rows come in order of part."""

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in groupby(rows_of(batches), itemgetter("part")):
            yield from part_answers(part, part_bits, list(rows))

    return answers


def spread(answers: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """For each of ``grams`` its count, where ``answers`` stand for those of the distinct ones in order."""
    order = np.argsort(grams)
    in_order = grams[order]
    place = np.cumsum(in_order[1:] != in_order[:-1])
    counts = np.empty(len(grams))
    counts[order] = COUNTS[answers[np.concatenate([[0], place])]]
    return counts


def token_logs(words: np.ndarray, counts: np.ndarray, answers: np.ndarray, n_training: int,
               kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each of ``words`` alone, and after the words before it.

    ``counts`` are those of ``words``; ``answers`` stand for the counts of their distinct n-grams.
    """
    single = (counts + ADDED) / (n_training + ADDED * (kinds + 1))
    pairs, inner, triples = chunk_grams(words)
    pair_counts, triple_counts = np.split(spread(answers, np.concatenate([pairs, triples])), [len(pairs)])
    before = np.concatenate([counts[-1:], counts[:-1]])  # the last of the words is an end
    after = (pair_counts + PAIR_WEIGHT * single) / (np.maximum(before, pair_counts) + PAIR_WEIGHT)
    after[inner] = ((triple_counts + TRIPLE_WEIGHT * after[inner])
                    / (np.maximum(pair_counts[inner - 1], triple_counts) + TRIPLE_WEIGHT))
    return np.log10(single), np.log10(after)


def chunk_scores(rows: Iterator[dict], n_training: int, kinds: int) -> pa.RecordBatch:
    """Scores of the texts of one chunk, whose row comes before its answers in order of part."""
    chunk = next(rows)
    answers = [(unpacked(x["word_counts"], np.int64), unpacked(x["gram_counts"], np.uint8)) for x in rows]
    hashes, places = unpacked(chunk["words"], np.uint64), unpacked(chunk["tokens"], np.uint32)
    counts = np.empty(len(hashes), np.int64)
    counts[np.argsort(hashes)] = np.concatenate([a for a, _ in answers])
    counts = counts[places]
    base, score = token_logs(hashes[places], counts, np.concatenate([b for _, b in answers]), n_training, kinds)
    sizes = unpacked(chunk["sizes"], np.int64)
    starts = np.cumsum(sizes) - sizes
    kept = pa.ipc.open_stream(chunk["kept"]).read_all().combine_chunks().column("kept").combine_chunks()
    columns = (sizes, *(np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), base, score)))
    return pa.RecordBatch.from_arrays([kept, *map(pa.array, columns)],
                                      names=["kept", "n_tokens", "n_known", "base_score", "score"])


def scored(n_training: int, kinds: int):
    """Scores of the texts of all chunks; the rows come in order of chunk and part."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(rows_of(batches), itemgetter("chunk")):
            yield chunk_scores(rows, n_training, kinds)

    return scores


def score_texts(documents: DataFrame, training: Column, chunk_tokens: int = CHUNK_TOKENS,
                part_entries: int = PART_ENTRIES) -> DataFrame:
    """Score the text of all ``documents`` by a model of those where ``training`` holds.

    Returns the other columns of ``documents`` and n_tokens, n_known (tokens
    that occur in training texts), train_tokens, base_score (log10 probability
    by single words) and score (by the n-gram model).
    """
    kept = [c for c in documents.columns if c not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    rows = documents.select(F.struct(*kept).alias("kept"), F.coalesce(training, F.lit(False)).alias("training"),
                            F.col("text").cast("binary").alias("text"))
    chunks = materialize(rows.mapInArrow(in_chunks(chunk_tokens), CHUNKS), "language_model_chunks")
    sums = chunks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("all"),
                      F.coalesce(F.sum(F.when(F.col("training"), F.col("n_tokens"))), F.lit(0)).alias("training")).first()
    part_bits = max(1, (2 * sums["all"] // part_entries).bit_length())
    lists = chunks.select("chunk", "training", "tokens", "words").mapInArrow(listed(part_bits), LISTS)
    answers = materialize(lists.repartition(1 << part_bits, "part").sortWithinPartitions("part")
                          .mapInArrow(answered(part_bits), ANSWERS), "language_model_answers")
    kinds = answers.agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0]
    together = (chunks.select("chunk", F.lit(-1).cast("long").alias("part"), "kept", "sizes", "tokens", "words")
                .unionByName(answers.drop("kinds"), allowMissingColumns=True)
                .repartition(1 << part_bits, "chunk").sortWithinPartitions("chunk", "part"))
    result = T.StructType([rows.schema["kept"], *T.StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double")])
    return together.mapInArrow(scored(sums["training"], kinds), result).select(
        "kept.*", "n_tokens", "n_known", F.lit(sums["training"]).cast("long").alias("train_tokens"), "base_score", "score")
