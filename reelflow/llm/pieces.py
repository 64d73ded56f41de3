"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search walks a text once. It keeps scores and backpointers only for the
characters since the last committed boundary; whenever all open paths come
through one boundary, the pieces up to it are final and leave the window.
Vocabularies whose pieces hold spaces only at their start converge before
every space and line end, so the pieces of a word are found once and remembered.

The vocabulary comes from a SentencePiece model file, and the ids are those of
that model. Models with probabilities take the likeliest path. Merge-ranked
models have none: there a piece may follow another only if merging the text of
both gives back these two, which leaves exactly one piece for every end.

Defined results for odd input: a null text stays null; an empty text has no
ids; characters without a piece, and the mark that stands for a space, become
bytes. Every text decodes to itself.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
#: Characters read before the search looks for a common boundary.
LOOK_AFTER = 64
#: Words whose pieces, and pairs of pieces whose merges, a task remembers.
MOST_REMEMBERED = 300_000
#: Documents that leave a task together.
ROWS_TOGETHER = 256
WORD = re.compile(r" *[^ \n]+| +|\n")
#: Score of a byte, below every piece.
BYTE_SCORE = -25.0
#: The step over one character that is written as bytes.
BYTE = (1, BYTE_SCORE, -1)


def vocabulary_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """Path of a model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceCoder:
    """Encodes and decodes texts with the pieces of one model."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        #: Finds all pieces of a text by their ends, the longest first; each has (length, score, id).
        self.pieces = Automaton()
        scores: dict[str, tuple[float, int]] = {}
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i).replace(SPACE_MARK, " ")
            if model.is_byte(i):
                self.byte_ids[value := int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(piece.encode())
                scores[piece] = model.get_score(i), i
        #: Scores by piece if they are merge ranks, which are whole numbers, and not log-probabilities.
        self.ranks = {p: s for p, (s, _) in scores.items()} if all(s.is_integer() for s, _ in scores.values()) else None
        self.follows: dict[tuple[int, int], bool] = {}
        for piece, (score, i) in scores.items():
            if self.ranks is None or self._merged(piece) == [piece]:
                self.pieces.add_word(piece, (len(piece), score, i))
        self.pieces.make_automaton()
        self.longest = max(map(len, self.pieces), default=1)
        self.by_word = not any(" " in piece.lstrip(" ") or "\n" in piece for piece in self.pieces)
        self.remembered: dict[str, array] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short ``text`` after all merges, the best-ranked and leftmost first."""
        parts = list(text)
        while True:
            ranked = [(-self.ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.ranks]
            if not ranked:
                return parts
            _, at = min(ranked)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _may_follow(self, before: int, piece: int) -> bool:
        """Whether merging leaves ``piece`` as it is after the piece ``before``; bytes merge with nothing."""
        if before < 0:
            return True
        known = self.follows.get((before, piece))
        if known is None:
            if len(self.follows) >= MOST_REMEMBERED:
                self.follows.clear()
            pair = [self.bytes_of[before].decode(), self.bytes_of[piece].decode()]
            known = self.follows[before, piece] = self._merged("".join(pair)) == pair
        return known

    def stream(self, parts: Iterable[str]) -> Iterator[int]:
        """Ids of a text that arrives in parts, given out as soon as they are final."""
        window, best, back = "", [0.0], [BYTE]
        for part in parts:
            for start in range(0, len(part), LOOK_AFTER):
                window += part[start:start + LOOK_AFTER]
                self._extend(window, best, back)
                if len(window) >= LOOK_AFTER + self.longest and (cut := self._common_boundary(back)):
                    yield from self._path(window, cut, back)
                    window, best, back = window[cut:], best[cut:], back[cut:]
        yield from self._path(window, len(window), back)

    def _extend(self, window: str, best: list, back: list) -> None:
        """Find the best path to every end in ``window`` that has none yet."""
        end = done = len(best) - 1
        top = best[end]
        settled = -1  # the last character of the one piece that merges allow there
        for last, piece in self.pieces.iter(window, max(0, done + 1 - self.longest)):
            if last < done or last == settled:
                continue
            while end <= last:
                top += BYTE_SCORE
                best.append(top)
                back.append(BYTE)
                end += 1
            start = end - piece[0]
            score = best[start] + piece[1]
            if score > top if self.ranks is None else self._may_follow(back[start][2], piece[2]):
                top = best[end] = score
                back[end] = piece
                if self.ranks is not None:
                    settled = last
        for _ in range(end, len(window)):
            best.append(best[-1] + BYTE_SCORE)
            back.append(BYTE)

    def _common_boundary(self, back: list) -> int:
        """The last boundary that all paths come through which a further piece can extend."""
        open_ends = set(range(len(back) - self.longest, len(back)))
        while len(open_ends) > 1:
            last = max(open_ends)
            open_ends.remove(last)
            open_ends.add(last - back[last][0])
        return open_ends.pop()

    def _path(self, window: str, end: int, back: list) -> list[int]:
        """Ids of the best path to ``end``."""
        ids: list[int] = []
        while end:
            length, _, piece = back[end]
            end -= length
            if piece >= 0:
                ids.append(piece)
            else:
                ids += [self.byte_ids[b] for b in reversed(window[end].encode())]
        return ids[::-1]

    def encode(self, text: str) -> array:
        """Ids of ``text``, which is read as if a space stood before it."""
        if not text:
            return array("i")
        if not self.by_word:
            return array("i", self.stream([" ", text]))
        ids, remembered = array("i"), self.remembered
        for word in WORD.findall(" " + text):
            known = remembered.get(word)
            if known is None:
                if len(remembered) >= MOST_REMEMBERED:
                    remembered.clear()
                known = array("i", self.stream([word]))
                if len(word) <= LOOK_AFTER:
                    remembered[word] = known
            ids += known
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_documents(documents: DataFrame, model_file: str | None = None, text: str = "text") -> DataFrame:
    """``documents`` with piece_ids (array of int) and decodes (whether they give the text back)."""
    coder = documents.sparkSession.sparkContext.broadcast(PieceCoder(model_file or vocabulary_file()))
    kept = [c for c in documents.columns if c not in ("piece_ids", "decodes")]
    documents = documents.select(*kept)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder.value
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_TOGETHER):
                batch = whole.slice(start, ROWS_TOGETHER)
                texts = batch.column(text).to_pylist()
                ids = [None if x is None else own.encode(x) for x in texts]
                decodes = [None if x is None else own.decode(i) == x for x, i in zip(texts, ids, strict=True)]
                offsets, flat = [0], array("i")
                for one in ids:
                    flat += one or array("i")
                    offsets.append(len(flat))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(memoryview(flat), pa.int32()),
                                                 mask=pa.array([i is None for i in ids]))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(decodes, pa.bool_())],
                                                 names=[*kept, "piece_ids", "decodes"])

    schema = T.StructType([*documents.schema.fields, T.StructField("piece_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decodes", T.BooleanType())])
    return documents.mapInArrow(encoded, schema)
