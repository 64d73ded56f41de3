"""Damaged conversations mended with the cheapest edits.

A whole conversation is a system turn at most, then user and assistant in
turns, each user turn answered. Rows are kept, given another role or deleted,
and empty turns inserted, at a price for each edit. The edits form a lattice of
(rows read, last role written); the cheapest way through it is found by
searching from both ends until the two searches meet.

Rows count in the order of ``turn``, nulls first, then role and text. Nulls in
role or text are empty texts; rows without a conversation id form one
conversation. Other columns are ignored, and no rows give no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}

# Prices of the edits Keep, Rerole, Delete and Insert, and of a truncated row that stays.
PRICES = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3

# Last role written -> what may follow. A conversation ends empty or after an answer.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")

# Rows that one search covers; longer conversations are searched piece by piece.
PIECE = 256


def _edits(codes: str, row: int, last: str) -> Iterator[tuple[int, str, int, str]]:
    """Edits possible after ``row`` rows with ``last`` written: price, initial, and the place they lead to."""
    if row < len(codes):
        code = codes[row]
        yield PRICES["D"], "D", row + 1, last
        if code != "x":
            extra = TRUNCATED if code.isupper() else 0
            for role in FOLLOWS[last]:
                if role == code.lower():
                    yield PRICES["K"] + extra, "K", row + 1, role
                elif role != "s":
                    yield PRICES["R"] + extra, "R", row + 1, role
    for role in FOLLOWS[last]:
        if role != "s":
            yield PRICES["I"], "I", row, role


@lru_cache(maxsize=1 << 14)
def cheapest_edits(codes: str, start: str, ends: tuple[str, ...]) -> tuple[int, str, str] | None:
    """Price, initials and last role of the cheapest edits; the initials first in ASCII order among equals.

    ``codes`` has one character for each row: x if it must go, else the initial
    of its role, as a capital if the text is truncated. ``start`` is the role
    written before, ``ends`` those that may be the last.
    """
    back = {}
    for row in range(len(codes) + 1):
        for last in FOLLOWS:
            for price, edit, to_row, to_last in _edits(codes, row, last):
                back.setdefault((to_row, to_last), []).append((price, edit, (row, last)))
    ahead = lambda place: ((price, edit, (row, last)) for price, edit, row, last in _edits(codes, *place))
    found = ({(0, start): (0, "")}, {(len(codes), end): (0, "") for end in ends})
    done = (set(), set())
    # Equal prices are taken in the direction of search: a kept row costs nothing and must not be overtaken.
    heaps = ([(0, 0, start)], sorted((0, -len(codes), end) for end in ends))
    best = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = heaps[0][0][0] > heaps[1][0][0]
        price, row, last = heappop(heaps[side])
        place = (abs(row), last)
        if place in done[side]:
            continue
        done[side].add(place)
        initials = found[side][place][1]
        if place in found[1 - side]:
            best = min(best, price + found[1 - side][place][0])
        for more, edit, to in back.get(place, ()) if side else ahead(place):
            way = (price + more, edit + initials if side else initials + edit)
            if to not in done[side] and (to not in found[side] or way < found[side][to]):
                found[side][to] = way
                heappush(heaps[side], (way[0], -to[0] if side else to[0], to[1]))
            if to in found[1 - side]:
                best = min(best, way[0] + found[1 - side][to][0])
    crossings = []
    for place, (price, initials) in found[0].items():
        for more, edit, to in [(0, "", place), *ahead(place)]:
            if to in found[1]:
                crossings.append((price + more + found[1][to][0], initials + edit + found[1][to][1]))
    if not crossings:
        return None
    price, initials = min(crossings)
    return price, initials, _last_role(codes, start, initials)


def _written(codes: str, start: str, initials: str) -> Iterator[tuple[str, int | None, str]]:
    """Each edit with the row it reads and the last role written after it."""
    row, last = 0, start
    for edit in initials:
        if edit != "D":
            last = codes[row].lower() if edit == "K" else FOLLOWS[last][-1]
        yield edit, None if edit == "I" else row, last
        row += edit != "I"


def _last_role(codes: str, start: str, initials: str) -> str:
    last = start
    for _, _, last in _written(codes, start, initials):
        pass
    return last


def _code(row: dict) -> str:
    if row["fault"] in ("blank", "duplicate"):
        return "x"
    initial = row["role"][:1] if row["role"][:1] in ROLES else "o"
    return initial.upper() if row["fault"] == "truncated" else initial


def mended(rows: Iterable[dict]) -> Iterator[dict]:
    """The rows of one conversation with their edits, inserted turns among them.

    A piece is handed out as soon as all ways that are still open agree on how
    it is mended, so few pieces are held at a time.
    """
    waiting, ways, rows = [], {"": (0, "")}, iter(rows)
    piece = list(islice(rows, PIECE))
    while piece:
        following = list(islice(rows, PIECE))
        codes = "".join(map(_code, piece))
        steps = {}
        for ends in [(end,) for end in FOLLOWS] if following else [ENDS]:
            for start, (price, initials) in ways.items():
                way = cheapest_edits(codes, start, ends)
                if way:
                    reached = (price + way[0], initials + way[1], start, way[1])
                    steps[way[2]] = min(steps.get(way[2], reached), reached)
        if not following:
            steps = dict([min(steps.items(), key=lambda step: step[1])])
        waiting.append((piece, codes, {end: step[2:] for end, step in steps.items()}))
        ways, open_ends = {end: step[:2] for end, step in steps.items()}, set(steps)
        for agreed in range(len(waiting), 0, -1):
            if len(open_ends) == 1:
                yield from _hand_out(waiting[:agreed], open_ends.pop())
                del waiting[:agreed]
                least = min(price for price, _ in ways.values())
                ways = {end: (price - least, _since(waiting, end)) for end, (price, _) in ways.items()}
                break
            open_ends = {waiting[agreed - 1][2][end][0] for end in open_ends}
        piece = following


def _since(waiting: list, end: str) -> str:
    """The initials that lead to ``end`` through the pieces not yet handed out."""
    parts = []
    for _, _, steps in reversed(waiting):
        end, initials = steps[end]
        parts.append(initials)
    return "".join(reversed(parts))


def _hand_out(pieces: list, end: str) -> Iterator[dict]:
    chosen = []
    for piece, codes, steps in reversed(pieces):
        start, initials = steps[end]
        chosen.append((piece, codes, start, initials))
        end = start
    for piece, codes, start, initials in reversed(chosen):
        for edit, row, role in _written(codes, start, initials):
            source = piece[row] if row is not None else {"turn": None, "role": None, "text": "", "fault": None}
            new_role = {"D": None, "K": source["role"]}.get(edit, ROLES.get(role))
            cost = PRICES[edit] + (TRUNCATED if edit != "D" and source["fault"] == "truncated" else 0)
            yield source | {"edit": edit, "new_role": new_role, "cost": cost}


def with_faults(turns: DataFrame) -> DataFrame:
    """Add ``fault`` to every row: blank, duplicate, truncated or null, the first that holds."""
    filled = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    said = F.rtrim(F.col("text"), F.lit(WHITE))
    return filled.withColumn("copy", F.row_number().over(same)).withColumn(
        "fault", F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))


MENDED = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                    ("fault", pa.string()), ("edit", pa.string()), ("new_role", pa.string()), ("cost", pa.int64())])
BATCH_ROWS = 4096


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        names = batch.schema.names
        for values in zip(*(column.to_pylist() for column in batch.columns)):
            yield dict(zip(names, values))


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while block := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(block, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` (conv_id, turn, role, text) with its edit, and the inserted turns, in order.

    Columns: conv_id, turn, role and text as they were, fault, edit (K, R, D or
    I), new_role (null if deleted) and cost. The rows of a conversation follow
    each other within a partition.
    """
    def mend(batches):
        conversations = groupby(_rows(batches), key=itemgetter("conv_id"))
        return _batches(({"conv_id": conv_id} | row for conv_id, rows in conversations for row in mended(rows)), MENDED)

    ordered = (with_faults(turns).repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text", "copy").drop("copy"))
    return ordered.mapInArrow(mend, "conv_id bigint, turn bigint, role string, text string, fault string, edit string, "
                                    "new_role string, cost bigint")


REPORT = pa.schema([(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                   + [("audit", pa.string()), ("repaired_sha256", pa.string())])


def _report(conv_id: int | None, rows: Iterable[dict]) -> dict:
    report = dict.fromkeys(REPORT.names[1:7], 0)
    turns, first, before, last, audit, digest = 0, None, None, None, [], hashlib.sha256()
    written = False
    for row in rows:
        audit.append(row["edit"])
        report["cost"] += row["cost"]
        if row["edit"] != "I":
            if row["turn"] is not None and row["turn"] != last:
                first = row["turn"] if first is None else first
                turns, last = turns + 1, row["turn"]
            if row["fault"]:
                report[row["fault"]] += 1
            initial = row["role"][:1]
            report["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
        if row["edit"] != "D":
            digest.update(f"{chr(10) if written else ''}{row['new_role']}:{row['text']}".encode())
            written = True
    report["gaps"] = last - first + 1 - turns if turns else 0
    return report | {"conv_id": conv_id, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: faults, price, edits and a digest of what it became.

    Columns: conv_id, gaps (turn numbers missing), blank, duplicate, truncated,
    illegal (neighbours whose roles don't follow each other), cost, audit (the
    edits' initials), repaired_sha256 (of the lines role:text). It reads the
    rows as they come, without another shuffle.
    """
    def summarise(batches):
        conversations = groupby(_rows(batches), key=itemgetter("conv_id"))
        return _batches((_report(conv_id, rows) for conv_id, rows in conversations), REPORT)

    return repaired.mapInArrow(summarise, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                                          "illegal bigint, cost bigint, audit string, repaired_sha256 string")
