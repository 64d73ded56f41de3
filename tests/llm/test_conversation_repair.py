"""Cheapest edits against a plain table of all ways, and odd conversations made up for the test."""

from __future__ import annotations

import random

from reelflow.llm import conversation_repair as repair

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain(codes: str) -> tuple[int, str]:
    """Price and initials by working back from the end; two inserted turns in a row are enough."""
    after = {"": (0, ""), "a": (0, "")}
    for row in range(len(codes), -1, -1):
        here = {}
        if row == len(codes):
            here = dict(after)
        else:
            extra = 3 * codes[row].isupper()
            for last in ("", "s", "u", "a"):
                ways = [(4 + after[last][0], "D" + after[last][1])] if last in after else []
                for role in "sua":
                    to = NEXT.get((last, role))
                    if to in after and codes[row] != "x" and (role == codes[row].lower() or role != "s"):
                        price, edit = (0, "K") if role == codes[row].lower() else (3, "R")
                        ways.append((price + extra + after[to][0], edit + after[to][1]))
                if ways:
                    here[last] = min(ways)
        for _ in range(3):
            for (last, role), to in NEXT.items():
                if role != "s" and to in here:
                    way = (3 + here[to][0], "I" + here[to][1])
                    here[last] = min(here.get(last, way), way)
        after = here
    return after[""]


def rows_of(codes: str) -> list[dict]:
    roles = {"s": "system", "u": "user", "a": "assistant"}
    return [{"turn": i, "role": roles.get(c.lower(), "tool"), "text": str(i),
             "fault": "blank" if c == "x" else "truncated" if c.isupper() else None} for i, c in enumerate(codes)]


def test_edits_are_cheapest_and_first_in_order(monkeypatch):
    rng = random.Random(3)
    for n in range(2500):
        codes = "".join(rng.choices("uaUAsSoOx", (8, 8, 3, 3, 2, 1, 1, 1, 3), k=rng.randrange(16)))
        assert repair.cheapest_edits(codes, "", repair.ENDS)[:2] == plain(codes), codes
        monkeypatch.setattr(repair, "PIECE", 1 + n % 5)
        edits = list(repair.mended(rows_of(codes)))
        if codes:
            assert (sum(e["cost"] for e in edits), "".join(e["edit"] for e in edits)) == plain(codes), codes


def test_long_conversation_is_handed_out_in_pieces():
    codes = "ua" * 5000 + "u"
    edits = repair.mended(rows_of(codes))
    assert next(edits)["edit"] == "K"
    assert "".join(e["edit"] for e in edits) == "K" * 9999 + "KI"


def test_odd_conversations(spark):
    turns = [(1, None, "user", "Hi?", 0), (1, 1, "assistant", "Yes.\x0b", 0), (1, 4, "assistant", "Yes.\x0b", 0), (1, 4, "user", None, 0),
             (2, 0, "assistant", " \n", 0), (3, 5, None, "so", 0), (3, 7, "user", "and then ", 0), (None, 1, "system", "Be kind!", 0)]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, fault int")
    repaired = repair.repair_conversations(table)
    got = {r.conv_id: tuple(r)[1:8] for r in repair.repair_report(repaired).collect()}
    assert got == {1: (2, 0 + 1, 1, 0, 1, 8, "KKDD"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (1, 0, 0, 2, 1, 8, "DD"),
                   None: (0, 0, 0, 0, 0, 4, "D")}
    kept = [(r.conv_id, r.new_role, r.text) for r in repaired.where("edit <> 'D'").collect()]
    assert kept == [(1, "user", "Hi?"), (1, "assistant", "Yes.\x0b")]
    assert repair.repair_report(repair.repair_conversations(table.limit(0))).isEmpty()
