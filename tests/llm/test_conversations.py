"""Repair of conversations.  All turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from tablero.llm import conversation_repair

NEXT = {0: 2, 1: 2, 2: 3, 3: 2}


def best_of_all(codes):
    """Cheapest edits by trying all of them, with up to three insertions in a row."""

    @lru_cache(None)
    def rest(at, state, inserts):
        ways = [(0, "")] if at == len(codes) and state in (0, 3) else []
        then = lambda cost, letter, *item: ways.append((lambda found: (cost + found[0], letter + found[1]))(rest(*item)))
        if inserts:
            then(2, "I", at, NEXT[state], inserts - 1)
        if at < len(codes):
            initial, fault = divmod(codes[at], 4)
            then(3, "D", at + 1, state, 3)
            if fault in (0, 3):
                more = int(fault == 3)
                then(2 + more, "R", at + 1, NEXT[state], 3)
                if (initial, state) == (0, 0) or initial in (1, 2) and initial + 1 == NEXT[state]:
                    then(more, "K", at + 1, initial + 1, 3)
        return min(ways, default=(10**6, ""))

    return rest(0, 0, 3)


def test_cheapest_edits(monkeypatch):
    draw = random.Random(4)
    for size in [*range(8)] * 200:
        codes = bytes(4 * draw.randrange(4) + draw.choice([0, 0, 0, 1, 2, 3]) for _ in range(size))
        assert conversation_repair.cheapest_edits(codes) == best_of_all(codes), codes
    long = bytes(4 * draw.randrange(4) + draw.choice([0, 0, 1, 3]) for _ in range(500))
    whole = conversation_repair.cheapest_edits(long)
    monkeypatch.setattr(conversation_repair, "BLOCK", 7)
    assert conversation_repair.cheapest_edits(long) == whole


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 3, "assistant", "Hello."),
        (2, 5, "assistant", "Yes"), (2, 1, "user", " \n"), (2, 7, "user", "Why?"), (2, 7, "user", "Why?"),
        (3, None, None, None), (3, None, None, None),
        (4, 1, "user", "é" * 200_000 + "."), (4, 2, "tool", "ran."),
        (None, 9, "user", "Who?"), (None, None, "assistant", "Me."),
    ]
    return spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn long, role string, text string, audit string")


def test_plans(turns):
    found = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.plan_repairs(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (4, 1, 1, 1, 1, 11, "DDKDI"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 1, 2, "KR"),
        None: (0, 0, 0, 0, 0, 4, "IKKI"),
    }


def test_repaired_turns(turns):
    plans = conversation_repair.plan_repairs(turns).checkpoint()
    repaired = conversation_repair.repair(turns, plans).checkpoint()
    texts = {}
    for r in repaired.collect():
        texts.setdefault(r["conv_id"], []).append((r["position"], r["role"], r["text"]))
    assert set(texts) == {1, 2, 4, None}
    for rows in texts.values():
        roles = [role for _, role, _ in rows if role != "system"]
        assert [p for p, *_ in rows] == list(range(len(rows))) and roles == ["user", "assistant"] * (len(roles) // 2)
    assert texts[4][1] == (1, "assistant", "ran.") and len(texts[4][0][2]) == 200_001
    digests = {r[0]: r[1] for r in conversation_repair.digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(f"{role}:{text}" for _, role, text in v).encode()).hexdigest() for k, v in texts.items()}


def test_no_turns(turns):
    plans = conversation_repair.plan_repairs(turns.limit(0))
    assert plans.count() == 0 and conversation_repair.digests(conversation_repair.repair(turns.limit(0), plans)).count() == 0
