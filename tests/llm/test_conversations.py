"""Repairs compared with a search over all edits of short conversations. All turns here are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ludex.llm import conversations
from ludex.llm.conversations import repair, repair_report, repaired_turns

GRAMMAR = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """The least (cost, audit, repaired turns) by trying every edit that costs no more than deleting all turns."""
    best = (2 * len(turns), "D" * len(turns), [])

    def go(i, cost, audit, out):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and GRAMMAR.fullmatch("".join(r[:1] or "-" for r, _ in out)):
            best = min(best, (cost, audit, out))
        for role in ("user", "assistant"):
            go(i, cost + 5, audit + "I", [*out, (role, "")])
        if i < len(turns):
            role, text, fault = turns[i]
            go(i + 1, cost + 2, audit + "D", out)
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                go(i + 1, cost + more, audit + "K", [*out, (role, text)])
                for other in ("user", "assistant"):
                    go(i + 1, cost + 1 + more, audit + "R", [*out, (other, text)])

    go(0, 0, "", [])
    return best


def made_up_conversation(rng, n):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", "util"]
    return [(rng.choice(roles), f"t{i}.", rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for i in range(n)]


@pytest.mark.parametrize("every", [1, 200])
def test_repairs_are_the_cheapest(monkeypatch, every):
    monkeypatch.setattr(conversations, "SETTLE_EVERY", every)
    rng = random.Random(3)
    for _ in range(300):
        turns = made_up_conversation(rng, rng.randint(0, 5))
        edits = list(repair(iter(turns)))
        kept = [(e.role, e.text) for e in edits if e.action != "D"]
        assert (sum(e.cost for e in edits), "".join(e.action for e in edits), kept) == cheapest(turns), turns


def test_long_conversations_are_handed_out_early():
    rng = random.Random(4)
    turns = made_up_conversation(rng, 5000)
    read = 0

    def counted():
        nonlocal read
        for turn in turns:
            read += 1
            yield turn

    behind = [read - i for i, _ in enumerate(repair(counted()))]
    assert max(behind[1000:4000]) < 2000
    assert len([e for e in repair(iter(turns)) if e.action != "I"]) == 5000


def test_reports_on_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 1, "assistant", "Yes!"), (1, 5, "user", "So"),
        (2, None, None, None), (2, None, "user", "Why?"), (2, None, "user", "Why?"),
        (None, 3, "assistant", "A.\x0b"), (3, 0, "system", "Be kind."), (3, 2, "user", " \t"), (3, 7, "assistant", "x" * 200_000 + "."),
    ]
    turns = spark.createDataFrame([(*r, "c") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    got = {r.conv_id: r for r in repair_report(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1][1:] == (3, 0, 1, 1, 1, 4, "KKDD", sha("user:Hi.\nassistant:Yes!"))
    assert got[2][1:] == (0, 1, 1, 0, 2, 6, "DDD", sha(""))
    assert got[None][1:] == (0, 0, 0, 0, 0, 2, "D", sha(""))
    assert got[3][1:8] == (5, 1, 0, 0, 0, 3, "RDK")
    edits = repaired_turns(turns).collect()
    for conv_id, r in got.items():
        mine = sorted((e.place, e.action, e.role, e.text) for e in edits if e.conv_id == conv_id)
        assert "".join(e[1] for e in mine) == r.audit
        assert sha("\n".join(f"{role}:{text}" for _, action, role, text in mine if action != "D")) == r.repaired_sha256


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(empty).count() == repaired_turns(empty).count() == 0
