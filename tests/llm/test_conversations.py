"""Conversation repair against an exhaustive search. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest

from plancast.llm import conversations as module
from plancast.llm.conversations import digests, repair

COLUMNS = "conv_id long, turn long, role string, text string, place string, fault int"


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        shown = text.rstrip(" \t\n\x0b\f\r")
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows, faults):
    """Every repair worth trying, by extending all of them turn by turn."""
    may = {"": "su", "s": "u", "u": "a", "a": "u"}
    named = {"u": "user", "a": "assistant"}

    def grown(repairs):
        out, new = set(repairs), repairs
        for _ in range(3):
            new = {(cost + 3, audit + "I", r, done + (f"{named[r]}:",)) for cost, audit, last, done in new for r in may[last] if r in named}
            out |= new
        least = {}
        for cost, _, last, _ in out:
            least[last] = min(cost, least.get(last, cost))
        return {r for r in out if r[0] == least[r[2]]}

    repairs = grown({(0, "", "", ())})
    for (_, role, text), fault in zip(rows, faults):
        new = {(cost + 4, audit + "D", last, done) for cost, audit, last, done in repairs}
        if fault not in ("blank", "duplicate"):
            more = 3 if fault else 0
            for cost, audit, last, done in repairs:
                if role[:1] and role[:1] in may[last]:
                    new.add((cost + more, audit + "K", role[:1], done + (f"{role}:{text}",)))
                new |= {(cost + more + 3, audit + "R", r, done + (f"{named[r]}:{text}",)) for r in may[last] if r in named}
        repairs = grown(new)
    cost, audit, _, done = min(r for r in repairs if r[2] in ("", "a"))
    return cost, audit, hashlib.sha256("\n".join(done).encode()).hexdigest()


@pytest.mark.parametrize("piece", [module.PIECE_TURNS, 2])
def test_repairs_equal_exhaustive_search(spark, monkeypatch, piece):
    """Random roles and texts, some turns without a number, role or text, in one piece or many."""
    monkeypatch.setattr(module, "PIECE_TURNS", piece)
    pick = random.Random(2)
    rows = []
    for conv in [*range(250), None]:
        for _ in range(pick.randint(1, 8)):
            rows.append((conv, pick.choice([None, *range(9)]), pick.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                         pick.choice(["Yes.", "No!", "Why?\n", "cut", "other cut", " \t", "", None]) , "x", 1))
    rows += [(900, k, ("user", "assistant")[k % 2], f"Turn {k}.", "x", 1) for k in range(600) if k != 301]
    reports, repaired = repair(spark.createDataFrame(rows, COLUMNS).repartition(7))
    hashes = {r.conv_id: r.repaired_sha256 for r in digests(repaired).collect()}
    found = {r.conv_id: r for r in reports.collect()}
    assert len(found) == 252
    assert (found[900].gaps, found[900].cost, found[900].audit) == (1, 3, "K" * 299 + "KKI" + "K" * 298)
    for conv, group in groupby(sorted(rows[:-599], key=lambda r: (r[0] is not None, r[0])), key=lambda r: r[0]):
        turns = sorted(((t, " " if r is None else r, " " if x is None else x) for _, t, r, x, *_ in group),
                       key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        faults, r = faults_of(turns), found[conv]
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        numbers = {t[0] for t in turns} - {None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        empty = hashlib.sha256(b"").hexdigest()
        assert (r.cost, r.audit, hashes.get(conv, empty)) == cheapest(turns, faults)


def test_no_turns(spark):
    reports, repaired = repair(spark.createDataFrame([], COLUMNS))
    assert reports.count() == repaired.count() == digests(repaired).count() == 0
