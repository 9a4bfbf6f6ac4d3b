"""Repair of conversations whose turns were lost, emptied, repeated, cut short or given to the wrong speaker.

A repaired conversation has an optional system turn and then exchanges of a user and an
assistant. Turns are kept, given to the other speaker, deleted or inserted, each at a price.
The cheapest repair is the lightest derivation of a goal: an item (place, state) says that the
turns from a place on can be repaired when the roles so far have reached a state. Each
deduction joins such an item with a step before it. Items leave an agenda by ascending cost,
and the first time an item leaves it, its repair is final. Steps cost nothing or more and are put
in front of what follows, so a lighter rest never gives a heavier whole, and ties fall to the
letters of the edits that come first in the alphabet.

Long conversations are cut in pieces of bounded size that are repaired apart, for every state
that they may begin and end in. The same agenda then joins the pieces.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from pyspark.sql.window import Window

from plancast.session import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# What the roles so far end with: nothing, a system turn, a user turn, an assistant turn.
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
GIVEN = {state: {to for role, to in by_role.items() if role != "s"} for state, by_role in NEXT.items()}
COMPLETE = (0, 3)
FAULTS = ["blank", "duplicate", "truncated"]
PIECE_TURNS = 256

# A way past one turn or piece: state before, state after, cost, letters of the edits.
Step = tuple[int, int, int, str]


@lru_cache(maxsize=4096)
def turn_steps(role: str, fault: str | None) -> list[Step]:
    """What can be done with a turn: ``role`` is the first letter of its role."""
    steps = [(state, state, DELETE_COST, DELETE) for state in NEXT]
    if fault in ("blank", "duplicate"):
        return steps
    extra = TRUNCATED_COST if fault else 0
    steps += [(state, by_role[role], extra, KEEP) for state, by_role in NEXT.items() if role in by_role]
    return steps + [(state, to, extra + REROLE_COST, REROLE) for state in NEXT for to in GIVEN[state]]


INSERTIONS: list[Step] = [(state, to, INSERT_COST, INSERT) for state in NEXT for to in GIVEN[state]]


def lightest(steps: list[list[Step]], ends: tuple[int, ...], goals: set[int]) -> dict[int, tuple[int, str]]:
    """Cost and edits of the lightest repair that begins in each of the ``goals`` and ends in one of ``ends``.

    ``steps`` has those of each turn or piece. The agenda is ordered by cost, then by the number of turns
    passed, then by the edits, which are only compared between repairs of the same turns.
    """
    into: list[dict[int, list[Step]]] = [{} for _ in steps]
    for by_end, here in zip(into, steps, strict=True):
        for step in here:
            by_end.setdefault(step[1], []).append(step)
    size = len(steps)
    agenda = [(0, 0, "", state) for state in ends]
    heapq.heapify(agenda)
    final: set[tuple[int, int]] = set()
    found = {}
    while agenda and len(found) < len(goals):
        cost, passed, edits, state = heapq.heappop(agenda)
        if (passed, state) in final:
            continue
        final.add((passed, state))
        if passed == size and state in goals:
            found[state] = cost, edits
        if passed < size:
            for before, _, more, letters in into[size - 1 - passed].get(state, ()):
                heapq.heappush(agenda, (cost + more, passed + 1, letters + edits, before))
        for before, to, more, letters in INSERTIONS:
            if to == state:
                heapq.heappush(agenda, (cost + more, passed, letters + edits, before))
    return found


@lru_cache(maxsize=4096)
def piece_steps(turns: tuple[tuple[str, str | None], ...]) -> list[Step]:
    """The lightest repairs of a piece of a conversation, one for each pair of states."""
    steps = [turn_steps(*turn) for turn in turns]
    return [(before, end, cost, edits) for end in NEXT
            for before, (cost, edits) in lightest(steps, (end,), set(NEXT)).items()]


def first_fault(text: Column) -> Column:
    """blank, truncated or null."""
    shown = F.rtrim(F.translate(text, "\t\n\x0b\f\r", "     "))
    return F.when(shown == "", "blank").when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated")


def judged_turns(placed: DataFrame) -> DataFrame:
    """conv_id, place, turn, first letter of the role, and the first fault of each turn."""
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("place")
    return (placed.select("conv_id", "place", "turn", "role", F.sha2("text", 256).alias("digest"), first_fault(F.col("text")).alias("own"))
            .withColumn("copy", F.row_number().over(same) > 1)
            .select("conv_id", "place", "turn", F.substring("role", 1, 1).alias("letter"),
                    F.when(F.col("copy") & ~F.col("own").eqNullSafe("blank"), "duplicate").otherwise(F.col("own")).alias("fault")))


def gaps_between(last: int | None, turn: int | None) -> int:
    return max(0, turn - last - 1) if last is not None and turn is not None else 0


def is_illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def summary(turns: list[dict]) -> dict:
    """What a piece adds to the report of its conversation, and its lightest repairs."""
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    letters = [t["letter"] for t in turns]
    return {
        "place": turns[0]["place"], "turns": len(turns), "first": min(numbers, default=None), "last": max(numbers, default=None),
        "opens": letters[0], "closes": letters[-1],
        "gaps": sum(map(gaps_between, numbers, numbers[1:])), "illegal": sum(map(is_illegal, letters, letters[1:])),
        **{f: sum(t["fault"] == f for t in turns) for f in FAULTS},
        "steps": [dict(zip(("before", "after", "cost", "edits"), step, strict=True))
                  for step in piece_steps(tuple((t["letter"], t["fault"]) for t in turns))],
    }


def report(pieces: list[dict]) -> dict:
    """Faults and the lightest repair of a conversation; ``parts`` has the edits of each piece.

    ``at`` counts the turns that stand before a part in the repaired conversation.
    """
    steps = [[(s["before"], s["after"], s["cost"], s["edits"]) for s in p["steps"]] for p in pieces]
    cost, audit = lightest(steps, COMPLETE, {0})[0]
    gaps, last, parts, begin, at = 0, None, [], 0, 0
    for p in pieces:
        gaps += p["gaps"] + gaps_between(last, p["first"])
        last = last if p["last"] is None else p["last"]
        end, left = begin, p["turns"]
        while left or p is pieces[-1] and end < len(audit):
            left -= audit[end] != INSERT
            end += 1
        parts.append({"place": p["place"], "at": at, "edits": audit[begin:end]})
        at += end - begin - audit.count(DELETE, begin, end)
        begin = end
    illegal = sum(p["illegal"] for p in pieces) + sum(is_illegal(a["closes"], b["opens"]) for a, b in zip(pieces, pieces[1:]))
    return {"gaps": gaps, **{f: sum(p[f] for p in pieces) for f in FAULTS}, "illegal": illegal, "cost": cost, "audit": audit,
            "parts": [{**part, "odd": at % 2} for part in parts]}


def repaired_places(part: dict) -> list[dict]:
    """What stands in the repaired conversation for the turns of a piece.

    Users and assistants take turns, after a system turn if the number of turns is odd; that gives the role
    of inserted turns and of those that change theirs.
    """
    place, at, out = part["place"], part["at"], []
    for edit in part["edits"]:
        if edit != DELETE:
            given = ("user", "assistant")[(at - part["odd"]) % 2]
            out.append({"place": place, "at": at, "edit": edit, "given": None if edit == KEEP else given})
            at += 1
        place += edit != INSERT
    return [{**o, "place": min(o["place"], place - 1)} for o in out]


SUMMARY = ("struct<place: long, turns: long, first: long, last: long, opens: string, closes: string, gaps: long, illegal: long, "
           "blank: long, duplicate: long, truncated: long, steps: array<struct<before: int, after: int, cost: long, edits: string>>>")
REPORT = ("struct<gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string, "
          "parts: array<struct<place: long, at: long, edits: string, odd: int>>>")
PLACES = "array<struct<place: long, at: long, edit: string, given: string>>"


def _each(make: Callable, kind: str, rows: Column) -> Column:
    """``make`` applied to the value of each row."""
    arrow = to_arrow_type(DataType.fromDDL(kind))

    @F.arrow_udf(kind)
    def made(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield pa.array(map(make, values.to_pylist()), arrow)

    return made(rows)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports on the conversations, and the repaired conversations turn by turn.

    ``turns`` has conv_id, turn, role and text; other columns are not returned. Turns are ordered by number
    (nulls first), role and text; a null role or text counts as one space. Turns without a conv_id are one
    conversation.

    Reports (one for each conv_id): gaps (missing turn numbers), blank, duplicate and truncated (turns by first
    fault), illegal (neighbours whose roles may not follow each other), cost, and audit, the letters of the
    edits. Blank and repeated turns are always deleted. Repaired turns: conv_id, at (from 0), role, text, edit.
    """
    texts = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    # Numbered after sorting, so places ascend within a conversation even where it spans several partitions.
    placed = stored(texts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    pieces = (judged_turns(placed).groupBy("conv_id", F.floor(F.col("place") / PIECE_TURNS).alias("piece"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "turn", "letter", "fault"))).alias("turns"))
              .select("conv_id", _each(summary, SUMMARY, F.col("turns")).alias("piece")))
    reports = stored(pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
                     .select("conv_id", _each(report, REPORT, F.col("pieces")).alias("report")).select("conv_id", "report.*"))
    places = (reports.select(F.explode("parts").alias("part")).select(F.explode(_each(repaired_places, PLACES, F.col("part"))).alias("to"))
              .select("to.*"))
    text = F.when(F.col("edit") == INSERT, "").otherwise(F.col("text"))
    repaired = placed.join(places, "place").select("conv_id", "at", F.coalesce("given", "role").alias("role"), text.alias("text"), "edit")
    return reports.drop("parts"), repaired


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): SHA-256 of each conversation's ``role:text`` lines, read as a stream."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if digest is None or conv != last:
                    done += [] if digest is None else [(last, digest.hexdigest())]
                    last, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _rows(done)
        if digest is not None:
            yield _rows([(last, digest.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())],
                                          names=["conv_id", "repaired_sha256"])

    return (repaired.withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id").sortWithinPartitions("conv_id", "at")
            .mapInArrow(hashed, "conv_id long, repaired_sha256 string"))
