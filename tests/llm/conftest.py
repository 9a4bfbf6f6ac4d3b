"""Small documents with odd rows, shared by the tests. All texts and credentials here are made up for the tests."""

from __future__ import annotations

import pytest

PROSE = ("the river runs past the old mill and the road turns north where the bridge stands "
         "then climbs the hill to a village with two wells and a market on every second day")


@pytest.fixture(scope="session")
def documents(spark):
    """Nulls in every column, empty and long texts, copies, a repeated row, and columns with clashing names."""
    rows = [
        (1, PROSE, "b"), (2, PROSE, "b"), (3, PROSE + " again", "a"), (4, None, None), (5, "", "a"),
        (6, "one two", "é"), (6, "one two", "é"), (None, "no id here at all", "a"), (7, " \n\t ", "b"),
        (8, " ".join(f"w{i}" for i in range(30_000)), "b"), (9, "日本語 text ÀÉ \U0001f600", None),
    ]
    return spark.createDataFrame([(*r, "x", 1) for r in rows],
                                 "doc_id long, text string, source string, id string, size int").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
