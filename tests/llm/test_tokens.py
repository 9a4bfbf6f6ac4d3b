"""Encoding, piece counts and packing against the tokenizers library and brute force."""

from __future__ import annotations

import json
import os
import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plancast.llm import bpe, packing, token_counts


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def test_encoding_equals_the_library():
    words, theirs = bpe.vocabulary(bpe.vocabulary_json()), library()
    pick = random.Random(3)
    texts = ["", "a" * 3000, " " * 90, " \n\n a", "<|endoftext|>x<|endoftext|>", "Don't we'll", "日本語 \U0001f600 ՘"]
    texts += ["".join(pick.choices("aaabe tTh-=' \n0é", k=pick.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        ids = np.frombuffer(words.encode(text), dtype=np.int32)
        assert ids.tolist() == theirs.encode(text, add_special_tokens=False).ids
        assert words.decode(ids) == text


def test_columns_round_trip(documents, no_documents):
    spec = bpe.vocabulary_json()
    coded = documents.withColumn("ids", bpe.encode(F.col("text"), spec)).withColumn("back", bpe.decode(F.col("ids"), spec))
    rows = coded.collect()
    assert len(rows) == 11
    assert all(r.back == (r.text or "") for r in rows)
    assert no_documents.select(bpe.encode(F.col("text"), spec)).count() == 0


def test_piece_counts_equal_greedy_matching(documents):
    spec = bpe.vocabulary_json()
    pieces = bpe.vocabulary(spec).by_bytes

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            word = word[next(k for k in range(len(word), 0, -1) if word[:k] in pieces):]
            n += 1
        return n

    for r in documents.select("text", token_counts.count_pieces(F.col("text"), spec).alias("c")).collect():
        words = (r.text or "").encode().split()
        assert (r.c.n_words, r.c.n_pieces) == (len(words), sum(greedy(b" " + w) for w in words))


def test_packing_loses_no_token(documents, no_documents):
    ranks, length = packing.read_ranks(), 64
    rows = packing.pack_documents(documents, ranks, length, window_tokens=5000).collect()
    found = {}
    for r in rows:
        ids, places = (np.frombuffer(x, dtype="<u2") for x in (r.input_ids, r.position_ids))
        assert len(ids) == length and r.cu_seqlens[-1] == r.n_tokens <= length
        for doc, offset, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:], strict=False):
            assert places[a:b].tolist() == list(range(b - a))
            found.setdefault(doc, []).append((offset, ids[a:b].tolist()))
    encode = packing.encoding(ranks).encode_ordinary
    for r in documents.where("text != '' AND doc_id != 6 OR doc_id IS NULL").collect():
        assert sum((part for _, part in sorted(found[r.doc_id])), []) == encode(r.text)
    assert len(found[6]) == 2
    assert packing.pack_documents(no_documents, ranks).count() == 0


def test_best_fit_takes_the_tightest_row():
    pick = random.Random(5)
    sizes = np.array([pick.randint(1, 50) for _ in range(400)])
    rooms: list[int] = []
    for size in sorted(sizes.tolist(), reverse=True):
        fit = min((room for room in rooms if room >= size), default=None)
        if fit is not None:
            rooms.remove(fit)
        rooms.append((fit or 50) - size)
    rows = packing.best_fit_decreasing(sizes, 50)
    assert sorted(50 - sizes[row].sum() for row in rows) == sorted(rooms)
    assert sorted(sum(rows, [])) == list(range(400))


def test_very_long_white_space_is_packed_whole():
    """Longer than the encoder can split by itself; shorter runs show that the cut changes nothing."""
    ranks = packing.read_ranks()
    words = packing.encoding(ranks)
    for space in (" ", "\n", "\u3000", "\t \n"):
        for before, after in (("", ""), ("a", "b"), (" a", ""), ("", "!"), ("1 ", "\n2")):
            text = before + space * 60_000 + after
            assert packing.token_ids(text, words) == words.encode_ordinary(text)
    long = "start" + " " * 2_000_000 + "end"
    assert words.decode(packing.token_ids(long, words)) == long


def test_round_trips_equal_the_library(documents):
    spec, theirs = bpe.vocabulary_json(), library()
    for r in documents.select("text", bpe.round_trips(F.col("text"), spec).alias("trip")).collect():
        ids = theirs.encode(r.text or "", add_special_tokens=False).ids
        assert r.trip == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(
            theirs.decode(ids, skip_special_tokens=False).encode()).hexdigest())


def test_little_memory_gives_the_same_tokens(monkeypatch):
    """A worker that forgets all the time."""
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 2000)
    monkeypatch.setattr(bpe, "REMEMBERED_PAIRS", 5)
    words, theirs = bpe.Vocabulary(json.loads(bpe.vocabulary_json())), library()
    pick = random.Random(4)
    for _ in range(200):
        text = " ".join(pick.choices(["the", "mill.", "Étion", "unusual-word", "42", "thth"], k=20))
        assert np.frombuffer(words.encode(text), dtype=np.int32).tolist() == theirs.encode(text, add_special_tokens=False).ids
