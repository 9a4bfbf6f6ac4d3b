"""Every column of the folder queries against plain Python, on whole tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from plancast.llm import bpe, fingerprints, queries, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return {name: spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).collect() for name in ("documents", "pages", "embeddings")}


def test_encoded_documents(spark, odd_dir, rows):
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    theirs.no_padding()
    theirs.no_truncation()
    want = set()
    for r in rows["documents"]:
        ids = theirs.encode(r.text or "", add_special_tokens=False).ids
        want.add((r.doc_id, len(ids), sha(",".join(map(str, ids))), sha(theirs.decode(ids, skip_special_tokens=False))))
    assert {tuple(r) for r in queries.encoded_documents(spark, odd_dir).collect()} == want


def test_mixed_documents(spark, odd_dir, rows):
    """Targets by pouring the total over the sources until none is above its limit."""
    size = {r.doc_id: len(WORD.findall(r.text or "")) for r in rows["documents"]}
    of = defaultdict(int)
    for r in rows["documents"]:
        of[r.source] += size[r.doc_id]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(of, key=lambda s: (s is None, s or "")))}
    target, left, open_ = dict.fromkeys(of, 0.0), 1.5 * sum(of.values()), set(of)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 2 * of[s]}
        for s in full or open_:
            target[s] = 2.0 * of[s] if full else share * weight[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    found = queries.mixed_documents(spark, odd_dir).collect()
    taken = defaultdict(int)
    for r in found:
        assert (r.size, r.source_size, r.target) == (size[r.doc_id], of[r.source], pytest.approx(target[r.source]))
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
    assert len(found) == len(rows["documents"])
    assert all(abs(taken[s] - target[s]) <= max(size.values()) for s in of)


def test_document_secrets(spark, odd_dir, rows):
    """Base patterns written out once more; what the token test adds only joins them."""
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    found = {r.doc_id: r for r in queries.document_secrets(spark, odd_dir).collect()}
    assert len(found) == len({r.doc_id for r in rows["documents"]})
    for r in rows["documents"]:
        text = r.text or ""
        spans = [("assign", *m.span()) for m in assign.finditer(text) if len(m[1]) >= 8]
        spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        f = found[r.doc_id]
        assert (f.n_assign, f.n_access, f.n_hex) == tuple(sum(s[0] == k for s in spans) for k in ("assign", "access", "hex"))
        listed = [f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], secrets.KINDS.index(s[0])))]
        assert f.base_sha256 == sha(",".join(listed))
        assert [s for s in f.spans.split(",") if s and not s.startswith("random")] == listed


def test_archived_pages(spark, odd_dir, rows):
    first = {}
    for r in sorted(rows["pages"], key=lambda r: r.page_id):
        first.setdefault((r.html or "").encode(), r.page_id)
    want = set()
    for r in rows["pages"]:
        payload = (r.html or "").encode()
        again = len(payload) >= 100 and first[payload] != r.page_id
        want.add((r.page_id, len(payload), sha(payload), "revisit" if again else "response", first[payload] if again else None))
    assert {tuple(r) for r in queries.archived_pages(spark, odd_dir).collect()} == want


def test_nearest_vectors(spark, odd_dir, rows):
    """Scores and order are exact; nine of ten neighbours at least are those of brute force."""
    good = {r.vec_id: np.array(r.embedding, float) for r in rows["embeddings"]
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    ids = np.array(sorted(good))
    x = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    found = defaultdict(list)
    for r in sorted(queries.nearest_vectors(spark, odd_dir).collect(), key=lambda r: r.rank):
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    assert set(found) == {i for i in ids.tolist() if i % 50 == 0}
    for query, near in found.items():
        cosine = dict(zip(ids.tolist(), (x @ x[ids == query][0]).tolist()))
        assert len(near) == 5 and near == sorted(near, key=lambda n: (-n[1], n[0]))
        assert all(score == pytest.approx(cosine[i], abs=1e-12) and i != query for i, score in near)
        hits += len({i for i, _ in near} & set(sorted(set(cosine) - {query}, key=lambda i: -cosine[i])[:5]))
    assert hits >= 0.9 * 5 * len(found)


def test_resampled_documents(spark, sf001):
    """Labelled junk mostly goes, labelled good text mostly stays; at this size, most languages have few labels to learn from."""
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()
    kept = {r.doc_id: r.kept for r in queries.resampled_documents(spark, sf001).collect()}
    good, junk = ([kept[r.doc_id] for r in labels if r.quality == q] for q in (1, 0))
    assert np.mean(good) >= 0.9 and np.mean(junk) <= 0.3


def test_compared_versions(spark):
    texts = [("a b c. d e f", "a b c. x y", "other"), ("", "", "z"), ("same", "same", "same")]
    found = queries.compared_versions(spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id int, text string, edited string, next_text string"))
    for r in found.collect():
        text, edited, after = (set(fingerprints.passages(t).tolist()) for t in texts[r.doc_id])
        likeness = [len(text & t) / len(text | t) if text | t else 1.0 for t in (edited, after)]
        assert (r.n_chars, r.edited_sha256, r.near_edited, r.near_next) == (len(texts[r.doc_id][0]), sha(texts[r.doc_id][1]), *likeness)
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited)
