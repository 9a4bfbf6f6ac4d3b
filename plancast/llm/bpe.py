"""Byte-pair encoding and decoding of whole texts.

The encoder finds the tokens of a piece of text without replaying its merges. An
Aho-Corasick automaton over the vocabulary gives the longest token at every
position. Walking from left to right, a token is taken when it may stand beside
the token before it; otherwise the next shorter one is tried, or the walk steps
back. Two tokens may stand side by side when no merge across their border would
have come before the merges that built them. A sequence of tokens in which all
neighbours may stand side by side is the one that the merges give, so the result
is exact, and no position is entered twice after it has failed.

Nulls count as empty texts. Every text is encoded whole, however long it is.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

VOCABULARY_FILE = "byte_bpe_50k.json"

# The split pattern published with the vocabulary.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Characters that Unicode versions class differently; texts with one of them are
# split by the tokenizers library itself.
UNSETTLED = re.compile("[՘֋֌࢏౜೜₏₝-₟꟎-\U0010ffff]")
# In these texts every space stands between two words, so that they can be looked up word by word.
LOOSE_SPACE = re.compile(r"^ |\s \s?| \s| $")
# Signs that often follow a word; a run of them is one piece.
ENDING_SIGNS = ".,;:!?#$%&*)"
# Bounds on what a worker remembers. A word counts with what Python needs to hold it.
REMEMBERED_BYTES = 64 << 20
WORD_BYTES = 250
LONGEST_REMEMBERED = 64
SEEN_MARKS = 1 << 21
REMEMBERED_PAIRS = 500_000


def vocabulary_json(path: str | None = None) -> str:
    """The tokenizer file's text; ``path`` defaults to the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def _bytes_of_letters() -> dict[str, int]:
    """Vocabulary files write each byte as a letter: printable ones as themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokens:
    """The bytes of each token, end to end, with the table of offsets that the decoder looks up."""

    def __init__(self, spec: dict):
        letters = _bytes_of_letters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token: list[bytes] = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for word, i in ids.items():
            if word not in self.special:
                self.token[i] = bytes(letters[c] for c in word)
        for name, i in self.special.items():
            self.token[i] = name.encode()
        special = set(self.special.values())
        self.by_bytes = {b: i for i, b in enumerate(self.token) if b and i not in special}
        self.length = [len(b) for b in self.token]
        self.blob = np.frombuffer(b"".join(self.token), dtype=np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum(self.length)))

    def decode(self, ids: np.ndarray, step: int = 1 << 18) -> str:
        """The text of token ids: each id's bytes lie between two entries of the offset table."""
        out = []
        ids = ids[(ids >= 0) & (ids < len(self.token))]
        for part in (ids[i:i + step] for i in range(0, len(ids), step)):
            starts = self.offsets[part]
            lengths = self.offsets[part + 1] - starts
            ends = np.cumsum(lengths)
            out.append(self.blob[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)].tobytes())
        return b"".join(out).decode("utf-8", errors="replace")


class Vocabulary(Tokens):
    """Adds the merges and the tables that the encoder looks up."""

    def __init__(self, spec: dict):
        super().__init__(spec)
        ids = spec["model"]["vocab"]
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = ids[left], ids[right], ids[left + right]
            self.rank[a, b] = rank
            self.parts.setdefault(whole, (a, b, rank))
        self.automaton = ahocorasick.Automaton()
        for b, i in self.by_bytes.items():
            self.automaton.add_word(b.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.shorter = [self._longest_start(b) for b in self.token]
        self.beside: dict[tuple[int, int], bool] = {}
        self.split_special = re.compile("|".join(map(re.escape, self.special)))
        self.library_split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.known_words = Remembered(self._encode_word)
        self.known_pieces = Remembered(lambda piece: array("i", self.encode_piece(piece.encode())).tobytes())

    def _longest_start(self, token: bytes) -> int:
        """The longest other token that ``token`` starts with, -1 if none."""
        return next((self.by_bytes[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.by_bytes), -1)

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """Symbols that stand at one edge of ``token`` while it is built, with the rank that ends each."""
        end = float("inf")
        while True:
            yield token, end
            if token not in self.parts:
                return
            end = self.parts[token][2]
            token = self.parts[token][side]

    def may_follow(self, left: int, right: int) -> bool:
        """True unless a merge across the border comes before the merges that build the two tokens.

        A token may always come first (``left`` is then -1). Of equal merges the leftmost comes first: inside ``left`` before across the border, across it
        before inside ``right``.
        """
        rights = list(self._edge(right, 0))
        found = left < 0 or not any(
            (r := self.rank.get((a, b))) is not None and r < a_end and r <= b_end
            for a, a_end in self._edge(left, 1) for b, b_end in rights)
        if len(self.beside) >= REMEMBERED_PAIRS:
            self.beside.clear()
        self.beside[left, right] = found
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split text."""
        size, length, shorter, beside = len(piece), self.length, self.shorter, self.beside
        longest = [-1] * (size + 1)
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - length[token]] = token  # ends ascend, so the longest stays
        failed: set[int] = set()
        ids: list[int] = []
        at, last, token = 0, -1, longest[0]
        while at < size:
            while token >= 0:
                end = at + length[token]
                if end not in failed:
                    if last < 0:
                        break
                    fits = beside.get((last, token))
                    if fits or fits is None and self.may_follow(last, token):
                        break
                token = shorter[token]
            if token >= 0:
                ids.append(token)
                at, last, token = end, token, longest[end]
            else:
                failed.add(at)
                token = ids.pop()
                last = ids[-1] if ids else -1
                at -= length[token]
                token = shorter[token]
        return ids

    def split(self, text: str) -> list[str]:
        if UNSETTLED.search(text):
            return [text[a:b] for _, (a, b) in self.library_split.pre_tokenize_str(text)]
        return SPLIT.findall(text)

    def _encode_split(self, text: str) -> bytes:
        return array("i", [i for piece in self.split(text) for i in self.encode_piece(piece.encode())]).tobytes()

    def _encode_word(self, word: str) -> bytes:
        """A word with the space before it; its letters are one piece, signs that end it another."""
        if not UNSETTLED.search(word):
            if word.isalpha():
                return array("i", self.encode_piece(b" " + word.encode())).tobytes()
            letters = word.rstrip(ENDING_SIGNS)
            if letters.isalpha():
                return self.known_words[letters] + self.known_pieces[word[len(letters):]]
        return self._encode_split(" " + word)

    def _encode_ordinary(self, text: str) -> bytes:
        """A single space belongs to the word after it, so words between such spaces are encoded apart."""
        if LOOSE_SPACE.search(text):
            known, pieces = self.known_pieces, self.split(text)
            return b"".join(map(known.__getitem__, pieces))
        first, *words = text.split(" ")
        return self._encode_split(first) + b"".join(map(self.known_words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """Token ids of a text as packed 32-bit integers."""
        out, at = [], 0
        for m in self.split_special.finditer(text) if any(x in text for x in self.special) else ():
            out += self._encode_ordinary(text[at:m.start()]), np.int32(self.special[m[0]]).tobytes()
            at = m.end()
        return b"".join([*out, self._encode_ordinary(text[at:])])


class Remembered(dict):
    """Results by text, made on demand and kept from the second time on, as most words of a corpus are rare.

    When full, only those looked up since the last time stay.
    """

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make
        self.before: dict = {}
        self.held = 0
        self.seen = bytearray(SEEN_MARKS)

    def __missing__(self, text):
        made = self.before.get(text)
        if made is None:
            made = self.make(text)
            mark = hash(text) % SEEN_MARKS
            if not self.seen[mark]:
                self.seen[mark] = 1
                return made
        if len(text) <= LONGEST_REMEMBERED:
            self.held += WORD_BYTES + len(text)
            if self.held >= REMEMBERED_BYTES:
                self.before = dict(self)
                self.clear()
                self.held = 0
                self.seen = bytearray(SEEN_MARKS)
            self[text] = made
        return made


@lru_cache(maxsize=2)
def vocabulary(text: str) -> Vocabulary:
    """One vocabulary for each worker process."""
    return Vocabulary(json.loads(text))


@lru_cache(maxsize=2)
def tokens(text: str) -> Tokens:
    """What decoding needs, for workers that never encode."""
    return Tokens(json.loads(text))


def encode(text: Column, vocabulary_text: str) -> Column:
    """Token ids of each text (array<int>); ``vocabulary_text`` is a tokenizer file's content.

    Gives what the tokenizers library gives without special tokens added: their strings in a text
    become their ids. A null or empty text has no tokens.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(vocabulary_text)
        for texts in batches:
            packed = [words.encode(t.as_py() or "") for t in texts]
            offsets = np.zeros(len(packed) + 1, dtype=np.int32)
            np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
            values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))])
            yield pa.ListArray.from_arrays(pa.array(offsets), values)

    return ids(text)


def decode(ids: Column, vocabulary_text: str) -> Column:
    """The text of each array of token ids, special tokens included; null and unknown ids count as none."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = tokens(vocabulary_text)
        for lists in batches:
            yield pa.array([words.decode(_ints(x.values)) for x in lists], pa.string())

    return texts(ids)


def round_trips(text: Column, vocabulary_text: str) -> Column:
    """struct<n_tokens, ids_sha256, decoded_sha256>: a text encoded and decoded again, in one step.

    The digests are of the decimal ids joined by commas and of the decoded text in UTF-8. Ids and text stay in
    the worker, so corpora can be compared between versions of a vocabulary without moving either.
    """
    kind = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(vocabulary_text)
        names = [str(i) for i in range(len(words.token))]
        for texts in batches:
            rows = []
            for t in texts:
                ids = np.frombuffer(words.encode(t.as_py() or ""), dtype=np.int32)
                written = ",".join([names[i] for i in ids.tolist()]).encode()
                rows.append((len(ids), sha256(written).hexdigest(), sha256(words.decode(ids).encode()).hexdigest()))
            yield pa.StructArray.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kind.values())], names=list(kind))

    return digests(text)


def _ints(values: pa.Array | None) -> np.ndarray:
    return np.zeros(0, dtype=np.int64) if values is None else values.drop_null().to_numpy(zero_copy_only=False)
