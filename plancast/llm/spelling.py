"""Spelling variants of the words of a corpus, with an index of variable-length grams.

Two words are near when they differ by one inserted, deleted or replaced character. Each
word is cut into one gram for every place in it. A gram starts with two characters and
grows while it is frequent, so common beginnings don't make long lists. The dictionary
that tells which grams are frequent is pruned to a fixed size, so every worker can hold it.

One edit affects only the grams across its place. If ``k`` is the largest number of grams
that lie across any place of a word, near words share all but ``k`` of its grams, and one of
its ``k + 1`` rarest must be among the rarest of its near words. Only these are indexed. The
lists of equal grams are merged in blocks of bounded size, where every pair is verified.

Words meet in classes by length: class ``c`` holds those of ``c`` and ``c - 1`` characters. There a
gram covers at most half of a word with its end marks, so one edit always leaves some gram. It
also leaves a gram at its place or moves it by one, so the place is part of the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plancast.llm.blocks import in_blocks
from plancast.session import stored

SHORTEST_GRAM, LONGEST_GRAM = 2, 8
# A gram in more places than this is frequent; more are asked for where the dictionary would pass its bound.
FREQUENT = 100
MOST_GRAMS = 200_000
BLOCK_WORDS = 512
PAIRS_AT_ONCE = 1 << 20
START, END = "\x02", "\x03"


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters in a text, A to Z in lower case; none in a null text."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def rare_grams(marked: str, longest: int, frequent: dict[str, int]) -> list[tuple[int, str, int]]:
    """The grams (frequency, gram, place) of which a near word shares one or more: one more than an edit affects."""
    size = len(marked)
    grams, ended = [], [0] * (size + 1)
    for at in range(size - SHORTEST_GRAM + 1):
        end, limit = at + SHORTEST_GRAM, min(size, at + longest)
        gram = marked[at:end]
        while end < limit and gram in frequent:
            end += 1
            gram = marked[at:end]
        grams.append((frequent.get(gram, 0), gram, at))
        ended[end] += 1
    affected = over = 0
    for at in range(size - 1):
        over += 1 - ended[at]
        affected = max(affected, over if at else 0)
    return sorted(grams)[:affected + 1]


def index_keys(word: str, frequent: dict[str, int]) -> list[int]:
    """Digests of class, place and text of a word's rare grams, with the class in the last byte.

    The shorter words of a class stand at both places that an edit can leave them.
    """
    found, before, grams = [], 0, []
    for length_class in (len(word), len(word) + 1):
        longest = min(LONGEST_GRAM, (length_class + 1) // 2)
        if longest != before:
            grams, before = rare_grams(START + word + END, longest, frequent), longest
        found += [xxhash.xxh3_64_intdigest(f"{length_class} {place} {gram}") >> 9 << 8 | length_class & 255
                  for _, gram, at in grams for place in range(at, at + 1 + length_class - len(word))]
    return found


def gram_keys(word: Column, frequent: dict[str, int]) -> Column:
    """array<long>: what a word is indexed under."""

    @F.arrow_udf("array<long>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in batches:
            yield pa.array([index_keys(w, frequent) for w in words.to_pylist()], pa.list_(pa.int64()))

    return keys(word)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The frequent grams of the words, ``MOST_GRAMS`` at most, with the number of their places."""
    sizes = F.explode(F.sequence(F.lit(SHORTEST_GRAM), F.lit(LONGEST_GRAM - 1))).alias("size")
    placed = words.select(F.concat(F.lit(START), "word", F.lit(END)).alias("marked"), sizes).where(
        F.length("marked") >= 2 * F.col("size") + 2)
    last = F.length("marked") - F.col("size") + 1
    places = placed.agg(F.sum(last)).first()[0] or 0
    counts = (placed.select("size", "marked", F.explode(F.sequence(F.lit(1), last)).alias("at"))
              .groupBy(F.col("marked").substr(F.col("at"), F.col("size")).alias("gram")).count()
              .where(F.col("count") > max(FREQUENT, places / MOST_GRAMS)))
    return {r.gram: r["count"] for r in counts.toLocalIterator()}


def one_edit_apart(word: str, other: str) -> bool:
    """Whether ``other``, which is as long as ``word`` or shorter by one, becomes ``word`` by one edit."""
    at = 0
    for a, b in zip(word, other, strict=False):
        if a != b:
            break
        at += 1
    return word != other and word[at + 1:] == other[at + len(other) + 1 - len(word):]


def letters(words: list[str], known: dict[str, int]) -> np.ndarray:
    """The letters of each word as bits, of which one edit changes two at most; ``known`` remembers them."""
    for word in set(words).difference(known):
        bits = 0
        for letter in word:
            bits |= 1 << (ord(letter) & 63)
        known[word] = bits
    return np.array([known[w] for w in words], np.uint64)


def near_in_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words (word, near, n) among the lists (key, left, right), with the count of the second.

    The longer words of the key's class are taken from the left list only, so that equally long ones meet
    once in each order.
    """
    for batch in batches:
        keys, lefts, rights = (batch.column(c) for c in ("gram", "left", "right"))
        sizes_a, sizes_b = (x.value_lengths().to_numpy() for x in (lefts, rights))
        (words, n), (others, n_others) = ([x.flatten().field(c).to_pylist() for c in ("word", "n")] for x in (lefts, rights))
        of, classes = np.repeat(np.arange(len(batch)), sizes_a), keys.to_numpy() & 255
        full = np.flatnonzero(np.array([len(w) & 255 for w in words]) == classes[of])
        starts_b = np.cumsum(sizes_b) - sizes_b
        known: dict[str, int] = {}
        letters_a, letters_b = letters(words, known), letters(others, known)
        times = sizes_b[of[full]]
        for part in np.split(full, np.flatnonzero(np.diff(np.cumsum(times) // PAIRS_AT_ONCE)) + 1):
            times = sizes_b[of[part]]
            i = np.repeat(part, times)
            j = np.arange(len(i)) + np.repeat(starts_b[of[part]] - np.cumsum(times) + times, times)
            close = np.flatnonzero(np.bitwise_count(letters_a[i] ^ letters_b[j]) <= 2)
            found = [(a, b) for a, b in zip(i[close].tolist(), j[close].tolist(), strict=True) if one_edit_apart(words[a], others[b])]
            rows = [(words[a], others[b], n_others[b]) for a, b in found]
            rows += [(others[b], words[a], n[a]) for a, b in found if len(others[b]) < len(words[a])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["word", "near", "n"])


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of forms, whose length is halved in each round."""
    chains = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(chains.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if not longer.where("next IS NOT NULL").limit(1).count():
            return chains
        chains = longer.drop("next")


def spelling_variants(words: DataFrame, shortest: int = 5, times: int = 3, ratio: int = 2, word_column: str = "word") -> DataFrame:
    """Each word with the more frequent one that it seems to be a variant of.

    ``words`` has a row for each occurrence. Words of ``shortest`` characters (3 at least) that occur ``times``
    times or more are returned once: word, form, root, n (occurrences), n_near (near words) and form_n.
    ``form`` is the near word with the most occurrences, the first in code-point order among equals, if it has
    ``ratio`` times those of the word, else null. ``root`` follows the forms to the last. Nulls are no words.
    """
    if shortest < 3 or ratio < 2:
        raise ValueError("words need 3 characters or more and forms twice the occurrences")
    counted = stored(words.select(F.col(word_column).alias("word")).where(F.length("word") >= shortest)
                     .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times))
    keyed = counted.select("word", "n", F.explode(gram_keys(F.col("word"), frequent_grams(counted))).alias("gram"))
    lists = stored(in_blocks(keyed, ["gram"], BLOCK_WORDS, "words"))
    near = (lists.select("gram", F.col("words").alias("left"))
            .join(lists.select("gram", F.col("words").alias("right")), "gram")
            .where((F.size("left") > 1) | (F.size("right") > 1))
            .mapInArrow(near_in_lists, "word string, near string, n long").distinct())
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("minus"), "near")).alias("best"))
    fits = -F.col("best.minus") >= ratio * F.col("n")
    found = stored(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.minus")).alias("form_n")))
    return (found.join(last_forms(found), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
