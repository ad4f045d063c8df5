"""Groups of spelling variants: rare words that differ from a much more frequent one by a single letter.

Neighbours are found through a dictionary of trie nodes.  A word's prefixes are
nodes of the trie of all words, its suffixes nodes of the trie of the reversed
words.  Every node's number is the hash of the letters on its path, so all
tasks number nodes alike and none holds a trie.  A word is then listed under

* (prefix node, suffix node) for each place between two of its letters, and
* (prefix node, suffix node) around each of its letters, which is skipped.

Words that share a pair around a skipped letter differ in that letter alone.  A
word listed whole under a pair lacks just the letter that the others skip
there.  A pair thus never has more words than the alphabet has letters and one.
Pairs have 128 bits, so two different ones never meet in practice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoevents.llm.components import saved
from geoevents.llm.words import runs, span_hashes, text_buffers

# Letters that make up words: the ASCII ones and the Latin-1 range of accented ones.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH, LEAST_COUNT = 7, 2
# A word is a variant of a near word that is so many times as frequent.
FACTOR = 10
# How a word is listed under a pair of nodes: whole, without a letter, or without one that repeats the letter before.
WHOLE, SKIPPED, REPEATED = 0, 1, 2
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_LENGTH) -> DataFrame:
    """(key, word): every run of letters of ``least`` or more in the texts, with A to Z folded; null texts have none."""
    found = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return docs.select(key, F.explode(found).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def _node_pairs(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """(word, prefix node, suffix node, kind) of every pair under which a run of words is listed."""
    data = data[offsets[0] : offsets[-1]]
    begin, end = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    letter = np.flatnonzero((data & 0xC0) != 0x80)
    after = np.append(letter[1:], len(data))
    word = np.searchsorted(begin, letter, "right") - 1
    first, last = begin[word], end[word]
    prefix = span_hashes(data, first, letter)
    # Two neighbouring letters are equal when their bytes hash alike; a word's first letter repeats none.
    own = span_hashes(data, letter, after)
    again = (letter > first) & (own == np.roll(own, 1))
    return (
        np.concatenate([word, word, np.arange(len(begin))]),
        np.concatenate([prefix, prefix, span_hashes(data, begin, end)]),
        np.concatenate([span_hashes(data, after, last), span_hashes(data, letter, last), span_hashes(data, end, end)]),
        np.concatenate([np.where(again, REPEATED, SKIPPED), np.full(len(letter) + len(begin), WHOLE)]),
    )


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        number, n = (batch.column(i).to_numpy() for i in (0, 2))
        offsets, data = text_buffers(batch.column(1))
        for a, b in runs(offsets):
            word, prefix, suffix, kind = _node_pairs(offsets[a : b + 1], data)
            for at in range(0, len(word), 1 << 17):
                some = slice(at, at + (1 << 17))
                own = word[some] + a
                yield pa.record_batch({
                    "prefix": prefix[some].view(np.int64), "suffix": suffix[some].view(np.int64), "kind": kind[some].astype(np.int8),
                    "number": number[own], "n": n[own]})


def near_words(words: DataFrame) -> DataFrame:
    """(number, n_near, best) of the words (number, word, n) that have near ones; ``best`` is (n, -number) of the most frequent."""
    listed = words.select("number", "word", "n").mapInArrow(_listed, "prefix long, suffix long, kind byte, number long, n long")
    pair = Window.partitionBy("prefix", "suffix")
    ranked = pair.orderBy(F.desc("n"), "number")
    everyone = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    among = lambda condition: F.sum(F.when(condition, 1).otherwise(0)).over(everyone)
    entry = F.struct("n", (-F.col("number")).alias("minus"))
    kind = F.col("kind")
    met = listed.select(
        "number", "kind", F.count("*").over(everyone).alias("size"), among(kind != WHOLE).alias("skipping"), among(kind == SKIPPED).alias("lacking"),
        F.first(entry).over(everyone).alias("top"), F.nth_value(entry, 2).over(everyone).alias("second"),
    ).where("size > 1")
    # A letter can be taken from a run of equal ones at several places; only the first of them counts.
    whole = F.col("size") - F.col("skipping")
    near = F.when(kind == WHOLE, F.col("lacking")).when(kind == SKIPPED, F.col("skipping") - 1 + whole).otherwise(F.col("skipping") - 1)
    best = F.when(F.col("top.minus") == -F.col("number"), F.col("second")).otherwise(F.col("top"))
    return met.groupBy("number").agg(F.sum(near).alias("n_near"), F.max(best).alias("best"))


def spelling_variants(
    occurrences: DataFrame, word: str = "word", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, factor: int = FACTOR
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of enough letters and occurrences.

    Two words are near if one inserted, deleted or replaced letter (code point) turns one into the other.  ``form`` is the
    most frequent near word, of several the first in code-point order, if it occurs at least ``factor`` (2 or more) times as
    often; ``root`` is where following forms ends.  Null words don't count, and an empty table gives an empty result.
    """
    if factor < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    counted = occurrences.where(F.length(word) >= least_length).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    # Numbers follow the words' order, so that later steps need not carry the words.
    words = counted.where(F.col("n") >= least_count).orderBy("word").withColumn("number", F.monotonically_increasing_id())
    words = saved(words, "words")
    near = saved(words.join(near_words(words), "number", "left").select("number", "word", "n", "n_near", "best"), "near-words")
    form = F.when(F.col("best.n") >= F.col("n") * factor, F.struct((-F.col("best.minus")).alias("number"), F.col("best.n").alias("n")))
    near = near.withColumn("form", form)
    # Each step doubles how far a word sees; frequencies grow by the factor from form to form, which bounds the distance.
    ahead = near.where("form is not null").select("number", F.col("form.number").alias("root"))
    for _ in range(math.ceil(math.log2(63 / math.log2(factor)))):
        ahead = saved(ahead, "roots")
        further = ahead.select(F.col("number").alias("root"), F.col("root").alias("beyond"))
        ahead = ahead.join(further, "root", "left").select("number", F.coalesce("beyond", "root").alias("root"))
    text = lambda name: words.select(F.col("number").alias(name), F.col("word").alias(f"{name}_word"))
    found = near.withColumn("to", F.col("form.number")).join(ahead, "number", "left").join(text("to"), "to", "left").join(text("root"), "root", "left")
    return found.select(
        "word", F.col("to_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("form.n").alias("form_n"))
