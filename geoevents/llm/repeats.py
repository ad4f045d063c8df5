"""Removal of passages that an earlier document already holds.

Every window of ``window`` consecutive words gets a Rabin-Karp hash.  A window
is a repeat when the same words also start in a document with a smaller id;
overlapping repeats merge into maximal intervals of words, which are removed.
All windows are judged on the texts as given.  Two different windows share a
64-bit hash with a chance of about 5e-20 per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from geoevents.llm.blocks import answers_of, ask, in_blocks, text_runs
from geoevents.llm.words import split_words, window_hashes

WINDOW = 13
# Stands for a null id, so that such a row never counts as the earlier document.
LAST_ID = np.iinfo(np.int64).max


def _ids(table: pa.Table, key: str) -> np.ndarray:
    return table[key].cast(pa.int64()).fill_null(LAST_ID).to_numpy().astype(np.int64)


def _windows(table: pa.Table, key: str, text: str, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document id of every window of a block."""
    ids, hashes, owner = _ids(table, key), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, _, offsets, data in text_runs(table, text):
        words = split_words(offsets, data)
        h, first = window_hashes(words, window)
        hashes.append(h)
        owner.append(ids[a + words.text[first]])
    return np.concatenate(hashes), np.concatenate(owner)


def _first_owner(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, the smallest id that holds each, and each window's place among them."""
    order = np.argsort(hashes, kind="stable")
    run = np.flatnonzero(np.diff(hashes[order], prepend=hashes[order[:1]] ^ np.uint64(1)))
    place = np.empty(len(hashes), np.int64)
    place[order] = np.repeat(np.arange(len(run)), np.diff(np.append(run, len(hashes))))
    least = np.minimum.reduceat(owner[order], run) if len(run) else owner[:0]
    return hashes[order[run]], least, place


def _earlier_elsewhere(owners: np.ndarray, run: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    owners = owners.view(np.int64)
    return owners > np.minimum.reduceat(owners, starts)[run]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, details: bool = False) -> DataFrame:
    """The same rows with repeated passages taken out of the text column.

    A text that loses nothing stays as it is, white space included; any other
    becomes its kept words joined by one space.  With ``details`` the result is
    instead (key, n_words, n_removed, removed, kept): ``removed`` lists the
    maximal intervals as (first word, words), and ``kept`` is always the kept
    words joined by one space.

    Null and empty texts have no words and stay as they are.  Rows that share an
    id count as one document for the comparison and keep their own rows.  A row
    with a null id comes after all others.
    """
    if details:
        docs = docs.select(key, text)
    blocks, block, count = in_blocks(docs, key, text)
    interval = StructType([StructField("first", IntegerType()), StructField("words", IntegerType())])
    schema = StructType([
        docs.schema[key], StructField("n_words", LongType()), StructField("n_removed", LongType()),
        StructField("removed", ArrayType(interval)), StructField("kept", StringType()),
    ]) if details else docs.schema

    def question(table: pa.Table):
        hashes, owner = _windows(table, key, text, window)
        distinct, least, _ = _first_owner(hashes, owner)
        return distinct, least

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, owner = _windows(table, key, text, window)
        _, least, place = _first_owner(hashes, owner)
        repeat = (owner > least[place]) | (answers_of(answers)[place] > 0) if len(place) else np.zeros(0, bool)
        texts, n_words, n_removed, removed, done = [], [], [], [], 0
        for a, b, offsets, data in text_runs(table, text):
            words = split_words(offsets, data)
            _, first = window_hashes(words, window)
            hit = first[repeat[done : done + len(first)]]
            done += len(first)
            change = np.bincount(hit, minlength=len(words.hashes) + window) - np.bincount(hit + window, minlength=len(words.hashes) + window)
            gone = np.cumsum(change)[: len(words.hashes)] > 0
            ends = np.cumsum(words.counts)
            lost = np.bincount(words.text[gone], minlength=b - a)
            for i, (end, n, k) in enumerate(zip(ends.tolist(), words.counts.tolist(), lost.tolist())):
                if not k and not details:
                    texts.append(table[text][a + i].as_py())
                    continue
                mine = gone[end - n : end]
                raw = data[offsets[i] : offsets[i + 1]].tobytes().split()
                texts.append(b" ".join(w for w, g in zip(raw, mine.tolist()) if not g).decode() if k else b" ".join(raw).decode())
                if details:
                    at = np.flatnonzero(np.diff(mine.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                    removed.append([{"first": int(s), "words": int(e - s)} for s, e in at])
            n_words += words.counts.tolist()
            n_removed += lost.tolist()
        if details:
            return pa.table([table[key], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(removed, pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32())]))), pa.array(texts, pa.string())], names=[key, "n_words", "n_removed", "removed", "kept"])
        out = table.drop_columns([block])
        return out.set_column(out.column_names.index(text), text, pa.array(texts, pa.string()))

    answers = ask(blocks, block, count, question, _earlier_elsewhere)
    return blocks.groupBy(block).cogroup(answers.groupBy("owner")).applyInArrow(cut, schema)
