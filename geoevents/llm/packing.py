"""Packing of tokenised documents into sequences of equal length, with little padding.

Documents are cut into pieces of at most one sequence.  How to combine them is
decided on the histogram of piece lengths alone, which has at most as many rows
as a sequence has tokens: lengths are placed longest first, each into the packs
that are shortest so far.  That gives patterns (which lengths a sequence holds)
and how often each is used.  Pieces then find their place by their rank among
the pieces of the same length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from geoevents.llm.components import saved

SEQUENCE = 4096
# Id that ends every document.
END = 2
# Signs of ASCII, but for the apostrophe, which can begin a word's end.
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Bytes of texts that are tokenised together: more share more words, but take more memory.
TOGETHER = 8 << 20


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all spans (start, length), one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class WordTokenizer:
    """Ids of whole texts by a tokenizer that folds case and parts texts at blanks and between letters and signs.

    Each different word of a batch of texts is tokenised once.  The vocabulary must mark the ends of words.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        self.ends = np.zeros(self.model.get_vocab_size(), bool)
        self.ends[[i for token, i in self.model.get_vocab().items() if token.endswith("</w>")]] = True
        whole, parted = self._each(["Ab c.", "ab  c ."])
        if whole != parted or self.ends[whole].sum() != 3:
            raise ValueError("the tokenizer must fold case, mark the ends of words and part letters from signs")

    def _each(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.model.encode_batch_fast(words, add_special_tokens=False)]

    def _lengths(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that are nothing but letters, tokenised as one text, and how many each word has."""
        ids = np.array(self._each([" ".join(words.to_pylist())])[0], np.uint32)
        return ids, np.diff(np.flatnonzero(self.ends[ids]) + 1, prepend=0)

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different words, one word after the other, and how many each has."""
        folded = pc.ascii_lower(words)
        letters = pc.ascii_rtrim(folded, SIGNS)
        # The small letter of U+0130 is two characters, of which one is a sign.
        plain = pc.and_not(pc.utf8_is_alpha(letters), pc.match_substring(letters, "\u0130"))
        signs = pc.replace_substring_regex(folded, r"^\pL+", "")
        # A plain word is a run of letters and a run of signs, which may be empty; any other is tokenised by itself.
        letters = pc.if_else(plain, letters, None).dictionary_encode()
        rest = pc.if_else(plain, signs, folded).dictionary_encode()
        ids, lengths = self._lengths(letters.dictionary)
        others = self._each(rest.dictionary.to_pylist())
        ids = np.concatenate([ids, *(np.array(i, np.uint32) for i in others)])
        lengths = np.concatenate([lengths, [len(i) for i in others], [0]]).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        runs = np.stack([letters.indices.fill_null(len(lengths) - 1).to_numpy(), rest.indices.to_numpy() + len(letters.dictionary)], axis=1)
        return ids[_spread(starts[runs.ravel()], lengths[runs.ravel()])], lengths[runs].sum(1)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers; a null counts as an empty text."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        found = words.flatten().dictionary_encode()
        ids, lengths = self.word_ids(found.dictionary)
        starts, which = np.cumsum(lengths) - lengths, found.indices.to_numpy()
        before = np.concatenate([[0], np.cumsum(lengths[which])])
        raw = ids[_spread(starts[which], lengths[which])].astype("<u4").tobytes()
        ends = (4 * before[np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])]).tolist()
        for start, end in zip(ends, ends[1:]):
            yield raw[start:end]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and worker process."""
    return WordTokenizer(path)


def _encoded(texts: pa.Array, tokenizer: WordTokenizer) -> Iterator[bytes]:
    """The ids of each text of a column, taken together up to about ``TOGETHER`` bytes of text."""
    ends, first = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + TOGETHER, "right")))
        yield from tokenizer.encode(texts.slice(first, last - first))
        first = last


def plan_packs(histogram: dict[int, int], size: int = SEQUENCE) -> tuple[np.ndarray, int]:
    """Slots (length, pieces of that length before, first sequence, offset) by length and rank, and the number of sequences."""
    # Packs alike form one group: (-free tokens, number, packs, (length, shorter pattern)).  The shortest packs come first.
    heap: list[tuple[int, int, int, tuple | None]] = []
    full, made = [], count()

    def keep(free: int, packs: int, pattern: tuple | None) -> None:
        if packs and free:
            heapq.heappush(heap, (-free, next(made), packs, pattern))
        elif packs:
            full.append((0, 0, packs, pattern))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and heap and -heap[0][0] >= length:
            free, _, packs, pattern = heapq.heappop(heap)
            used = min(left, packs)
            keep(-free, packs - used, pattern)
            keep(-free - length, used, (length, pattern))
            left -= used
        # The rest opens new packs, each filled before the next.
        most = size // length
        for times, packs in ((most, left // most), (left % most, 1)):
            if times:
                pattern = None
                for _ in range(times if packs else 0):
                    pattern = (length, pattern)
                keep(size - times * length, packs, pattern)
    slots, sequence, before = [], 0, dict.fromkeys(histogram, 0)
    for _, _, packs, pattern in [*full, *sorted(heap, key=lambda g: g[:2])]:
        offset = 0
        while pattern:
            length, pattern = pattern
            slots.append((length, before[length], sequence, offset))
            before[length] += packs
            offset += length
        sequence += packs
    return np.array(sorted(slots), np.int64).reshape(-1, 4), sequence


def document_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """(key, start, length, ids_crc32, doc_tokens[, ids]) for each piece; null texts count as empty."""
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            keys, rows, ids = [], [], []
            for i, tokens in enumerate(_encoded(batch.column(1), word_tokenizer(tokenizer))):
                tokens += np.array([END], "<u4").tobytes()
                for start in range(0, len(tokens), 4 * size):
                    piece = tokens[start : start + 4 * size]
                    keys.append(i)
                    rows.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(tokens) // 4))
                    if with_ids:
                        ids.append(np.frombuffer(piece, "<u4").astype(np.int32))
            numbers = np.array(rows, np.int64).reshape(-1, 4)
            columns = [batch.column(0).take(pa.array(keys, pa.int64())), *(pa.array(numbers[:, i]) for i in range(4))]
            yield pa.record_batch([*columns, *([pa.array(ids, pa.list_(pa.int32()))] if with_ids else [])], names=names)

    names = [key, "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])]
    return docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids)


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their ``sequence_id`` and ``offset`` there.

    ``tokenizer`` is a tokenizer file that executors can open.  Every row has at least one piece, which for a null
    or empty text holds only the end id.  Rows that repeat an id are packed each on its own.
    """
    pieces = saved(document_pieces(docs, tokenizer, key, text, size, with_ids), "pieces")
    # Ranks within a length are counted in shares, so that no task gets all pieces of a frequent length.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64(key, "start", "ids_crc32"), F.lit(shares)))
    counts = saved(pieces.groupBy("length", "share").count(), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots, _ = plan_packs(histogram, size)
    slot_key = slots[:, 0] * (1 << 48) + slots[:, 1]

    @arrow_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        rank = rank.to_numpy()
        found = slots[np.searchsorted(slot_key, length.to_numpy() * (1 << 48) + rank, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(found[:, 2] + rank - found[:, 1]), pa.array(found[:, 3])], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "share", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "share").orderBy(key, "start", "ids_crc32")) - 1)
    placed = ranked.join(before, ["length", "share"]).withColumn("place", place("length", F.col("rank") + F.col("before")))
    return placed.select(key, "start", "length", "ids_crc32", "doc_tokens", "place.*", *(["ids"] if with_ids else []))
