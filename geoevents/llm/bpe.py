"""Byte-level BPE by a segment tree over byte positions, and back.

A text is cut by the split pattern, and each piece is merged on its own: the
tree's leaves hold the merge rank of the pair that starts at each live position,
its root the leftmost smallest one.  A merge changes at most three leaves, so a
piece of n bytes takes O(n log n) steps however long it is.

Nearly all pieces are short.  Those that a group of texts brings anew are merged
side by side, one tree each, with numpy; ``merge_piece`` does the same for a long one.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections import defaultdict
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

# The public split pattern that goes with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words whose ids a worker remembers at most, before it starts anew.
REMEMBERED = 1_000_000
# Longer words are not remembered, and longer pieces are merged one by one.
LONG_WORD = 64
# Characters of text, about, whose new pieces are merged together.
TOGETHER = 1 << 20
NONE = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the pair of neighbours with the lowest rank merges first, the leftmost among equals."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    size = 1 << (len(piece) - 1).bit_length()
    after, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
    # Rank and position in one number, so that the smallest is also the leftmost.
    tree = [NONE] * (2 * size)
    for i in range(len(piece) - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(i: int, value: int) -> None:
        node = size + i
        tree[node] = value
        node >>= 1
        while node:
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                break
            tree[node] = least
            node >>= 1

    def pair(i: int) -> int:
        """The entry of the pair that starts at live position i."""
        middle = after[i]
        if middle >= len(piece):
            return NONE
        rank = ranks.get(piece[i : after[middle]])
        return NONE if rank is None else rank * size + i

    while tree[1] != NONE:
        left = tree[1] % size
        right = after[left]
        after[left] = after[right]
        if after[right] < len(piece):
            before[after[right]] = left
        put(right, NONE)
        put(left, pair(left))
        if before[left] >= 0:
            put(before[left], pair(before[left]))
    ids, i = [], 0
    while i < len(piece):
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class PairRanks:
    """The rank of each pair of tokens that together make a token, as sorted arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        halves = ((ranks.get(token[:i]), ranks.get(token[i:]), rank) for token, rank in ranks.items() for i in range(1, len(token)))
        found = np.array([h for h in halves if None not in h], np.int64).reshape(-1, 3)
        keys = found[:, 0] << 32 | found[:, 1]
        order = np.argsort(keys)
        # The last key is larger than any pair's, so that every search ends at a key.
        self.keys, self.ranks = np.append(keys[order], NONE), np.append(found[order, 2], 0)

    def entries(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rank and place of each pair in one number; NONE where the two don't merge or one is missing (-1)."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at] << 32 | places, NONE)


def merge_pieces(pieces: list[bytes], pairs: PairRanks) -> list[bytes]:
    """Packed ids of each of many short pieces, merged as ``merge_piece`` does but all at once."""
    # Each piece gets the same power of two of places, at least one of them free, so place p lies under node p >> k of level k.
    lengths = np.array([len(p) for p in pieces])
    size = 1 << int(lengths.max()).bit_length()
    held = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8)
    tokens = np.where((np.arange(size) < lengths[:, None]).ravel(), pairs.single[held], -1)
    places = np.arange(len(held))
    after, before = np.roll(places, -1), np.roll(places, 1)
    levels = [pairs.entries(tokens, tokens[after], places)]
    while len(levels[-1]) > len(pieces):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    roots = levels[-1]
    least = roots[roots < NONE]
    while len(least):
        left = least & 0xFFFFFFFF
        right = after[left]
        tokens[left], tokens[right] = least >> 32, -1
        after[left] = after[right]
        before[after[right]] = left
        nodes = np.concatenate([left, before[left]])
        levels[0][right] = NONE
        levels[0][nodes] = pairs.entries(tokens[nodes], tokens[after[nodes]], nodes)
        nodes = np.concatenate([nodes, right])
        for lower, upper in pairwise(levels):
            nodes >>= 1
            upper[nodes] = np.minimum(lower[2 * nodes], lower[2 * nodes + 1])
        least = roots[left // size]
        least = least[least < NONE]
    live = tokens >= 0
    ids, ends = tokens[live].astype("<u4").tobytes(), 4 * np.cumsum(live.reshape(-1, size).sum(axis=1))
    return [ids[start:end] for start, end in pairwise([0, *ends.tolist()])]


class Encoder(dict):
    """Encodes and decodes texts; as a dict it remembers the packed ids of recent words."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.pairs = PairRanks(self.ranks)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(PATTERN)
        self.blanks = re.compile(r"\s\s|^\s|\s$")

    def split(self, text: str) -> list[str]:
        """Words of whole pieces that make up the text."""
        if "\0" in text or self.blanks.search(text):
            return self.pieces.findall(text)
        # A single space between two other characters always starts a piece.
        return text.replace(" ", "\0 ").split("\0")

    def merged(self, words: set[str]) -> dict[str, bytes]:
        """The packed ids of each word."""
        cut = {word: [p.encode() for p in self.pieces.findall(word)] for word in words}
        ids, sizes = {}, defaultdict(list)
        for piece in {p for pieces in cut.values() for p in pieces}:
            if piece in self.ranks:
                ids[piece] = struct.pack("<I", self.ranks[piece])
            elif len(piece) < LONG_WORD:
                sizes[len(piece).bit_length()].append(piece)
            else:
                ids[piece] = np.array(merge_piece(piece, self.ranks), "<u4").tobytes()
        for pieces in sizes.values():
            ids.update(zip(pieces, merge_pieces(pieces, self.pairs)))
        return {word: b"".join([ids[p] for p in pieces]) for word, pieces in cut.items()}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, special tokens read as ordinary text."""
        split = [self.split(t) for t in texts]
        known = [list(map(self.get, words)) for words in split]
        new = self.merged({word for words, ids in zip(split, known) for word, i in zip(words, ids) if i is None})
        if len(self) >= REMEMBERED:
            self.clear()
        self.update((word, ids) for word, ids in new.items() if len(word) < LONG_WORD)
        return [np.frombuffer(b"".join([new[word] if i is None else i for word, i in zip(words, ids)]), "<u4") for words, ids in zip(split, known)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per rank file and worker process."""
    return Encoder(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A file in the folder of tokenizers, by default the one that the variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(text: Column | str, path: str) -> Column:
    """Array of token ids of a text column; null texts count as empty.  ``path`` is a rank file that executors can open."""

    @arrow_udf(ArrayType(IntegerType()))
    def encoded(texts: pa.Array) -> pa.Array:
        ids, group, length = [], [], 0
        for text in texts:
            group.append(text.as_py() or "")
            length += len(group[-1])
            if length >= TOGETHER:
                ids += encoder(path).encode(group)
                group, length = [], 0
        ids += encoder(path).encode(group)
        ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.zeros(0, "<u4")]).astype(np.int32))

    return encoded(text)


def token_bytes(ids: Column | str, path: str) -> Column:
    """The bytes that an array column of token ids stands for; null gives null."""

    @arrow_udf(BinaryType())
    def decoded(lists: pa.Array) -> pa.Array:
        return pa.array([encoder(path).decode(x.values.to_numpy()) if x.is_valid else None for x in lists], pa.binary())

    return decoded(ids)
