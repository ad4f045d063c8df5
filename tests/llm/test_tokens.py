"""Byte-level BPE and packing against the public tokenizer libraries."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from geoevents.llm import bpe
from geoevents.llm.packing import END, pack_documents, plan_packs

TEXTS = [
    None, "", " ", "a", "Hello,  world\n\n it's  fine ", "x" * 5000, "日本語のテキスト 😀😀", "tab\tand blank", "a b\nc  d\0e f", "<|endoftext|> is text",
    "one two three " * 4000, "'S 's'll 123 4.5",
]


def test_ids_equal_the_public_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    public = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string").select("id", bpe.token_ids("text", path).alias("ids"))
    for r in rows.select("id", "ids", bpe.token_bytes("ids", path).alias("back")).collect():
        assert r.ids == public.encode_ordinary(TEXTS[r.id] or "")
        assert bytes(r.back) == (TEXTS[r.id] or "").encode()


def test_pieces_hold_every_id_once(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.vocabulary_path("word_bpe_49k.json")
    public = tokenizers.Tokenizer.from_file(path)
    public.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, share int")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path, with_ids=True).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = [*public.encode(text or "", add_special_tokens=False).ids, END]
        mine = sorted(pieces[i], key=lambda r: r.start)
        assert [x for r in mine for x in r.ids] == ids and all(r.doc_tokens == len(ids) for r in mine)
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in mine)
    for held in sequences.values():
        ends = [0, *(o + n for o, n in sorted(held))]
        assert [o for o, _ in sorted(held)] == ends[:-1] and ends[-1] <= 4096
    assert pack_documents(docs.limit(0), path).collect() == []


def test_plan_places_every_length():
    rng = random.Random(1)
    histogram = {n: rng.randrange(1, 1000) for n in rng.sample(range(1, 4097), 900)} | {1: 10**9}
    slots, sequences = plan_packs(histogram)
    tokens = sum(n * c for n, c in histogram.items())
    assert set(slots[:, 0]) == set(histogram) and sequences * 4096 >= tokens > 0.98 * sequences * 4096
