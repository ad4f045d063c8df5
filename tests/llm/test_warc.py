"""Web archives: exact round trip, and recovery from deliberately damaged files."""

import hashlib
import os

from geoevents.llm.warc import archive_round_trip, read_file, record_bytes

SCHEMA = "page_id long, url string, html string, original int"


def test_round_trip_with_revisits(spark):
    long = "é" * 600
    pages = [(1, "http://a/1", long, 0), (2, "http://a/2 x\n", long, 0), (3, None, None, 0), (4, "u", "short", 0), (5, "u", "short", 0), (None, "u", long, 0)]
    got = {r.record_id: r for r in archive_round_trip(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert len(got) == 6
    assert (got["urn:page:1"].type, got["urn:page:1"].refers_to, got["urn:page:1"].payload_bytes) == ("revisit", "urn:page:2", 1200)
    assert got["urn:page:2"].type == "response" and bytes(got["urn:page:2"].payload).decode() == long
    assert got["urn:page:2"].uri == "http://a/2%20x%0A" and got["urn:page:3"].payload_bytes == 0
    assert got["urn:page:5"].type == "response" and got["urn:page:1"].payload_digest == got["urn:page:"].payload_digest
    assert archive_round_trip(spark.createDataFrame([], SCHEMA)).collect() == []


def test_salvage(scratch):
    import gzip

    plain = [record_bytes("response", f"urn:page:{i}", "u", os.urandom(2000)) for i in range(6)]
    for packed in (True, False):
        parts = [gzip.compress(p) if packed else p for p in plain]
        # Made-up damage: flipped bytes in one record, junk between two, and a file cut off in the last.
        broken = bytearray(parts[1])
        broken[900:910] = b"\0" * 10
        data = b"".join([parts[0], bytes(broken), parts[2], b"junk" * 50, parts[3], parts[4], parts[5][:-500]])
        path = os.path.join(scratch, f"damaged-{packed}.warc")
        with open(path, "wb") as f:
            f.write(data)
        got = list(read_file(path))
        assert [r["record_id"] for r in got if r["type"] == "response"] == [f"urn:page:{i}" for i in (0, 2, 3, 4)]
        assert [r["size"] for r in got if r["type"] == "quarantined"] == [len(parts[1]), 200, len(parts[5]) - 500]
        assert sum(r["size"] for r in got) == len(data)


def test_records_compressed_together(scratch):
    import gzip

    bodies = [os.urandom(3000) for _ in range(6)]
    plain = [record_bytes("response", f"urn:page:{i}", "u", body) for i, body in enumerate(bodies)]
    whole = gzip.compress(b"".join(plain))
    # Made-up damage: the fourth record was spoilt before all were compressed.
    spoilt = plain[3][:1500] + b"\0" * 10 + plain[3][1510:]
    part = gzip.compress(b"".join([*plain[:3], spoilt, *plain[4:]]))
    path = os.path.join(scratch, "whole.warc.gz")
    with open(path, "wb") as f:
        f.write(whole + part)
    got = list(read_file(path))
    ids = [f"urn:page:{i}" for i in range(6)]
    assert [r.get("record_id") for r in got] == [*ids, *ids[:3], None, *ids[4:]]
    assert [r["payload_digest"] for r in got[:6]] == [hashlib.sha1(body).hexdigest() for body in bodies]
    assert (got[9]["type"], got[9]["size"], got[9]["position"]) == ("quarantined", len(plain[3]), len(whole))
    assert {(r["position"], r["size"]) for r in got[:6]} == {(0, len(whole))}
