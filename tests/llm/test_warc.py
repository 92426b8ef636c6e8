"""Archives written and read back, and read after being damaged on purpose."""

import base64
import gzip
import hashlib
import random

import pytest

from opsbeam.llm import warc
from opsbeam.llm.warc import page_records, read_archives, salvage, write_archives


def record(number: int, payload: bytes) -> bytes:
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    return (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{number}>\r\nWARC-Payload-Digest: sha256:"
            f"{hashlib.sha256(payload).hexdigest()}\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_round_trip(spark, tmp_path):
    long = "é<p>WARC/1.1\r\n\r\n</p>\n" * 30
    pages = [(5, "http://a/", long), (3, "http://b/\r\nx", long), (9, None, long), (4, "u", "short"), (6, "u", "short"),
             (7, "u", None), (8, "u", ""), (None, "u", long), (None, "u", "y" * 200), (10, "u", "x" * 99), (11, "u", "x" * 99),
             (12, "u", "x" * 100), (12, "u", "x" * 100), (13, "u", "x" * 100), (14, "u", "\r\n\r\n")]
    df = spark.createDataFrame([(*p, "a", 1) for p in pages], "page_id long, url string, html string, digest string, size int")
    write_archives(df, str(tmp_path / "archives"))
    records = read_archives(spark, str(tmp_path / "archives"))
    assert records.filter("reason is not null").count() == 0
    bodies = {r.record_id: r.payload.decode() for r in records.filter("record_type = 'response'").collect()}
    assert bodies["<urn:page:3>"] == long and bodies["<urn:page:14>"] == "\r\n\r\n"
    want = []
    for i, _, html in pages:
        body = (html or "").encode()
        same = [p[0] for p in pages if p[0] is not None and (p[2] or "").encode() == body]
        first = min(same) if len(body) >= 100 and same else i
        want.append((i, len(body), hashlib.sha256(body).hexdigest(), *(("response", None) if first == i else ("revisit", first))))
    assert sorted(map(str, (tuple(r) for r in page_records(records).collect()))) == sorted(map(str, want))
    write_archives(df.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_salvage_recovers_what_is_sound():
    rng = random.Random(6)
    for zipped in (False, True):
        for _ in range(40):
            parts = [record(i, rng.randbytes(rng.randint(0, 400))) for i in range(8)]
            parts = [gzip.compress(p) for p in parts] if zipped else parts
            hurt = set(rng.sample(range(8), 3))
            for i in hurt:
                kind, at = rng.choice(["cut", "change", "junk"]), rng.randrange(20, len(parts[i]) - 5)
                parts[i] = {"cut": parts[i][:at], "junk": b"\x00junk\r\n" + parts[i][len(parts[i]) // 2:],
                            "change": parts[i][:-12] + bytes([parts[i][-12] ^ 1]) + parts[i][-11:]}[kind]
            data = b"".join(parts)
            found = list(salvage(data))
            sound = {x["record_id"] for x in found if "reason" not in x}
            assert sound >= {f"<urn:page:{i}>" for i in range(8) if i not in hurt}
            # every byte is in a record or in a logged gap
            gaps = [(x["position"], x["position"] + x["length"]) for x in found if "reason" in x]
            starts = [sum(map(len, parts[:i])) for i in range(8)]
            assert all(any(a <= starts[i] < b for a, b in gaps) for i in hurt if f"<urn:page:{i}>" not in sound)


def test_odd_archives():
    assert list(salvage(b"")) == []
    assert [x["reason"] for x in salvage(b"no archive at all")] == ["no version line"]
    assert [x.get("record_id") for x in salvage(b"\r\n\r\n" + record(1, b"x"))] == [None, "<urn:page:1>"]


def written(kind: str, content_type: str, digest: str, block: bytes) -> bytes:
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: {content_type}\r\nWARC-Payload-Digest: {digest}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("name", ["sha1", "md5", "sha256", "sha-256"])
def test_digests_of_other_writers(name):
    payload, http = b"<p>\r\n\r\n</p>", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    found = hashlib.new(name.replace("-", ""), payload).digest()
    for value in (found.hex(), base64.b32encode(found).decode(), base64.b64encode(found).decode()):
        good, = salvage(written("response", "application/http; msgtype=response", f"{name}:{value}", http + payload))
        assert (good["payload"], good["payload_digest"]) == (payload, hashlib.sha256(payload).hexdigest())
        bad, = salvage(written("response", "application/http", f"{name}:{value}", http + payload + b"x"))
        assert bad["reason"] == "payload differs from its digest"
    unknown, = salvage(written("response", "application/http", "tiger:ABC", http + payload))
    assert unknown["payload"] == payload


def test_only_http_blocks_have_headers():
    text = b"First paragraph.\r\n\r\nSecond one."
    for kind, content_type in (("conversion", "text/plain"), ("resource", "text/html"), ("metadata", "application/warc-fields")):
        found, = salvage(written(kind, content_type, "sha1:" + base64.b32encode(hashlib.sha1(text).digest()).decode(), text))
        assert (found["payload"], found["payload_bytes"]) == (text, len(text))


def test_gzip_members_of_all_sizes():
    rng = random.Random(8)
    payloads = [rng.randbytes(n) for n in (0, 10, 16_000, 16_384, 50_000, 200_000, 3)]
    data = b"".join(gzip.compress(record(i, p)) for i, p in enumerate(payloads))
    assert [x["payload"] for x in salvage(data)] == payloads


def test_reads_little_beyond_each_gzip_member(monkeypatch):
    """Bytes handed to the decompressor grow with the file, not with its square."""
    given = []

    class Counting:
        def __init__(self, bits):
            self.inner = real(bits)

        def decompress(self, piece):
            given.append(len(piece))
            return self.inner.decompress(piece)

        def __getattr__(self, name):
            return getattr(self.inner, name)

    real = warc.zlib.decompressobj
    monkeypatch.setattr(warc.zlib, "decompressobj", Counting)
    data = gzip.compress(record(1, b"x" * 50)) * 1000
    assert len(list(salvage(data))) == 1000
    assert sum(given) <= len(data) + 1000 * warc.PIECE_BYTES
