import base64
import gzip
import hashlib
import tracemalloc

from cabflow.llm.warc import read_archives, salvage, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def record(payload: bytes, length: int | None = None, digest: str | None = None) -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:{digest or hashlib.sha1(payload).hexdigest()}\r\nContent-Length: {len(payload) if length is None else length}"
    return head.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def payloads(archive: bytes) -> list:
    return [r["payload"] if r["kind"] == "record" else r["reason"] for r in salvage(archive)]


def test_pages_come_back_whole(spark, tmp_path):
    big, odd = "<p>é😀</p>\r\n\r\nWARC/1.0\r\n" * 60, "line\r\n\r\n"
    rows = [(1, "http://a/é", big), (5, None, big), (3, "http://b", big), (None, "http://c", big), (7, "x\r\ny", None), (8, "", ""), (9, "u", odd), (10, "u", odd), (10, "u", odd)]
    write_archives(spark.createDataFrame([(*r, "other") for r in rows], SCHEMA), str(tmp_path / "a"), archive_bytes=2000)
    found = read_archives(spark, str(tmp_path / "a")).collect()
    assert {r["kind"] for r in found} == {"record"} and len(found) == len(rows)
    by_page = {r["record_id"].removeprefix("page:"): r for r in found}
    for page, _, html in rows:
        got, payload = by_page[str(page or "")], (html or "").encode()
        assert (got["payload_length"], got["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        original = page in (None, 5) or html != big
        assert got["record_type"] == ("response" if original else "revisit") and got["refers_to"] == (None if original else "page:5")
        assert bytes(got["payload"]) == (payload if original else b"")
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "b"))
    assert read_archives(spark, str(tmp_path / "b")).count() == 0


def test_reading_goes_on_after_damage():
    # Archives damaged on purpose.
    a, b, c = record(b"first"), record(b"second" * 50), record(b"third")
    assert payloads(a + b + c) == [b"first", b"second" * 50, b"third"]
    assert payloads(a + record(b"xx", length=9999) + c) == [b"first", "wrong content length", b"third"]
    assert payloads(a + record(b"xx", digest="0" * 40) + c) == [b"first", "wrong payload digest", b"third"]
    assert payloads(b"junk" + a + b"\0\0" + c + b"WARC/1.0\r\nhalf") == ["no version line", b"first", "no version line", b"third", "headers without an end"]
    assert payloads(b"") == []


def test_damaged_members_are_left_out():
    # Archives damaged on purpose.
    members = [gzip.compress(record(bytes([65 + k]) * 3000 + str(k).encode())) for k in range(4)]
    assert len(payloads(b"".join(members))) == 4
    broken = bytearray(members[1])
    broken[30:40] = b"\xff" * 10
    found = payloads(members[0] + bytes(broken) + members[2] + members[3][:-20])
    assert [x[-1:] for x in found if isinstance(x, bytes)][:2] == [b"0", b"2"]
    assert "damaged compressed data" in found
    whole = gzip.compress(record(b"x" * 100) + record(b"y" * 100))
    assert payloads(whole) == [b"x" * 100, b"y" * 100]


def test_damage_to_a_written_archive_costs_one_member(spark, tmp_path):
    # An archive damaged on purpose.
    rows = [(k, "u", "".join(hashlib.sha256(f"{k} {n}".encode()).hexdigest() for n in range(1600))) for k in range(60)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(tmp_path / "a"))
    found = 0
    for file in (tmp_path / "a").glob("part-*"):
        archive = bytearray(file.read_bytes())
        assert gzip.decompress(archive).count(b"WARC/1.1") == len(payloads(bytes(archive)))
        archive[len(archive) // 3] ^= 0xFF
        found += sum(isinstance(x, bytes) for x in payloads(bytes(archive)))
    assert 60 > found >= 60 - 12 * len(list((tmp_path / "a").glob("part-*")))


def test_archives_of_other_writers_are_read():
    # A made-up crawled page, stored with its HTTP headers.
    body, http = "<p>café</p>\r\n\r\n".encode(), b"HTTP/1.1 200 OK\r\nContent-Type: text/html"

    def crawled(digest_of: bytes, http: bytes = http) -> bytes:
        block = http + b"\r\n\r\n" + body
        digest = base64.b32encode(hashlib.sha1(digest_of).digest()).decode()
        head = f"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(block)}"
        return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    [page] = salvage(crawled(body))
    assert (page["payload"], page["http_headers"], page["payload_length"]) == (body, http.decode(), len(body))
    assert page["payload_digest"] == hashlib.sha1(body).hexdigest()
    assert payloads(crawled(b"other") + crawled(body)) == ["wrong payload digest", body]
    assert payloads(crawled(b"other", http + b"\r\nTransfer-Encoding: chunked")) == [body]


def test_records_may_cross_pieces_and_members():
    # Archives damaged on purpose.
    large = record(bytes(range(256)) * 12_000)
    plain = b"".join([record(b"a"), large, b"x" * 2_500_000, record(b"b"), large[:-9], record(b"c")])
    cut = [plain[k:k + 700_001] for k in range(0, len(plain), 700_001)]
    expected = [b"a", bytes(range(256)) * 12_000, "no version line", b"b", "wrong content length", b"c"]
    assert payloads(plain) == payloads(b"".join(map(gzip.compress, cut))) == expected
    found = list(salvage(plain))
    assert [r["offset"] for r in found][1:] == [r["offset"] + r["length"] for r in found][:-1] and sum(r["length"] for r in found) == len(plain)


def test_an_archive_is_unpacked_bit_by_bit():
    archive = b"".join(gzip.compress(record(bytes([k % 251]) * 20_000)) for k in range(3_000))
    tracemalloc.start()
    assert sum(r["kind"] == "record" for r in salvage(archive)) == 3_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 << 20
