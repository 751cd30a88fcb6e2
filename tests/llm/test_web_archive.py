import hashlib

import pytest

from landmerge.llm import web_archive

# Pages made up for these tests.
SAME, SHORT, LONG = "<p>same</p>" * 20, "<p>short</p>", "<p>é</p>" * 40_000
PAGES = [
    (5, "http://a.example/5", SAME, "x", 1), (3, "http://a.example/3", SAME, "x", 1), (9, None, SAME, "x", 1),
    (1, "http://a.example/1", SHORT, "x", 1), (2, "http://a.example/2\r\nWARC-Type: revisit", SHORT, "x", 1),
    (4, "http://a.example/4", None, "x", 1), (6, "", "", "x", 1), (7, "http://a.example/7", LONG, "x", 1),
    (8, "http://a.example/8", LONG, "x", 1), (10, "http://a.example/10", "<p>\r\n\r\n\0</p>" * 9, "x", 1),
]
SCHEMA = "page_id bigint, url string, html string, digest string, payload int"
WRITTEN = "2025-01-31T00:00:00Z"


def test_pages_come_back(spark, tmp_path):
    folder = str(tmp_path / "archive")
    web_archive.write_archive(spark.createDataFrame(PAGES, SCHEMA), folder, WRITTEN)
    got = {r.page_id: r for r in web_archive.read_pages(spark, folder).collect()}
    assert len(got) == len(PAGES)
    refers = {5: 3, 9: 3, 8: 7}
    for page, url, html, *_ in PAGES:
        payload = (html or "").encode()
        r = got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == ("revisit" if page in refers else "response", refers.get(page))
    assert spark.read.parquet(f"{folder}/payloads").count() == 5


def test_records_are_whole_warc_records(spark, tmp_path):
    folder = str(tmp_path / "archive")
    web_archive.write_archive(spark.createDataFrame(PAGES, SCHEMA), folder, WRITTEN)
    htmls = {page: (html or "").encode() for page, _, html, *_ in PAGES}
    seen = set()
    for r in web_archive.read_records(spark, folder).collect():
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block, end = rest[:int(fields["Content-Length"])], rest[int(fields["Content-Length"]):]
        page = int(fields["WARC-Record-ID"][len("<urn:page:"):-1])
        http, _, payload = block.partition(b"\r\n\r\n")
        assert version == "WARC/1.1" and fields["WARC-Date"] == WRITTEN and end == b"\r\n\r\n"
        assert http.startswith(b"HTTP/1.1 200 OK\r\n") and len(lines) == len(fields)
        assert payload == (b"" if fields["WARC-Type"] == "revisit" else htmls[page]) and bytes(r.payload) == htmls[page]
        seen.add(page)
    assert seen == set(htmls)


def test_changed_payload_is_noticed(spark, tmp_path):
    folder = str(tmp_path / "archive")
    web_archive.write_archive(spark.createDataFrame(PAGES[:2], SCHEMA), folder, WRITTEN)
    stored = spark.read.parquet(f"{folder}/payloads").selectExpr("digest", "cast('other' as binary) payload").collect()
    spark.createDataFrame(stored, "digest string, payload binary").write.mode("overwrite").parquet(f"{folder}/payloads")
    with pytest.raises(Exception, match="does not match its digest"):
        web_archive.read_pages(spark, folder).collect()


def test_repeated_null_and_no_pages(spark, tmp_path):
    rows = [(1, "u", SAME, "x", 1)] * 2 + [(None, "u", SAME, "x", 1), (None, "u", LONG, "x", 1)]
    web_archive.write_archive(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "a"), WRITTEN)
    got = sorted(((r.page_id, r.record_type, r.refers_to) for r in web_archive.read_pages(spark, str(tmp_path / "a")).collect()), key=str)
    assert got == [(1, "response", None)] * 2 + [(None, "response", None), (None, "revisit", 1)]
    web_archive.write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "b"), WRITTEN)
    assert web_archive.read_pages(spark, str(tmp_path / "b")).count() == 0
