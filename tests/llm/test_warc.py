import base64
import gzip
import hashlib

from climarc.llm import warc

ROWS = [(1, "http://a/", "<p>same</p>"), (2, "http://b/\r\nX: 1", "<p>same</p>"), (3, None, None), (4, "u", ""), (5, "v", "é" * 70_000), (6, "w", "a\r\n\r\nb"), (None, "n", "<p>same</p>")]
SCHEMA = "page_id bigint, url string, html string"


def test_every_record_is_read_back(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, SCHEMA)
    index = warc.write_archives(warc.with_originals(pages), f"file://{tmp_path}/w")
    assert {(r.page_id, r.url) for r in index.collect()} == {(i, u) for i, u, _ in ROWS}
    got = {r.page_id: r for r in warc.read_records(index, f"file://{tmp_path}/w").collect()}
    for page_id, _, html in ROWS:
        payload, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.payload is None) == (page_id in (2, 4)) and (row.payload is None or bytes(row.payload) == payload)
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 1, 4: 3}
    for path in (tmp_path / "w").iterdir():
        assert gzip.open(path).read().startswith(b"WARC/1.1\r\n")


def test_selected_records_small_payloads_and_empty_tables(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, SCHEMA)
    assert {r.page_id for r in warc.with_originals(pages, 1).where("refers_to is not null").collect()} == {2}
    index = warc.write_archives(warc.with_originals(pages), f"file://{tmp_path}/w")
    assert [r.page_id for r in warc.read_records(index.where("url = 'v'"), f"file://{tmp_path}/w").collect()] == [5]
    empty = warc.write_archives(warc.with_originals(pages.limit(0)), f"file://{tmp_path}/e")
    assert warc.read_records(empty, f"file://{tmp_path}/e").count() == 0


def test_repeated_pages_and_columns_of_like_names(spark, tmp_path):
    pages = spark.createDataFrame([(1, "a", "x", "k"), (1, "a", "x", "k"), (2, "b", "x", "l"), (2, "b", "y", "m")], SCHEMA + ", key string")
    found = warc.with_originals(pages)
    assert sorted((r.page_id, r.html, r.key, r.refers_to) for r in found.where("refers_to is not null").collect()) == [(2, "x", "l", 1)]
    rows = warc.read_records(warc.write_archives(found, f"file://{tmp_path}/r"), f"file://{tmp_path}/r").collect()
    assert sorted((r.page_id, r.record_type) for r in rows) == [(1, "response"), (1, "response"), (2, "response"), (2, "revisit")]


def test_near_ranges_are_joined():
    assert list(warc.ranges([0, 10, 200 + warc.GAP], [5, 5, 5])) == [(0, 2, 0, 15), (2, 3, 200 + warc.GAP, 205 + warc.GAP)]
    assert list(warc.ranges([], [])) == []
