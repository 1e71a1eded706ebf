import base64
import hashlib

from postlens.llm.warc import archive_pages

PAGES = [(1, "http://a.example/x y\r\nz", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://b.example", None),
         (4, "http://b.example", ""), (5, "http://c.example", "é\r\n\r\nHTTP/1.1 body"), (None, "u", "<p>one</p>"),
         (7, "http://c.example", "x" * 200_000)]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string")


def test_archives_give_back_all_pages(spark):
    more = [(100 + i, f"http://d.example/{i}", f"<html><body><h1>Page {i}</h1>{'words of a page ' * (i % 9)}</body></html>")
            for i in range(300)]
    rows = {r["page_id"]: r for r in archive_pages(pages(spark, PAGES + more), "2024-01-01T00:00:00Z").collect()}
    assert len(rows) == len(PAGES) + len(more)
    for key, _, html in PAGES + more:
        payload = (html or "").encode()
        r = rows[key]
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if r["record_type"] == "response":
            assert bytes(r["payload"]) == payload and r["refers_to"] is None
    assert (rows[2]["record_type"], rows[2]["refers_to"]) == ("revisit", 1)
    assert (rows[4]["record_type"], rows[4]["refers_to"]) == ("revisit", 3)
    assert rows[None]["record_type"] == rows[1]["record_type"] == "response"


def test_small_payloads_may_be_stored_each(spark):
    found = archive_pages(pages(spark, PAGES), "2024-01-01T00:00:00Z", smallest_revisit=100)
    assert found.where("record_type = 'revisit'").count() == 0
    assert archive_pages(pages(spark, PAGES).limit(0), "2024-01-01T00:00:00Z").count() == 0
