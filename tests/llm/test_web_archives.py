"""Web archives: exact round trips, and ZIP files as other tools write them."""

import io
import zipfile
from hashlib import sha1

import pyarrow as pa
import pytest

from turnstile.llm import web_archives


def test_pages_come_back(spark, scratch):
    long = "<p>é \U0001f600 same</p>\r\n\r\n" * 100
    rows = [(1, "http://a/", long), (5, "http://b/ b\n", long), (3, None, long), (None, "http://c/", long), (7, "u", "short"),
            (8, "u", "short"), (9, "u", None), (10, "u", ""), (11, "u", "WARC/1.1\r\n\r\n" * 90_000), (5, "http://b/ b\n", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as id")
    for package_bytes in (1 << 30, 1):
        written = web_archives.write(pages.repartition(2), scratch, "page_id", "url", "html", package_bytes=package_bytes)
        assert sum(r["records"] for r in written.collect()) == len(rows)
        found = web_archives.read(written).collect()
        want = []
        for key, _, html in rows:
            payload = (html or "").encode()
            copy = html == long and key != 5
            want.append((key and str(key), "revisit" if copy else "response", "5" if copy else None, len(payload),
                         sha1(payload).hexdigest(), None if copy else payload))
        order = lambda r: str(r)
        assert sorted(((r["key"], r["type"], r["refers_to"], r["payload_bytes"], r["payload_digest"],
                        None if r["payload"] is None else bytes(r["payload"])) for r in found), key=order) == sorted(want, key=order)
    assert web_archives.read(web_archives.write(pages.where("false"), scratch, "page_id", "url", "html")).count() == 0


def test_directories_of_other_zip_files(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):  # a tiny limit makes every entry a 64-bit one
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        made = io.BytesIO(b"")
        with zipfile.ZipFile(made, "w") as package:
            package.writestr("archive/a.warc", b"PK\5\6 stored" * 9)
            package.writestr("packed", b"x" * 999, zipfile.ZIP_DEFLATED)
            package.writestr("indexes/é", b"")
            package.comment = b"PK\5\6 a comment with the mark of a directory" * 3
        data = made.getvalue()
        found = web_archives.members(pa.PythonFile(io.BytesIO(data), "r"))
        assert {name: data[start:start + size] for name, (start, size) in found.items()} == {
            "archive/a.warc": b"PK\5\6 stored" * 9, "indexes/é": b""}


def test_damage_is_noticed():
    data = web_archives.record("1", "u", b"text", "2026-01-01T00:00:00Z", None)
    assert web_archives.parse_record(data)["payload"] == b"text"
    with pytest.raises(ValueError, match="damaged record"):
        web_archives.parse_record(data.replace(b"text\r\n\r\n", b"test\r\n\r\n"))
    with pytest.raises(ValueError, match="no ZIP directory"):
        web_archives.members(pa.PythonFile(io.BytesIO(b"not a package"), "r"))
