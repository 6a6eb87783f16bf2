import hashlib
import os

import pytest

from tripyard.llm import warc

# Pages made up for the test: equal payloads over several ranges, empty and null
# ones, a repeated row, a null key and a url that must not break a header.
LONG, OTHER = "<p>" + "é long page " * 20, "<p>" + "another page " * 20
PAGES = [
    (5, "http://a.example/5", LONG),
    (1, "http://a.example/1\r\nWARC-Type: x", "short"),
    (2, None, "short"),
    (3, "http://a.example/3", LONG),
    (9, "http://a.example/9", LONG),
    (9, "http://a.example/9", LONG),
    (4, "http://a.example/4", None),
    (6, "http://a.example/6", ""),
    (7, "http://a.example/7", OTHER),
    (7, "http://a.example/7", OTHER),
    (None, "http://a.example/n", OTHER),
]


def _expected():
    rows = []
    for _, group in _groups().items():
        (payload, keys) = group
        data = (payload or "").encode()
        shared = len(data) >= 100
        first = min((k for k in keys if k is not None), default=None)
        for i, key in enumerate(sorted(keys, key=lambda k: (k is None, k or 0))):
            again = shared and i > 0
            rows.append(
                (key, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None)
            )
    return sorted(rows, key=str)


def _groups():
    groups = {}
    for key, _, html in PAGES:
        groups.setdefault(html or "", (html, []))[1].append(key)
    return groups


def _write(spark, folder, **options):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    manifest = warc.write_archives(pages, folder, **options).collect()
    fields = ("key", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return manifest, sorted((tuple(r[f] for f in fields) for r in warc.read_archives(spark, folder).collect()), key=str)


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 300, "file_bytes": 200}])
def test_round_trip(spark, scratch, options):
    manifest, rows = _write(spark, f"{scratch}/out", **options)
    assert rows == _expected()
    assert sum(m.records for m in manifest) == len(PAGES)
    assert (len(manifest) > 2) == bool(options)


def test_files_are_the_same_on_every_run(spark, scratch):
    options = {"shard_bytes": 300, "file_bytes": 200}
    first, _ = _write(spark, f"{scratch}/a", **options)
    second, _ = _write(spark, f"{scratch}/b", **options)
    assert sorted(first) == sorted(second)
    for row in first:
        contents = [open(os.path.join(scratch, d, row.file), "rb").read() for d in "ab"]
        assert contents[0] == contents[1] and len(contents[0]) == row.bytes
    assert not [f for f in os.listdir(f"{scratch}/a") if f.startswith(".pages")]


def test_damaged_record_is_named(spark, scratch):
    data = warc.record("response", 1, None, b"payload", hashlib.sha256(b"payload").hexdigest(), None, 0, warc.DATE)
    assert warc.parse(data)["payload"] == b"payload"
    with pytest.raises(ValueError, match="is damaged"):
        warc.parse(data.replace(b"payload\r\n", b"pAyload\r\n"))


def test_no_pages(spark, scratch):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(empty, f"{scratch}/out")
    assert warc.read_archives(spark, f"{scratch}/out").count() == 0
