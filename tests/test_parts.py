"""Landing files in parts, from a local folder and from responses made up for the tests."""

import io
import os
import random

import pytest
from pyspark.sql import functions as F

from tripyard.plans.parts import PartLanding
from tripyard.sources import published


def _files_below(folder):
    return sorted(os.path.join(at, name) for at, _, names in os.walk(folder) for name in names)


def test_a_stopped_copy_goes_on(spark, scratch):
    own = random.Random(4)
    data = {"whole": own.randbytes(400), "odd": own.randbytes(950), "small": b"x", "replaced": own.randbytes(600)}
    os.mkdir(f"{scratch}/from")
    for name, body in data.items():
        open(f"{scratch}/from/{name}", "wb").write(body)
    open(f"{scratch}/from/empty", "wb").close()
    names = [*data, "empty", "absent"]
    manifest = spark.createDataFrame([(f"file://{scratch}/from/{n}", f"yellow/{n}") for n in names], "url string, landing_key string")
    copy = PartLanding(spark, f"{scratch}/to", part_bytes=100)
    copy.copy_parts(manifest, which=F.expr("part < parts div 2"))
    assert not os.path.exists(f"{scratch}/to/yellow")
    data["replaced"] = own.randbytes(600) + b"more"
    open(f"{scratch}/from/replaced", "wb").write(data["replaced"])

    found = {r.landing_key.split("/")[1]: r for r in copy.land(manifest).collect()}
    assert {n: (r.status, r.n_bytes, r.parts, r.parts_reused) for n, r in found.items()} == {
        "whole": ("landed", 400, 4, 2),
        "odd": ("landed", 950, 10, 5),
        "small": ("landed", 1, 1, 0),
        "replaced": ("landed", 604, 7, 0),
        "empty": ("failed", None, None, None),
        "absent": ("failed", None, None, None),
    }
    assert "empty body" in found["empty"].error and "FileNotFound" in found["absent"].error
    assert {os.path.basename(p): open(p, "rb").read() for p in _files_below(f"{scratch}/to")} == data


def test_parts_of_another_process_are_used_and_stay(spark, scratch):
    body = bytes(range(250))
    open(f"{scratch}/file", "wb").write(body)
    manifest = spark.createDataFrame([(f"{scratch}/file", "green/file")], "url string, landing_key string")
    PartLanding(spark, f"{scratch}/to", part_bytes=100).copy_parts(manifest)
    (row,) = PartLanding(spark, f"{scratch}/to", part_bytes=100).land(manifest).collect()
    assert (row.status, row.parts_reused) == ("landed", 3)
    assert open(f"{scratch}/to/green/file", "rb").read() == body
    assert len(_files_below(f"{scratch}/to/_parts")) == 3


class Response(io.BytesIO):
    """A made-up HTTP response."""

    def __init__(self, body, status, **headers):
        super().__init__(body)
        self.status, self.headers = status, {name.replace("_", "-"): value for name, value in headers.items()}


def _publisher(body, ranges=True, tag="one"):
    def urlopen(request, timeout):
        wanted = request.get_header("Range")
        if not (ranges and wanted):
            return Response(body, 200, ETag=tag, Content_Length=str(len(body)))
        first, last = map(int, wanted.removeprefix("bytes=").split("-"))
        return Response(body[first : last + 1], 206, ETag=tag, Content_Range=f"bytes {first}-{last}/{len(body)}")

    return urlopen


def test_ranges_over_http(monkeypatch):
    url, body = "https://files.example/a", b"0123456789"
    monkeypatch.setattr(published.urllib.request, "urlopen", _publisher(body))
    found = published.look_up(url, 1)
    assert (found.n_bytes, found.ranges) == (10, True)
    assert b"".join(published.read_range(url, found, 3, 7, 1)) == b"3456"
    monkeypatch.setattr(published.urllib.request, "urlopen", _publisher(body, tag="two"))
    with pytest.raises(ConnectionError, match="replaced"):
        b"".join(published.read_range(url, found, 3, 7, 1))


def test_a_publisher_without_ranges_sends_the_whole_file(monkeypatch):
    url, body = "https://files.example/a", b"0123456789"
    monkeypatch.setattr(published.urllib.request, "urlopen", _publisher(body, ranges=False))
    found = published.look_up(url, 1)
    assert not found.ranges
    assert b"".join(published.read_range(url, found, 0, None, 1)) == body


def test_small_parts_share_tasks(spark, scratch):
    body = random.Random(6).randbytes(60_000)
    open(f"{scratch}/file", "wb").write(body)
    manifest = spark.createDataFrame([(f"{scratch}/file", "green/file")], "url string, landing_key string")
    copy = PartLanding(spark, f"{scratch}/to", part_bytes=100)
    _, copied = copy.copy_parts(manifest, which=F.expr("part % 2 = 0"))
    # Every task that copied parts has written a file about them.
    assert copied.count() == 300 and len(copied.inputFiles()) <= 3
    (row,) = copy.land(manifest).collect()
    assert (row.status, row.parts, row.parts_reused) == ("landed", 600, 300)
    assert open(f"{scratch}/to/green/file", "rb").read() == body
