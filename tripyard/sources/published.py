"""Reading byte ranges of published files, over HTTP or from storage.

A published file may be replaced at any time. Its version (entity tag or time of
change, and size) is looked up first, and every range is refused that comes
from another version, so bytes of two versions never end up in one copy.
"""

from __future__ import annotations

import urllib.request
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from tripyard.sources.files import arrow_filesystem

CHUNK_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Published:
    """A published file: its version, its size if known, and whether it can be read in ranges."""

    version: str
    n_bytes: int | None
    ranges: bool


def _is_web(url: str) -> bool:
    return url.lower().startswith(("http://", "https://"))


def _described(response) -> Published:
    """What an HTTP response says of the file it comes from."""
    headers, ranges = response.headers, response.status == 206
    size = headers.get("Content-Range", "").rpartition("/")[2] if ranges else headers.get("Content-Length", "")
    mark = headers.get("ETag") or headers.get("Last-Modified")
    # Without a mark nothing shows that two responses belong together.
    known = bool(mark) and size.isdigit()
    version = f"{mark} {size}" if known else uuid.uuid4().hex
    return Published(version, int(size) if size.isdigit() else None, ranges and known)


def _request(url: str, timeout_s: float, wanted: str | None = None):
    headers = {"Range": f"bytes={wanted}"} if wanted else {}
    return urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout_s)


def look_up(url: str, timeout_s: float) -> Published:
    """The published file's version, size and whether its publisher sends ranges."""
    if _is_web(url):
        with _request(url, timeout_s, "0-0") as response:
            return _described(response)
    filesystem, path = arrow_filesystem(url)
    info = filesystem.get_file_info(path)
    if not info.is_file:
        raise FileNotFoundError(url)
    return Published(f"{info.mtime_ns} {info.size}", info.size, True)


def read_range(url: str, published: Published, start: int, stop: int | None, timeout_s: float) -> Iterator[bytes]:
    """The bytes from ``start`` to before ``stop``, in chunks; all of them without ranges.

    Raises if the file was replaced since it was looked up or ends early.
    """
    expected = published.n_bytes if stop is None else stop - start
    if _is_web(url):
        with _request(url, timeout_s, f"{start}-{stop - 1}" if published.ranges else None) as response:
            if published.ranges and _described(response) != published:
                raise ConnectionError("the file was replaced while it was copied")
            n = 0
            while chunk := response.read(CHUNK_BYTES):
                n += len(chunk)
                yield chunk
    else:
        filesystem, path = arrow_filesystem(url)
        with filesystem.open_input_file(path) as file:
            file.seek(start)
            n = 0
            while n < expected and (chunk := file.read(min(CHUNK_BYTES, expected - n))):
                n += len(chunk)
                yield chunk
        if look_up(url, timeout_s) != published:
            raise ConnectionError("the file was replaced while it was copied")
    if expected is not None and n != expected:
        raise ConnectionError(f"{n} of {expected} bytes came")
