"""Names of landed trip files, their URLs and their landing keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_file_name(feed: str | Column, period: str | Column) -> Column:
    """``<feed>_tripdata_<YYYY-MM>.parquet``."""
    return F.concat(_col(feed), F.lit("_tripdata_"), _col(period), F.lit(".parquet"))


def source_url(base_url: str | Column, file_name: str | Column) -> Column:
    """The base URL, plus '/' unless it ends in one, plus the file name."""
    base = _col(base_url)
    return F.concat(
        base,
        F.when(base.endswith("/"), F.lit("")).otherwise(F.lit("/")),
        _col(file_name),
    )


def landing_key(file_name: str | Column) -> Column:
    """Route a file to ``<text before its first '_'>/<name>``."""
    name = _col(file_name)
    return F.concat(F.substring_index(name, "_", 1), F.lit("/"), name)


def without_query(url: str | Column) -> Column:
    """The URL with any '?' query removed."""
    return F.substring_index(_col(url), "?", 1)


def last_segment(url: str | Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(url), "/", -1)


def feed_of_url(url: str | Column) -> Column:
    """Feed of a trip file URL: its file name up to the first '_'."""
    return F.substring_index(last_segment(without_query(url)), "_", 1)


def response_file_name(url: str | Column, content_disposition: str | Column) -> Column:
    """The name a download response chooses for its file.

    The text after the first ``filename=`` of the Content-Disposition header
    (up to any later one), outer quotes stripped, which may leave it empty;
    without that header, the last URL segment taken whole; if that is empty,
    ``downloaded_file``.
    """
    header = _col(content_disposition)
    from_header = F.regexp_replace(
        F.element_at(F.split(header, "filename=", -1), 2), r"^['\"]+|['\"]+\z", ""
    )
    from_url = last_segment(url)
    return F.when(F.coalesce(header.contains("filename="), F.lit(False)), from_header).otherwise(
        F.when(from_url == "", F.lit("downloaded_file")).otherwise(from_url)
    )


def run_folder_name(run_id: str | Column) -> Column:
    """A run id written as 13 digits with leading zeros."""
    return F.lpad(_col(run_id).cast("string"), 13, "0")
