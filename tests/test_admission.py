"""Admission of landed files, on small files made up for the tests."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripyard.feeds import GREEN, YELLOW
from tripyard.plans.admission import admit_and_build, changes_as_double
from tripyard.sources.tables import TableStore


@pytest.mark.parametrize(
    "values,changed",
    [
        (pa.array([2**53, -(2**53), None]), False),
        (pa.array([2**53 + 1]), True),
        (pa.array([-(2**53) - 1]), True),
        (pa.array([2**53 + 2, -(2**63)]), False),
        (pa.array([2**63 - 1]), True),
        (pa.array([2**64 - 1], pa.uint64()), True),
        (pa.array([2**31 - 1], pa.int32()), False),
        (pa.array([0.1, float("nan")]), False),
        (pa.array(["12", None]), False),
        (pa.array([None]), False),
    ],
)
def test_whole_numbers_that_no_double_equals(values, changed):
    assert changes_as_double(values) is changed


def _trips(feed, n=3, **columns):
    at = [datetime(2023, 1, 1, 5)] * n
    data = {"vendorid": [1] * n, "passenger_count": [1] * n, "total_amount": [5.0] * n, feed.pickup_col: at, feed.dropoff_col: at}
    return pa.table({name: values for name, values in (data | columns).items() if values is not None})


def test_unfit_files_are_set_aside_and_the_rest_is_built(spark, scratch):
    folders = {f.name: f"{scratch}/{f.name}" for f in (YELLOW, GREEN)}
    for folder in folders.values():
        os.mkdir(folder)
    yellow = {
        "fit": _trips(YELLOW),
        "none": _trips(YELLOW).slice(0, 0),
        "lacking": _trips(YELLOW, tpep_pickup_datetime=None),
        "inexact": _trips(YELLOW, 4, extra=[1, None, 2, 2**53 + 1]),
        "words": _trips(YELLOW, extra=["1", "2", "made up"]),
    }
    for name, rows in yellow.items():
        pq.write_table(rows, f"{folders['yellow']}/{name}.parquet", row_group_size=2)
    pq.write_table(_trips(GREEN), f"{folders['green']}/fit.parquet")
    whole = open(f"{folders['yellow']}/fit.parquet", "rb").read()
    # Made-up damage: a footer cut off, no bytes at all, and values overwritten while the footer is whole.
    spoilt = {"cut": whole[: len(whole) // 2], "empty": b"", "scratched": whole[:4] + b"\xff" * 150 + whole[154:]}
    for name, data in spoilt.items():
        with open(f"{folders['yellow']}/{name}.parquet", "wb") as file:
            file.write(data)

    store = TableStore.fresh(spark)
    found = admit_and_build(spark, store, folders, f"{scratch}/aside").collect()
    assert {(r.feed, r.file_name.removesuffix(".parquet")): (r.verdict, r.row_count) for r in found} == {
        ("yellow", "fit"): ("admitted", 3),
        ("yellow", "none"): ("admitted", 0),
        ("yellow", "lacking"): ("missing_column", 3),
        ("yellow", "inexact"): ("inexact", 4),
        ("yellow", "words"): ("unreadable", None),
        ("yellow", "cut"): ("unreadable", None),
        ("yellow", "empty"): ("empty", None),
        ("yellow", "scratched"): ("unreadable", None),
        ("green", "fit"): ("admitted", 3),
    }
    assert {name: open(f"{scratch}/aside/yellow/{name}.parquet", "rb").read() for name in spoilt} == spoilt
    assert sorted(os.listdir(folders["yellow"])) == ["fit.parquet", "none.parquet"]
    assert [store.read(store.raw(f)).count() for f in ("yellow", "green")] == [3, 3]
    again = admit_and_build(spark, store, folders, f"{scratch}/aside-again").collect()
    assert len(again) == 3 and {r.verdict for r in again} == {"admitted"}
