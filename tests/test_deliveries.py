"""Deliveries, compaction and whole runs on monthly files made up for the tests."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import bag
from tripyard.feeds import GREEN, YELLOW
from tripyard.operators.checksums import changed_rows, row_checksum
from tripyard.plans import build, compaction, deliveries, history, intake
from tripyard.sources.tables import TableStore

PREFIX = {"yellow": "tpep", "green": "lpep"}


@pytest.fixture()
def store(spark, scratch):
    name = os.path.basename(scratch).replace("-", "_")
    return TableStore(spark, f"{scratch}/warehouse", raw_namespace=f"raw_{name}", trusted_namespace=f"trusted_{name}")


def write_month(folder, feed, month, trips, **more):
    """A monthly file of ``(pickup day and hour, passengers, amount)`` trips, named as the publisher names it."""
    os.makedirs(folder, exist_ok=True)
    pickups = [dt.datetime.fromisoformat(f"2023-{when}:15:00") for when, _, _ in trips]
    columns = {
        "VendorID": pa.array([1] * len(trips), pa.int64()),
        f"{PREFIX[feed]}_pickup_datetime": pa.array(pickups, pa.timestamp("us")),
        f"{PREFIX[feed]}_dropoff_datetime": pa.array([p + dt.timedelta(minutes=9) for p in pickups], pa.timestamp("us")),
        "passenger_count": pa.array([p for _, p, _ in trips], pa.float64()),
        "total_amount": pa.array([a for _, _, a in trips], pa.float64()),
    }
    pq.write_table(pa.table(columns | more), f"{folder}/{feed}_tripdata_2023-{month}.parquet")


# Trips of each file; some came late, one is repeated, one is rejected.
JANUARY = [("01-05 10", 1.0, 10.0), ("01-05 10", 1.0, 10.0), ("01-06 11", 0.0, 7.0)]
FEBRUARY = [("02-05 10", 2.0, None), ("01-31 23", 4.0, 3.5)]
MARCH = [("03-01 00", 1.0, -2.0), ("01-02 10", 6.0, 8.0)]


def tables(store):
    """The rows of every built table."""
    names = history.built_tables(store).items()
    return {name: bag(store.read(name, columns or sorted(store.read(name).columns)).collect()) for name, columns in names}


def rebuilt(spark, scratch, files):
    """The tables that a full build of the given files writes."""
    folder = f"{scratch}/rebuild"
    for feed, month, trips in files:
        write_month(folder, feed, month, trips)
    other = TableStore(spark, f"{scratch}/other", raw_namespace="raw_rebuilt", trusted_namespace="trusted_rebuilt")
    build.build_all(spark, other, folder)
    return list(tables(other).values())


def test_deliveries_end_where_a_full_build_does(spark, store, scratch):
    first, second = f"{scratch}/first", f"{scratch}/second"
    write_month(first, "yellow", "01", JANUARY)
    write_month(first, "yellow", "02", FEBRUARY)
    write_month(first, "green", "01", JANUARY)
    build.build_all(spark, store, first)
    # March brings a late trip of January; February comes again without its late trip; green January is empty now.
    write_month(second, "yellow", "03", MARCH)
    write_month(second, "yellow", "02", FEBRUARY[:1])
    write_month(second, "green", "01", [])
    deliveries.add_files(spark, store, second)
    want = rebuilt(
        spark, scratch, [("yellow", "01", JANUARY), ("yellow", "02", FEBRUARY[:1]), ("yellow", "03", MARCH), ("green", "01", [])]
    )
    assert list(tables(store).values()) == want
    deliveries.add_files(spark, store, second)
    assert list(tables(store).values()) == want
    sums = {(r.cab_type, r.month): tuple(r)[2:] for r in deliveries.monthly_sums(store).collect()}
    assert sums == {("yellow", 1): (3, 28.0, 8.0), ("yellow", 2): (1, None, 2.0), ("yellow", 3): (1, -2.0, 1.0)}


def test_a_failed_delivery_changes_no_table(spark, store, scratch, monkeypatch):
    write_month(f"{scratch}/first", "yellow", "01", JANUARY)
    write_month(f"{scratch}/first", "green", "01", JANUARY)
    build.build_all(spark, store, f"{scratch}/first")
    before = tables(store)
    write_month(f"{scratch}/second", "yellow", "02", FEBRUARY)
    point = store._point

    def failing(name, *rest):
        if name == store.trusted(build.MART) and not failed:
            failed.append(name)
            raise OSError("the catalog is away")
        point(name, *rest)

    failed = []
    monkeypatch.setattr(store, "_point", failing)
    with pytest.raises(OSError):
        deliveries.add_files(spark, store, f"{scratch}/second")
    assert tables(store) == before
    with open(f"{scratch}/second/yellow_tripdata_2023-03.parquet", "w") as damaged:
        damaged.write("made-up bytes that are no Parquet")
    with pytest.raises(Exception, match="2023-03"):
        deliveries.add_files(spark, store, f"{scratch}/second")
    assert tables(store) == before
    os.makedirs(f"{scratch}/nothing")
    assert deliveries.add_files(spark, store, f"{scratch}/nothing") == {} and tables(store) == before


def piecemeal(spark, store, sizes):
    """A table whose parts ``k`` have files of the given numbers of rows."""
    folder = f"{store.root}/piecemeal"
    for k, rows in sizes:
        df = spark.range(rows).selectExpr("uuid() AS text", f"{k} AS k").coalesce(1)
        df.write.mode("append").partitionBy("k").parquet(folder)
    store.show({store.trusted("small"): store.written_in(folder, df.schema, ("k",))})
    return store.trusted("small")


def test_compaction_leaves_no_two_files_that_fit_together(spark, store):
    name = piecemeal(spark, store, [(1, 2000), (1, 900), (1, 700), (1, 500), (1, 1), (2, 10), (3, 5), (3, 0), (3, 5)])
    rows = bag(store.read(name).collect())
    target = 90_000  # about 2,200 of these rows
    counts = compaction.compact(store, name, target)
    files = store.files(name)
    assert counts[("1",)][0] == 5 and 1 < counts[("1",)][1] < 5 and counts[("2",)] == (1, 1)
    for sizes in files.values():
        smallest = sorted(sizes.values())[:2]
        assert len(smallest) == 1 or sum(smallest) > target
    assert bag(store.read(name).collect()) == rows
    assert compaction.compact(store, name, target) == {part: (len(f), len(f)) for part, f in files.items()}
    assert store.files(name) == files


def test_compaction_that_would_change_rows_is_given_up(spark, store, monkeypatch):
    name = piecemeal(spark, store, [(1, 5), (1, 5)])
    files, dealt = store.files(name), compaction._dealt
    monkeypatch.setattr(compaction, "_dealt", lambda rows, *rest: dealt(rows, *rest).limit(9))
    with pytest.raises(RuntimeError, match="would change its rows"):
        compaction.compact(store, name)
    assert store.files(name) == files and store.read(name).count() == 10


def test_checksums_notice_lost_doubled_and_swapped_rows(spark):
    def checksum(*rows):
        return row_checksum(spark.createDataFrame(list(rows), "a int, b int").repartition(3))

    rows = [(1, None), (None, 1), (2, 2), (2, 2), (3, 3)]
    assert checksum(*rows) == checksum(*reversed(rows))
    others = [rows[:-1], [*rows, rows[0]], [*rows[:3], (3, 3), (3, 3)], [(1, None), (1, None), *rows[2:]]]
    assert len({checksum(*r) for r in [rows, *others]}) == 5


def test_changed_rows_count_copies(spark):
    nan = float("nan")
    before = spark.createDataFrame([(1.0, "x"), (1.0, "x"), (nan, None), (0.0, "z"), (5.0, "gone")], "a double, b string")
    after = spark.createDataFrame([(1.0, "x"), (nan, None), (-0.0, "z"), (7.0, "new"), (7.0, "new")], "a double, b string")
    found = {(r.a, r.b): (r.rows_removed, r.rows_added) for r in changed_rows(before, after).collect()}
    assert found == {(1.0, "x"): (1, 0), (5.0, "gone"): (1, 0), (7.0, "new"): (0, 2)}
    assert changed_rows(before, before).isEmpty()


def test_every_requested_file_is_accounted_for(spark, store, scratch):
    publisher = f"{scratch}/publisher"
    write_month(publisher, "yellow", "01", JANUARY)
    write_month(publisher, "green", "02", FEBRUARY)
    open(f"{publisher}/yellow_tripdata_2023-02.parquet", "w").close()
    found = intake.land_and_build(spark, store, f"file://{publisher}", f"{scratch}/landing", end="2023-02", feeds=("yellow", "green", "fhv"))
    assert {tuple(r) for r in found.collect()} == {
        ("yellow", "2023-01", "landed", 3, 2), ("yellow", "2023-02", "failed", 0, 0),
        ("green", "2023-01", "failed", 0, 0), ("green", "2023-02", "landed", 2, 2),
        ("fhv", "2023-01", "failed", 0, 0), ("fhv", "2023-02", "failed", 0, 0),
    }
    assert build.read_unified(store).count() == 4


def test_builds_are_kept_compared_and_restored(spark, store, scratch):
    for n, trips in enumerate((JANUARY, FEBRUARY, MARCH), 1):
        for feed in (YELLOW.name, GREEN.name):
            write_month(f"{scratch}/{n}", feed, "01", trips)
        build.build_all(spark, store, f"{scratch}/{n}")
        assert history.close_build(store, keep=2) == []
        if n == 2:
            changes = {r.table_name: tuple(r)[1:] for r in history.compare_builds(store, 1, 2).collect()}
            assert changes[store.raw("yellow")] == (3, 2, 3, 2) and changes[store.trusted("green")] == (2, 2, 2, 2)
            second = tables(store)
    history.restore_build(store, 2, keep=2)
    assert tables(store) == second
    states = {(r.version, r.state, r.restored_from) for r in history.version_list(store).collect()}
    assert states == {(1, "removed", None), (2, "removed", None), (3, "kept", None), (4, "current", 2)}
