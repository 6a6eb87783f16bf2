"""Tables change in one step, keep their versions, and come back."""

import os

import pytest

from tripyard.sources.tables import TableStore
from tripyard.streaming.trips import register_sink_table


@pytest.fixture()
def store(spark, scratch):
    name = os.path.basename(scratch).replace("-", "_")
    return TableStore(spark, f"{scratch}/warehouse", raw_namespace=f"raw_{name}", trusted_namespace=f"trusted_{name}")


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "id long, file string")


def _read(store, name):
    return sorted(tuple(r) for r in store.read(name, ("id", "file")).collect())


def test_a_given_path_shows_the_current_rows_only(spark, store, scratch):
    name, path = store.raw("numbers"), f"{scratch}/given"
    for n in (5, 2, 3):
        store.replace(spark.range(n), name, location=path)
        assert store.read(name).count() == spark.read.parquet(path).count() == n
    split = store.raw("split")
    store.replace(_rows(spark, (1, "a"), (2, "b")), split, ("file",), f"{scratch}/split")
    store.show({split: store.write(_rows(spark, (3, "a")), split, ("file",), f"{scratch}/split")}, {split: [("a",)]})
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/split").collect()) == [2, 3]


def test_replacing_partitions_leaves_the_others(spark, store):
    name = store.trusted("parts")
    store.replace(_rows(spark, (1, "a b%"), (2, "b"), (2, "b"), (3, None)), name, ("file",))
    assert [r.id for r in store.read(name).where("file is null").collect()] == [3]
    reader = store.read(name).where("file = 'b'")
    new = store.write(_rows(spark, (7, "c"), (8, "a b%")), name, ("file",))
    assert store.read(name).count() == 4 and store.read_written(new).count() == 2
    store.show({name: new}, {name: [("a b%",), ("b",), ("c",)]})
    left = {tuple(r) for r in store.read(name, ("id", "file")).collect()}
    assert left == {(7, "c"), (8, "a b%"), (3, None)} and reader.count() == 0


def test_a_table_that_a_stream_wrote_takes_new_rows(spark, store, scratch):
    _rows(spark, (1, "a"), (2, "b")).write.parquet(f"{scratch}/source")
    stream = spark.readStream.schema("id long, file string").parquet(f"{scratch}/source").writeStream.partitionBy("file")
    stream = stream.format("parquet").option("checkpointLocation", f"{scratch}/log").trigger(availableNow=True)
    name = store.trusted("streamed")
    stream.start(f"{scratch}/sink").awaitTermination()
    register_sink_table(spark, name, f"{scratch}/sink")
    store.show({name: store.write(_rows(spark, (3, "b")), name, ("file",))}, {name: [("b",)]})
    assert _read(store, name) == [(1, "a"), (3, "b")]
    register_sink_table(spark, name, f"{scratch}/sink")
    store.replace(_rows(spark, (4, "a")), name, ("file",))
    assert _read(store, name) == [(4, "a")]


def test_rows_are_not_sorted_to_split_them_into_parts(spark, store):
    name = store.trusted("unsorted")
    store.replace(_rows(spark, (1, "a"), (2, "b"), (3, "a")), name, ("file",))
    assert _read(store, name) == [(1, "a"), (2, "b"), (3, "a")]
    plan = spark.sql(f"EXPLAIN INSERT INTO {name} SELECT id, concat('f', id) FROM range(9)").first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan


def test_new_columns_join_and_other_types_are_refused(spark, store):
    name = store.raw("columns")
    store.replace(_rows(spark, (1, "a")), name, ("file",))
    more = spark.createDataFrame([(2, "x", "b")], "id long, note string, file string")
    store.show({name: store.write(more, name, ("file",))}, {name: [("b",)]})
    assert {tuple(r) for r in store.read(name, ("id", "note", "file")).collect()} == {(1, None, "a"), (2, "x", "b")}
    other = store.write(spark.createDataFrame([("x", "b")], "id string, file string"), name, ("file",))
    with pytest.raises(TypeError, match="id is bigint, not string"):
        store.show({name: other}, {name: [("b",)]})
    assert store.read(name).count() == 2


def test_versions_come_back_together_or_not_at_all(spark, store, scratch, monkeypatch):
    one, two = store.raw("one"), store.trusted("two")
    for n in (1, 2, 3):
        store.replace(_rows(spark, *((i, f"f{i}") for i in range(n))), one, ("file",), f"{scratch}/one")
        store.replace(spark.range(10 * n), two)
    point = store._point

    def failing(name, *rest):
        if name == two and len(seen := calls.append(name) or calls) == 1:
            raise OSError(f"the catalog is away, call {len(seen)}")
        point(name, *rest)

    calls = []
    monkeypatch.setattr(store, "_point", failing)
    with pytest.raises(OSError):
        store.restore({one: 1, two: 1})
    assert (store.read(one).count(), store.read(two).count()) == (3, 30)
    with pytest.raises(LookupError):
        store.restore({one: 1, two: 9})
    made = store.restore({one: 1, two: 1})
    assert made[one].restored_from == 1 and _read(store, one) == [(0, "f0")] and store.read(two).count() == 10
    assert spark.read.parquet(f"{scratch}/one").count() == 1
    assert [store.read_version(one, n).count() for n in (1, 2, 3)] == [1, 2, 3]


def test_old_versions_go_and_the_current_one_stays(spark, store):
    name = store.trusted("aged")
    for n in range(1, 11):
        store.replace(spark.range(n), name)
        assert store.retire(name, keep=2) == []
        folders = [f for f in os.listdir(store.location(name)) if "version=" in f]
        assert len(folders) == min(n, 2)
    store.restore({name: 9})
    store.retire(name, keep=1)
    assert store.read(name).count() == 9
    assert [v.number for v in store.versions(name) if not v.removed] == [11]
    # Another run's folders are named, not deleted.
    later = TableStore(spark, store.root, trusted_namespace=store.trusted_namespace)
    later.replace(spark.range(4), name)
    left = later.retire(name, keep=1)
    assert len(left) == 1 and os.path.isdir(left[0]) and later.read(name).count() == 4
