"""Jobs write under the shared folder the session names."""

from tripyard.session import run_folder, storage_root
from tripyard.sources.tables import TableStore


def test_runs_live_under_the_checkpoint_folder(spark):
    root = storage_root(spark)
    assert root and not root.endswith("/")
    first, second = run_folder(spark, "warehouse"), run_folder(spark, "warehouse")
    assert first.startswith(f"{root}/tripyard/warehouse/") and first != second
    assert TableStore.fresh(spark).root.startswith(f"{root}/tripyard/warehouse/")


def test_locations_with_quotes_are_escaped(spark, scratch):
    import os

    # A made-up folder name with a quote, to exercise the SQL literal escaping.
    root = os.path.join(scratch, "it's here")
    store = TableStore(spark, root, raw_namespace="raw_quote", trusted_namespace="trusted_quote")
    store.replace(spark.range(3), "raw_quote.numbers")
    assert store.read("raw_quote.numbers").count() == 3


def test_table_format_comes_from_the_session(spark, scratch):
    assert TableStore(spark, scratch).table_format == "parquet"
    spark.conf.set("spark.tripyard.tableFormat", "orc")
    try:
        store = TableStore(spark, scratch, raw_namespace="raw_orc")
        assert store.table_format == "orc"
        store.replace(spark.range(4), "raw_orc.numbers")
        assert store.read("raw_orc.numbers").count() == 4
    finally:
        spark.conf.unset("spark.tripyard.tableFormat")
    assert TableStore(spark, scratch, table_format="parquet").table_format == "parquet"
