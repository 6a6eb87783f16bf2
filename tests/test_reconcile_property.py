"""Property: however the files' layouts drift, reconciling gives back every value."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import bag
from tripyard.feeds import YELLOW
from tripyard.plans.build import raw_rows

ROWS = [(1, 2, 10), (2, 0, 7), (None, 5, 1), (6, None, 0), (2, 2, 10)]
COLUMNS = ("VendorID", "passenger_count", "PULocationID")
ARROW_TYPES = {"int32": pa.int32(), "int64": pa.int64(), "double": pa.float64()}

layout = st.fixed_dictionaries(
    {
        "order": st.permutations(COLUMNS),
        "upper": st.lists(st.booleans(), min_size=3, max_size=3),
        "types": st.lists(st.sampled_from(sorted(ARROW_TYPES)), min_size=3, max_size=3),
        "fee": st.booleans(),
    }
)


def write_layout(folder, index, spec):
    columns = {}
    for name, upper, type_name in zip(spec["order"], spec["upper"], spec["types"]):
        values = [r[COLUMNS.index(name)] for r in ROWS]
        columns[name.upper() if upper else name] = pa.array(values, ARROW_TYPES[type_name])
    if spec["fee"]:
        columns["Airport_fee"] = pa.array([1.25] * len(ROWS))
    columns["source_file"] = pa.array([f"f{index}"] * len(ROWS))
    pq.write_table(pa.table(columns), os.path.join(folder, f"f{index}.parquet"))


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(layout, min_size=1, max_size=3))
def test_reconcile_returns_every_value(spark, specs):
    folder = tempfile.mkdtemp(prefix="tripyard-drift-")
    for i, spec in enumerate(specs):
        write_layout(folder, i, spec)
    rows = raw_rows(spark, folder, YELLOW)
    assert [c for c in rows.columns if c.lower() in {c.lower() for c in COLUMNS}] == [
        "VendorID", "passenger_count", "PULocationID"
    ]
    assert all(rows.schema[c].dataType.simpleString() == "double" for c in COLUMNS)
    got = bag(rows.select(*COLUMNS, "source_file").collect())
    want = bag(
        tuple(None if v is None else float(v) for v in r) + (f"f{i}",) for i in range(len(specs)) for r in ROWS
    )
    assert got == want
    fees = rows.where("airport_fee = 1.25").count() if "airport_fee" in rows.columns else 0
    assert fees == len(ROWS) * sum(s["fee"] for s in specs)
