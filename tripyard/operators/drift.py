"""How each file layout differs from the raw table it feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

DRIFT_SCHEMA = StructType(
    [
        StructField("layout", StringType()),
        StructField("raw_column", StringType()),
        StructField("column_in_file", StringType()),
        StructField("type_in_file", StringType()),
        StructField("raw_type", StringType()),
        StructField("renamed", BooleanType()),
        StructField("retyped", BooleanType()),
        StructField("missing", BooleanType()),
    ]
)


def drift_rows(layout: str, file_schema: StructType, raw_schema: StructType) -> list[tuple]:
    """One row per raw column: its spelling and type in the layout, if any."""
    by_lower = {f.name.lower(): f for f in file_schema.fields}
    rows = []
    for raw_field in raw_schema.fields:
        raw_type = raw_field.dataType.simpleString()
        found = by_lower.get(raw_field.name.lower())
        if found is None:
            rows.append((layout, raw_field.name, None, None, raw_type, False, False, True))
        else:
            file_type = found.dataType.simpleString()
            rows.append(
                (layout, raw_field.name, found.name, file_type, raw_type,
                 found.name != raw_field.name, file_type != raw_type, False)
            )
    return rows


def drift_report(spark: SparkSession, layouts: list[tuple[str, StructType]], raw_schema: StructType) -> DataFrame:
    """Stack the drift rows of several layouts feeding one raw table.

    Works on schemas only: one row per layout and raw column.
    """
    rows = [r for name, schema in layouts for r in drift_rows(name, schema, raw_schema)]
    return spark.createDataFrame(rows, DRIFT_SCHEMA)
