"""Source schemas and the JDBC reader's fixed column mapping."""

from __future__ import annotations

from pyspark.sql import types as T

from shiftwise.schema import EVENT_COLUMNS, EVENT_SCHEMA, schema_problems
from shiftwise.sources.jdbc import custom_schema


def test_jdbc_custom_schema_maps_every_column(spark):
    parsed = spark.createDataFrame([], custom_schema()).schema
    assert [f.name for f in parsed.fields] == EVENT_COLUMNS
    assert [f.dataType for f in parsed.fields] == [f.dataType for f in EVENT_SCHEMA.fields]


def test_schema_problems_name_missing_and_retyped_columns():
    actual = T.StructType([f if f.name != "Adjustment" else T.StructField("Adjustment", T.IntegerType())
                           for f in EVENT_SCHEMA.fields if f.name != "Comment"])
    problems = schema_problems(actual, EVENT_SCHEMA)
    assert problems == ["missing column Comment", "column Adjustment is int, expected bigint"]
