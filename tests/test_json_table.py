"""Strict and lenient JSON tables. The messages are made up for the tests."""

import pytest
from pyspark.sql import types as T

from eventide.sources.json import decode_json

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


def _messages(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")


def test_lenient_reads_missing_fields_as_null(spark):
    df = _messages(spark, ['{"id": 1, "name": "a"}', '{"id": 2}', 'not json', None])
    rows = {r.offset: r for r in decode_json(df, SCHEMA, keep=["offset"]).collect()}
    assert (rows[0].id, rows[0].name, rows[0]._raw) == (1, "a", None)
    assert (rows[1].id, rows[1].name) == (2, None)
    assert rows[2].id is None and rows[2]._raw == "not json"
    assert rows[3].id is None and rows[3]._raw is None


def test_strict_fails_on_a_missing_field(spark):
    good = _messages(spark, ['{"id": 1, "name": "a", "extra": 0}', "[1, 2]"])
    assert decode_json(good, SCHEMA, fail_on_missing=True).count() == 2
    bad = _messages(spark, ['{"id": 1, "name": "a"}', '{"id": 2}'])
    with pytest.raises(Exception, match="lacks declared fields: name"):
        decode_json(bad, SCHEMA, fail_on_missing=True).collect()
