"""Request bodies: one JSON value and nothing else; time zones don't move stored times."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from quarry.functions.json_values import member, string_member, unwrap_json_string, whole_number, written_number
from quarry.streaming.registers import drain_reads, read_answers, start_register_reads


def values(spark, expression, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(expression).collect()]


def test_only_a_single_strict_value_counts(spark):
    # Made-up bodies, most of them deliberately malformed.
    bodies = {
        '{"num": 5}': 5, ' {"num": "7", "more": [1, {"a": 2}]} \n': 7, '{"num": 1, "num": 2}': 2, "{'num': 5}": None,
        '{"num": 5} x': None, '{"num": 5}] [': None, '{"num": 5}} x': None, '{"num": 5}, {"num": 6}': None,
        '{"num": 5}, "v": {"num": 7}': None, "": None, "[5]": None,
        '{"num": 9.007199254740993e15}': 9007199254740993, '{"num": 9007199254740993.5e0}': None, '{"num": -1E3}': -1000,
        '{"num": 1e19}': None, '{"num": "1e3"}': None, '{"num": 1e400}': None,
    }
    number = whole_number(member(F.col("t"), "num"), written_number(F.col("t"), "num"))
    assert values(spark, number, list(bodies)) == list(bodies.values())
    graphs = {'{"graph": "A->B"}': "A->B", '"{\\"graph\\": \\"A->B\\"}"': "A->B", '{"graph": "A->B"} x': None, '"{\\"graph\\": \\"A->B\\"}" x': None}
    assert values(spark, string_member(unwrap_json_string(F.col("t")), "graph"), list(graphs)) == list(graphs.values())


@pytest.fixture
def python_in_new_york():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_reads_are_answered_once_in_any_time_zone(spark, tmp_path, python_in_new_york):
    at = lambda hour: dt.datetime(2026, 3, 1, hour)
    updates, reads, work, out = (str(tmp_path / x) for x in ("updates", "reads", "work", "out"))
    rows = [(1, "k", 1, at(1), at(1), '{"num": 10}'), (2, "k", 2, at(3), at(3), '{"num": 20}'), (3, "k", 3, at(5), at(5), '{"num": 30}')]
    schema = "update_id long, key string, seq long, sent_at timestamp_ntz, received_at timestamp_ntz, payload string"
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(updates)
    asked = [(1, "k", at(2)), (2, "k", at(4)), (3, "k", at(9))]
    spark.createDataFrame(asked, "read_id long, key string, read_at timestamp_ntz").coalesce(1).write.parquet(reads)
    for _ in range(2):
        start_register_reads(spark, updates, reads, work, out, str(tmp_path / "checkpoint")).awaitTermination()
        drain_reads(spark, work, out)
        spark.createDataFrame([(4, "k", 4, at(10), at(10), '{"num": 40}')], schema).coalesce(1).write.mode("append").parquet(updates)
    assert sorted(read_answers(spark, out).collect()) == [(1, 10), (2, 20), (3, 30)]
