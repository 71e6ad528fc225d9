"""Broadcast hints are given only to tables under the row bound."""

from workledger.functions.sizing import broadcast_if_small, row_count


def hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_small_table_is_hinted(spark):
    t = spark.range(10)
    assert hinted(broadcast_if_small(t.filter("id > 2"), t, max_rows=10))


def test_large_table_is_left_to_adaptive_execution(spark):
    t = spark.range(11)
    out = broadcast_if_small(t.filter("id > 2"), t, max_rows=10)
    assert not hinted(out)
    assert out.count() == 8


def test_rows_are_counted_once_per_table(spark):
    t = spark.range(5)
    assert row_count(t) == 5
    assert row_count(t) == 5
