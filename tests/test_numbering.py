import pytest
from pyspark.sql import functions as F

from ratebook.operators.numbering import with_running_total


@pytest.mark.parametrize("n", [0, 1, 500])
def test_running_total_over_all_rows_in_order(spark, n):
    rows = [(i * 37 % n, None if i % 5 == 0 else i % 7, i % 4) for i in range(n)]
    frame = spark.createDataFrame(rows, "id long, day int, n int").repartition(6)
    order = [F.col("day").asc_nulls_last(), F.col("id").asc()]
    found = {r.id: (r.position, r.total) for r in with_running_total(
        with_running_total(frame, order, "position"), order, "total", F.col("n")).collect()}
    total, expected = 0, {}
    for position, (i, _, amount) in enumerate(sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[0])), 1):
        total += amount
        expected[i] = position, total
    assert found == expected


def test_numbers_use_no_window_over_a_single_partition(spark):
    plan = with_running_total(spark.range(100), [F.col("id")], "position")._jdf.queryExecution().toString()
    assert "Window" in plan and "Exchange SinglePartition" not in plan
