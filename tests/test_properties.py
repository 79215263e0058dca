"""Properties: estimates stay within their error bound; results ignore input order and partitioning."""

import pytest
from pyspark.sql import functions as F

from staffline.operators import leave as lv
from staffline.operators import messages as msg
from staffline.operators import periods as pr
from staffline.plans.inputs import leave_runs, staged_periods, table
from tests.compare import spark_bag


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_senders_within_five_percent(spark, root, scale):
    parsed = msg.parse_records(table(spark, f"{root}/{scale}", "message_records"))
    approx = {r.day: r.approx_senders for r in msg.approx_senders_by_day(parsed).collect()}
    exact = {
        r.day: r.n
        for r in parsed.groupBy(F.to_date("msg_timestamp").alias("day"))
        .agg(F.count_distinct("sender_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def _shuffled(df, seed):
    return df.withColumn("_r", F.rand(seed)).repartition(7).orderBy("_r").drop("_r")


@pytest.mark.parametrize("seed", [1, 2])
def test_history_ignores_input_order(spark, root, seed):
    batches = staged_periods(spark, f"{root}/odd")
    base = spark_bag(pr.merge_history(batches))
    assert spark_bag(pr.merge_history(_shuffled(batches, seed))) == base
    base_written = spark_bag(pr.merge_history_as_written(batches))
    assert spark_bag(pr.merge_history_as_written(_shuffled(batches, seed))) == base_written


@pytest.mark.parametrize("seed", [1, 2])
def test_leave_load_ignores_input_order(spark, root, seed):
    runs = leave_runs(spark, f"{root}/odd")
    as_of = lv.dt.date(2024, 6, 30)
    assert spark_bag(lv.stored_leave(_shuffled(runs, seed), as_of)) == spark_bag(lv.stored_leave(runs, as_of))
