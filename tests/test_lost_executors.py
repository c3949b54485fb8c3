"""Simulate losing all executors by dropping cached blocks and shuffle outputs mid-job."""

import pytest
from pyspark.sql.functions import udf
from airtally.plans import sql
from airtally.sinks.table import Table


def lose_all_executor_data(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_simulated_executor_loss_forces_recomputation(spark):
    rows_read = spark.sparkContext.accumulator(0)
    source_df = spark.range(5).filter(
        udf(lambda: rows_read.add(1) is None, "boolean")()
    )
    cached_df = source_df.repartition(2).persist()
    cached_df.count()
    lose_all_executor_data(spark)
    cached_df.count()
    cached_df.unpersist()
    assert rows_read.value == 10
