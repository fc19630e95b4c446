"""Tests for batch UDF execution in Spark tasks."""

import time

import pytest

from tillhouse.llm.runtime import batch_udf


def test_stalled_worker_fails_task_with_idle_timeout(spark, configure):
    configure({"spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "2"})
    stalled_udf = batch_udf(spark, lambda batch: time.sleep(30) or batch, "long")
    with pytest.raises(Exception, match="idle timeout"):
        spark.range(0, 1, 1, 1).select(stalled_udf("id")).collect()
