"""Check that multi-step jobs can recompute any state lost with an executor."""

import pytest

from roadledger.plans import loading, loading_sql, networks, networks_sql
from roadledger.runtime import scratch
from tests.compare import assert_matches_sql


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss by dropping shuffle output and cached blocks after each scratch copy."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    original_copy, loss_events = scratch._copy, []

    def copy_and_simulate_loss(*args):
        df = original_copy(*args)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)
        loss_events.append(1)
        return df

    monkeypatch.setattr(scratch, "_copy", copy_and_simulate_loss)
    return loss_events


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (loading.ingest_fines, loading_sql.INGEST_FINES),
        (networks.theft_link_distance, networks_sql.THEFT_LINK_DISTANCE),
        (networks.vehicle_trader_rank, networks_sql.VEHICLE_TRADER_RANK),
    ],
    ids=["load", "search", "rank"],
)
def test_results_are_correct_after_repeated_executor_loss(
    spark, small_dir, losses, job, sql
):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)
    assert len(losses) > 3
