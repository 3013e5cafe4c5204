"""Tests for Spark session tuning and concurrent step execution."""

import threading

import pytest

from wattmark.session import run_concurrently, apply_tuning


def test_tuning_does_not_override_existing_session_config(spark, configure):
    configure({"spark.sql.files.openCostInBytes": "1m"})
    assert apply_tuning(spark).conf.get("spark.sql.files.openCostInBytes") == "1m"


def test_concurrent_steps_inherit_session_config_and_isolate_local_properties(spark):
    barrier = threading.Barrier(3, timeout=60)

    def run_step(name):
        spark.sparkContext.setLocalProperty("step", name)
        barrier.wait()
        sql_conf = spark._jvm.org.apache.spark.sql.internal.SQLConf.get()
        return (
            spark.sparkContext.getLocalProperty("step"),
            sql_conf.sessionLocalTimeZone(),
        )

    results = run_concurrently(
        spark, [lambda name=name: run_step(name) for name in "abc"]
    )
    assert results == [
        (name, spark.conf.get("spark.sql.session.timeZone")) for name in "abc"
    ]


def test_step_failure_is_raised_after_other_steps_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(5).count())]
        )
    assert finished == [5]
