"""Measure how many rows a job reads using Spark task input metrics."""

import json
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace


@contextmanager
def rows_read(spark, folder: Path):
    """Log the block's Spark events to a new `folder`. On exit, `total` is the number of rows read."""
    folder.mkdir()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    scan_metrics = SimpleNamespace()
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield scan_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as event_log:
        task_metrics = (json.loads(line).get("Task Metrics") for line in event_log)
        scan_metrics.total = sum(
            m["Input Metrics"]["Records Read"] for m in task_metrics if m
        )
