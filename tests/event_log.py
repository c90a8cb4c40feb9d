"""Collect task input, shuffle and output metrics from a temporary Spark event log."""

import json
from collections import Counter, defaultdict
from contextlib import contextmanager

TASK_METRICS = {
    "read": ("Input Metrics", "Records Read"),
    "bytes_read": ("Input Metrics", "Bytes Read"),
    "shuffled": ("Shuffle Write Metrics", "Shuffle Records Written"),
    "bytes_shuffled": ("Shuffle Write Metrics", "Shuffle Bytes Written"),
    "written": ("Output Metrics", "Records Written"),
}


@contextmanager
def capture_metrics(spark, folder):
    """Yield a mapping of job description to ``TASK_METRICS`` totals, populated on exit.

    ``largest_task`` is the maximum number of shuffle records read by a single task, and
    ``largest_shuffle`` is the maximum written by a single stage.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    metrics_by_job = defaultdict(Counter)
    stage_descriptions = {}
    shuffled_by_stage = Counter()
    try:
        yield metrics_by_job
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if event["Event"] == "SparkListenerJobStart":
            description = event["Properties"].get("spark.job.description")
            stage_descriptions |= dict.fromkeys(event["Stage IDs"], description)
            metrics_by_job[description]["jobs"] += 1
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            metrics = event["Task Metrics"]
            task_counts = {
                name: metrics[group][field]
                for name, (group, field) in TASK_METRICS.items()
            }
            totals = metrics_by_job[
                stage_descriptions.get(stage_id := event["Stage ID"])
            ]
            totals.update(task_counts)
            shuffled_by_stage[stage_id] += task_counts["shuffled"]
            totals["largest_shuffle"] = max(
                totals["largest_shuffle"], shuffled_by_stage[stage_id]
            )
            shuffle_records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            totals["largest_task"] = max(totals["largest_task"], shuffle_records_read)
