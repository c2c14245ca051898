"""Tests that results are unchanged when shuffle outputs are lost mid-run, as happens on executor loss."""

import threading
from contextlib import contextmanager

import pytest

from tabletwin.jobs import demo, discovery, ingest, streams, training, validation
from tests.support import assert_same_rows, tuples


@contextmanager
def losing_shuffle_outputs(spark):
    """Simulate losing the only worker when each stage first starts. Yield a list of retried stages, filled on exit.

    The loss must go through the DAG scheduler: removing shuffle outputs without notifying it can hang any Spark job.
    """
    scheduler = spark._jsc.sc().dagScheduler()
    host = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .blockManagerId()
        .host()
    )
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    seen_stage_ids, retried_stages = set(), []

    def inject_worker_loss():
        while not stop_event.wait(0.001):
            if new_stage_ids := set(tracker.getActiveStageIds()) - seen_stage_ids:
                scheduler.workerRemoved("worker", host, "lost for the test")
                seen_stage_ids.update(new_stage_ids)

    thread = threading.Thread(target=inject_worker_loss)
    thread.start()
    try:
        yield retried_stages
    finally:
        stop_event.set()
        thread.join()
    retried_stages += [
        stage
        for stage in map(tracker.getStageInfo, seen_stage_ids)
        if stage and stage.currentAttemptId
    ]


@pytest.mark.parametrize(
    "job",
    [
        discovery.linked_exception_groups,
        *(
            pytest.param(job, marks=pytest.mark.thorough)
            for job in (
                demo.generate_demo_dataset,
                ingest.ingest_csv_folder,
                streams.stream_fanout_summary,
                streams.stream_upsert_items,
                training.incremental_model_refresh,
                validation.prune_orphans_cascade,
            )
        ),
    ],
)
def test_lost_shuffle_outputs_do_not_change_results(spark, data_dir, configure, job):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )
    expected = tuples(job(spark, data_dir))
    with losing_shuffle_outputs(spark) as retried_stages:
        actual = tuples(job(spark, data_dir))
    assert retried_stages
    assert_same_rows(actual, expected)
