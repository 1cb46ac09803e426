"""Test that operators that shuffle return the same rows after repeated loss of shuffle output."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event
from uuid import uuid4

import pytest

from ledgerloom.llm import queries
from tests.llm.samples import collect_multiset

_JOBS_PER_LOSS = 3


@contextmanager
def losing_shuffle_output(spark):
    """Simulate losing the worker that holds all shuffle files, once every few jobs.

    Yields a list that records the number of map outputs lost in each failure.
    """
    sc = spark.sparkContext._jsc.sc()
    stop_event = Event()
    lost_counts = []
    scheduler = sc.dagScheduler()
    output_tracker = sc.env().mapOutputTracker()
    host = sc.env().blockManager().blockManagerId().host()

    def inject_failures() -> None:
        first_shuffle_id = sc.newShuffleId()
        last_job_count = scheduler.numTotalJobs()
        while not stop_event.wait(0.002):
            if (
                job_count := scheduler.numTotalJobs()
            ) >= last_job_count + _JOBS_PER_LOSS:
                shuffle_ids = range(first_shuffle_id, sc.newShuffleId())
                lost_counts.append(
                    sum(map(output_tracker.getNumAvailableOutputs, shuffle_ids))
                )
                scheduler.workerRemoved(uuid4().hex, host, "lost for a test")
                first_shuffle_id = shuffle_ids.stop
                last_job_count = job_count

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield lost_counts
        finally:
            stop_event.set()
            future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.near_dedup,
        queries.substring_dedup,
        queries.source_mix,
        queries.quality_grades,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, query):
    corpus_dir = str(data_dir / "sf0.01")
    expected = collect_multiset(query(spark, corpus_dir), "*")
    with losing_shuffle_output(spark) as lost_counts:
        actual = collect_multiset(query(spark, corpus_dir), "*")
    assert any(lost_counts)
    assert actual == expected
