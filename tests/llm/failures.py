"""Simulated worker failures for a local Spark session."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event


@contextmanager
def losing_shuffle_files(spark, seconds_apart):
    """Periodically simulate losing the worker that holds all shuffle files, at most once per job."""
    sc, stop_event = spark.sparkContext, Event()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_failures():
        affected_jobs = set()
        while not stop_event.wait(seconds_apart):
            active_jobs = set(sc.statusTracker().getActiveJobsIds())
            if active_jobs and not active_jobs & affected_jobs:
                scheduler.workerRemoved("made-up worker", host, "lost for a test")
                affected_jobs |= active_jobs
        return affected_jobs

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "no job was running when the files were to be lost"
