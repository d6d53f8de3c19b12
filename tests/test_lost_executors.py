"""Test queries under simulated executor loss by repeatedly dropping shuffle files and cached blocks."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from platbook.plans.catalog import discover_queries
from tests.support import assert_matches_sql_definition

# Queries with steps that Spark cannot trivially recompute: sampled ranges, generated IDs and chunked processing.
FAILURE_SENSITIVE_QUERIES = (
    "state_history",
    "ownership_periods",
    "title_chains",
    "vacancy_clusters",
    "geocode_cache_upsert",
)


@contextmanager
def losing_everything(spark, times, seconds_apart):
    """Repeatedly invalidate all shuffle output and unpersist all cached data from a background thread."""
    stop_event = threading.Event()

    def simulate_executor_loss():
        for _ in range(times):
            if stop_event.wait(seconds_apart):
                return
            spark_context = spark._jsc.sc()
            host = spark_context.env().blockManager().blockManagerId().host()
            spark_context.dagScheduler().workerRemoved(
                "worker", host, "lost by the test"
            )
            for cached_rdd in spark._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_executor_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def test_results_are_correct_after_executor_loss(cramped_spark, awkward_data):
    def check_query(name):
        assert_matches_sql_definition(
            discover_queries()[name](cramped_spark, awkward_data), name, awkward_data
        )

    with losing_everything(
        cramped_spark, times=15, seconds_apart=2
    ), ThreadPoolExecutor(len(FAILURE_SENSITIVE_QUERIES)) as pool:
        list(pool.map(check_query, FAILURE_SENSITIVE_QUERIES))
