"""Run independent sequences of Spark jobs concurrently, with an optional deadline.

Workloads such as model fitting run many short jobs in sequence, leaving most of the cluster idle between them.
"""

import math
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from itertools import islice
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 4,
    deadline: float = math.inf,
    at_least: int = 1,
) -> Iterator[Result]:
    """Yield ``func(item)`` for each item in completion order.

    Once ``time.monotonic`` passes the deadline and ``at_least`` items have completed, no further
    items are submitted and the Spark jobs of those still running are cancelled.
    """
    job_tag = f"spendcast-{uuid.uuid4().hex}"

    def run_with_job_tag(item: Item) -> Result:
        spark.sparkContext.addJobTag(job_tag)
        return func(item)

    pending_items, completed_count = iter(items), 0
    running: set[Future] = set()
    with ThreadPoolExecutor(parallelism) as pool:
        try:
            while completed_count < at_least or time.monotonic() < deadline:
                for item in islice(pending_items, parallelism - len(running)):
                    running.add(
                        pool.submit(
                            inheritable_thread_target(spark)(run_with_job_tag), item
                        )
                    )
                if not running:
                    break
                can_time_out = completed_count >= at_least and math.isfinite(deadline)
                timeout = deadline - time.monotonic() if can_time_out else None
                done, running = wait(running, timeout, FIRST_COMPLETED)
                completed_count += len(done)
                yield from (future.result() for future in done)
        finally:
            # A thread may be between Spark jobs and miss a cancellation, so retry until all futures finish.
            while running:
                spark.sparkContext.cancelJobsWithTag(job_tag)
                running = wait(running, timeout=0.05).not_done


def together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run all actions concurrently and return their results in input order."""
    indices = range(len(actions))
    results = dict(
        run_concurrently(
            spark, lambda i: (i, actions[i]()), indices, max(1, len(actions))
        )
    )
    return [results[index] for index in indices]
