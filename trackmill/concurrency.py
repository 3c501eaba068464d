"""Run a job's independent steps concurrently to keep the cluster from idling between them."""

from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import Any

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

MAX_CONCURRENT_STEPS = 6


def run_concurrently(spark: SparkSession, **steps: Callable[[], Any]) -> dict[str, Any]:
    """Run the steps in a thread pool and return their results keyed by name.

    If a step fails, pending steps are cancelled and the exception is raised once running steps finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        wait(futures.values(), return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return {name: future.result() for name, future in futures.items()}
