"""Utilities for shipping Python helpers to executors and running Spark jobs concurrently."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


def register_modules_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so they need not be installed on executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
