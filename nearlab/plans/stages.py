"""Jobs as sets of stored stages: a stage runs when it is first needed, and never again once it has finished."""

from __future__ import annotations

import functools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def stage(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Keep a method's result in `self.store`, as a table named after the method and its text arguments."""

    @functools.wraps(build)
    def stored(job, *names: str) -> DataFrame:
        return job.store.stage(
            "_".join([build.__name__, *names]), lambda: build(job, *names)
        )

    return stored


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps side by side, so that the small ones use the cores that the large ones leave idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [step.result() for step in running]
