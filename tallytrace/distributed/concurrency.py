"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable, Generator, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run actions in a thread pool so that straggler tasks don't leave the cluster idle.

    Results are returned in input order. Threads inherit the caller's job group, tags and scratch scope.
    ``actions`` may be a slow generator: each action is submitted as soon as it is yielded. On failure, the
    generator is no longer consumed, pending actions are cancelled and the exception is re-raised.
    """
    pool, futures = ThreadPoolExecutor(at_once), []
    try:
        for action in actions:
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(action)
                )
            )
            if isinstance(actions, Generator) and any(
                future.done() and future.exception() for future in futures
            ):
                break
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
