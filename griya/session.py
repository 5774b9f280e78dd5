"""Helpers for creating a Spark session and running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Keep the last value when a JSON object has duplicate keys; by default Spark rejects the whole object.
_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    _ALLOW_DUPLICATE_KEYS_SETTING: "true",
}
MAX_CONCURRENT_ACTIONS = 12


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("griya").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys in an externally created session, as required to parse JSON listings."""
    spark.conf.set(
        _ALLOW_DUPLICATE_KEYS_SETTING, SETTINGS[_ALLOW_DUPLICATE_KEYS_SETTING]
    )
    return spark


@contextmanager
def temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block, skipping keys already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run Spark actions concurrently in a thread pool and return their results in input order.

    The jobs inherit the caller's job group and scheduler pool, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        wrapped_actions = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        return list(pool.map(lambda action: action(), wrapped_actions))
