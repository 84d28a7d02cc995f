"""Keep an intermediate result that is read more than once, without serving stale rows later.

Spark recognises persisted plans by their input paths, so rows that stay
persisted would answer a later run whose files have changed. A result is
therefore only persisted inside ``cache_scope()``, which releases it at its
end, as a micro-batch does. Anywhere else it is written to the session's shared
checkpoint folder; nothing but the DataFrame returned refers to that copy, and
it survives lost executors.
"""

from __future__ import annotations

import contextvars
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from policlinica.session import work_dir

_SCOPE: contextvars.ContextVar[list[DataFrame] | None] = contextvars.ContextVar("policlinica_cache", default=None)


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed now and read from the shared checkpoint folder from here on."""
    work_dir(df.sparkSession)  # makes sure that the session has such a folder
    return df.checkpoint()


def persist(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep the rows of ``df``: persisted until the current scope ends, or else :func:`stored`."""
    scope = _SCOPE.get()
    if scope is None:
        return stored(df)
    scope.append(df.persist(level))
    return scope[-1]


@contextmanager
def cache_scope() -> Iterator[None]:
    """Unpersist everything persisted through ``persist`` while the scope was open."""
    frames: list[DataFrame] = []
    token = _SCOPE.set(frames)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for df in frames:
            df.unpersist()
