"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing is kept on an executor alone, so losing one costs only the tasks that it was running.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import is_local
from tablewright.sources.files import TemporaryFolder

_SETTING = "spark.checkpoint.dir"
_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tablewright-"))
    return configured_dir or sc.getCheckpointDir()


def _new_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    root = _shared_folder(spark).rstrip("/")
    return TemporaryFolder(spark, f"{root}/{purpose}-{uuid.uuid4().hex}")


def _add_to_scope(folder: TemporaryFolder) -> None:
    if (folders := _scope.get()) is not None:
        folders.append(folder)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, deleted when the `scratch_scope` or application ends."""
    folder = _new_folder(spark, purpose)
    _add_to_scope(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the `with` block."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so that downstream plans do not recompute it."""
    _shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    Unlike `checkpoint`, this allows column pruning and gives the optimizer accurate size
    statistics. Iterative algorithms need the latter: a checkpoint inherits its plan's size
    estimate, which is multiplied by every join in every iteration.
    """
    return _materialize(df, scratch_folder(df.sparkSession, "table"))


def materialized[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope():
            result = operator(*args, **kwargs)
            folder = _new_folder(result.sparkSession, "table")
            materialized_df = _materialize(result, folder.path)
        _add_to_scope(folder)
        return materialized_df

    return wrapper
