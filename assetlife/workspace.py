"""Storage locations for checkpoints and job output.

Results are written to the shared folder set by ``spark.checkpoint.dir``, so they survive executor
loss.
"""

from __future__ import annotations

import contextlib
import logging
import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_scoped_config_lock = threading.Lock()
_scoped_config_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _LOCAL_MASTER.fullmatch(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="assetlife-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given, otherwise a new unique path under the shared folder."""
    if path:
        return str(path).rstrip("/")
    folder = f"{shared_folder(spark)}/assetlife-{uuid.uuid4().hex}"
    log.info("writing to %s", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so it can be reused without recomputation."""
    folder = shared_folder(df.sparkSession)
    sc = df.sparkSession.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None or urlsplit(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def eager_shuffle_cleanup(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[None]:
    """Return a context manager in which shuffle files are deleted as soon as each action ends.

    Otherwise they remain until JVM garbage collection and accumulate across consecutive steps.
    Contexts may overlap across threads. An explicit session setting takes precedence.
    """
    return _scoped_config_default(spark, _SHUFFLE_CLEANUP, "true")


def limit_codegen_method_size(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[None]:
    """Return a context manager that limits whole-stage codegen to methods the JVM can JIT-compile.

    Otherwise a stage that computes dozens of features is interpreted and runs several times slower.
    Contexts may overlap across threads. An explicit session setting takes precedence.
    """
    return _scoped_config_default(spark, _METHOD_LIMIT, "8000")


@contextlib.contextmanager
def _scoped_config_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _scoped_config_lock:
        user_override = (
            spark,
            key,
        ) not in _scoped_config_ref_counts and spark.conf.get(key, None)
        if not user_override:
            spark.conf.set(key, value)
            _scoped_config_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        if not user_override:
            with _scoped_config_lock:
                _scoped_config_ref_counts[spark, key] -= 1
                if not _scoped_config_ref_counts[spark, key]:
                    del _scoped_config_ref_counts[spark, key]
                    spark.conf.unset(key)
