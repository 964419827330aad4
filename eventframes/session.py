"""Session settings and the shared folder where jobs keep their outputs."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC epoch milliseconds; read and print them as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks and lineage cuts live under it so that any
    executor, and a restarted driver, can reach them.  A local session
    without the setting gets a fresh folder of its own; a cluster session
    without it is refused, since a machine-local folder would not survive
    the loss of that machine."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # Named in the configuration but not yet applied to the context, so
        # DataFrame.checkpoint() would not find it.
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running eventframes jobs")
    folder = tempfile.mkdtemp(prefix="eventframes-")
    log.warning("spark.checkpoint.dir is unset; using %s for this local session", folder)
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/eventframes/{name}/{uuid.uuid4().hex}"
