"""Where jobs keep the tables they write.

Stored tables and streaming checkpoints must live in storage every executor
can reach.  The session's ``spark.checkpoint.dir`` names that shared folder;
each run takes a new sub-folder of it, so runs never overwrite each other.
A local session (as in tests) may name no such folder; then a folder is chosen
here and set on the session.  On a cluster that is an error, since each
executor would write to its own disk.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)
_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local folder if unset."""
    configured = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"{_CONF} must name a folder that all executors share; it is not set")
    local = tempfile.mkdtemp(prefix="cabcarbon-")
    _log.warning("%s is not set; using %s, which only this machine can see", _CONF, local)
    spark.conf.set(_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
