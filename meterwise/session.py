"""Session helpers: recommended settings and the shared folder for written tables.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
every table a job writes and every ``checkpoint()`` lands there, so results and
cut lineages survive the loss of any executor. Only when a session has no such
folder (a laptop or a test) does the library pick a fresh one of its own.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "meterwise", **conf: str) -> SparkSession:
    """Create or reuse a session with the library's recommended settings.

    Extra settings are passed as keyword arguments keyed by their full name,
    e.g. ``build_session("local[8]", **{"spark.sql.shuffle.partitions": "8"})``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def configured_dir(spark: SparkSession) -> str | None:
    """The folder that ``spark.checkpoint.dir`` names, the same in every session."""
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one when unset, which only a local session may use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = configured_dir(spark)
    if configured:
        sc.setCheckpointDir(configured)
    else:
        if not re.fullmatch(r"local(\[[^]]*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="meterwise-")
        log.warning("spark.checkpoint.dir is unset; using %s for this session", configured)
        sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A path that no earlier run has used, under ``root`` or the shared folder."""
    base = (root or shared_dir(spark)).rstrip("/")
    return f"{base}/tables/{name}/run-{uuid.uuid4().hex}"
