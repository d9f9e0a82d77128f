"""Session set-up and the shared folder that jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of this library assumes: ANSI SQL, runtime re-planning
# (AQE coalesces small shuffles, splits skewed join partitions and turns
# small joins into broadcasts once it has measured them).
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app: str = "lakestar", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    Explicit ``conf`` entries win over the defaults.  The session time zone
    is UTC so that timestamps print and truncate the same everywhere.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.session.timeZone"] = "UTC"
    settings["spark.ui.enabled"] = "false"
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the folder named by ``spark.checkpoint.dir`` (or the one set on the
    SparkContext).  When neither is set, as in a bare local session, the
    session's warehouse folder is used and registered as checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # the context appends a per-application subfolder; use its parent
        root = root.rstrip("/").rsplit("/", 1)[0]
    else:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/lakestar/{job}-{uuid.uuid4().hex[:12]}"
