"""Session settings the operators rely on.

All timestamps are UTC, ANSI mode stays on (Spark's default), and adaptive
query execution re-plans joins and shuffle sizes at run time.  On a cluster
the session is usually built by the platform; :func:`configure` only fills
in settings that are still unset, so a cluster's own choices win.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

# Settings the library expects; applied only when the session leaves them unset.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

OUTPUT_DIR_KEY = "panelseries.output.dir"


def build_session(master: str | None = None, app_name: str = "panelseries",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's defaults.

    ``master`` is only needed for local runs; on a cluster leave it None.
    """
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library defaults to settings the session has not set."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    # Results depend on UTC calendar days, whatever the cluster's default zone.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there.  Only when it is unset (as in a
    local test session) is ``fallback`` installed.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback was given")
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs store their tables and collections.

    ``panelseries.output.dir`` wins; otherwise the session's warehouse folder.
    The warehouse's default is a folder on the driver's own disk, where the
    executors of a cluster cannot write.  There results go to the shared
    folder that ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``
    names; a cluster without any of these is refused, unless all its executors
    run on the driver's machine.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    on_driver = "/" + root.removeprefix("file:").strip("/") == os.path.join(os.getcwd(), "spark-warehouse")
    master = spark.sparkContext.master
    if on_driver and not re.fullmatch(r"local(\[.*\])?", master):
        shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not shared and not master.startswith("local-cluster["):
            raise ValueError(f"set {OUTPUT_DIR_KEY}, spark.sql.warehouse.dir or spark.checkpoint.dir "
                             "to a folder that all executors share")
        root = shared or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share one."""
    return f"{output_root(spark)}/panelseries/{job}/run-{uuid.uuid4().hex}"


def dataset_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A stable folder for ``job`` over the tables in ``tables_dir``.

    Used for tables that a later run replaces, such as the national rollup.
    A URI names the same folder everywhere; only a plain path is made absolute.
    """
    full = tables_dir if re.match(r"\w[\w+.-]*:", tables_dir) else os.path.abspath(tables_dir)
    tag = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    digest = uuid.uuid5(uuid.NAMESPACE_URL, full.rstrip("/")).hex[:12]
    return f"{output_root(spark)}/panelseries/{job}/{tag}-{digest}"
