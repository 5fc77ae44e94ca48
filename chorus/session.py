"""Session helpers: where jobs write, and a session builder for command-line use.

Jobs never write to a machine-local temporary folder. Outputs go under a shared folder read from
the session: ``chorus.work.dir`` if set, else ``spark.checkpoint.dir``, else the checkpoint
folder set on the SparkContext, else ``chorus-work`` under the session's warehouse folder
(``spark.sql.warehouse.dir``, the session's own table storage). Each job run takes a fresh
sub-folder, so reruns never overwrite each other. A session that names its run (``chorus.run.id``)
fixes the folder instead: a job that stopped goes on where it was, and a new result replaces the old.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder jobs write under; raises if the session names none."""
    for key in ("chorus.work.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse:
        return f"{warehouse.rstrip('/')}/chorus-work"
    raise RuntimeError(
        "No shared output folder: set spark.checkpoint.dir (or chorus.work.dir) on the session"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/chorus/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, job: str) -> str:
    """The output folder of ``job``: the one of the run that ``chorus.run.id`` names, else a fresh one."""
    run = spark.conf.get("chorus.run.id", None)
    return f"{work_dir(spark)}/chorus/{job}/run-{run}" if run else new_run_dir(spark, job)


def checkpoint(spark: SparkSession, df):
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)


def build_session(master: str | None = None, app: str = "chorus", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and Arrow on, no web UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    Jobs with pandas or Arrow functions pickle them by module path, so workers must import
    ``chorus``. Unless it is installed on the cluster (``chorus.package.installed=true``), the
    driver zips it once per SparkContext and Spark's own file distribution sends it to the
    executors, whatever the shared folder's file system is.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    if spark.conf.get("chorus.package.installed", "false") != "true":
        package = Path(__file__).resolve().parent
        archive = Path(tempfile.mkdtemp(prefix="chorus-package-")) / "chorus.zip"
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zipped:
            for file in package.rglob("*"):
                if file.suffix in (".py", ".sql"):
                    zipped.write(file, file.relative_to(package.parent))
        sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)
