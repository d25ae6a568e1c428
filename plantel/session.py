"""Session settings and the shared working folder.

Jobs that write snapshots (staging, dimensions, facts, exports) and streams
that keep checkpoints need a folder every executor can reach. The cluster
names it in ``spark.checkpoint.dir``; we read it from the session and only
pick a local folder when the session runs in local mode and names none.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pages can be large; smaller Arrow batches bound Python worker memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "plantel", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local (tests, a laptop),
    a fresh local folder is created and registered as the checkpoint folder.
    On a cluster an absent setting is an error: a machine-local folder
    would not be visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="plantel-")
    sc.setCheckpointDir(local)
    # setCheckpointDir adds a random sub-folder; keep our own outputs beside it.
    return local


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run."""
    base = shared_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}") if "://" not in base \
        else f"{base}/{label}-{uuid.uuid4().hex[:12]}"


# What Spark hands to Python at once, at most. Texts and pages can be long, so it is
# little; a longer one comes alone.
ARROW_ROWS, ARROW_BYTES = 1000, 8 << 20

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per application).

    Jobs that run Python on executors (page extraction) need ``plantel``
    there. When the package is not installed cluster-wide, a zip of it is
    added with ``addPyFile``, which distributes it like ``--py-files``.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or sc.getConf().get("spark.plantel.shipPackage", "true") == "false":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_dir = tempfile.mkdtemp(prefix="plantel-pkg-")
    zip_path = os.path.join(zip_dir, "plantel.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable on executors and bound what a Python worker
    is given at once (sets ``spark.sql.execution.arrow.maxBytesPerBatch`` and
    lowers ``spark.sql.execution.arrow.maxRecordsPerBatch``)."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BYTES)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= ARROW_ROWS:
        spark.conf.set(setting, ARROW_ROWS)
