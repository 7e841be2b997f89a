"""Session helpers: UTC time zone, shared scratch folders and a local builder.

Jobs that write tables, checkpoints or intermediate results put them under
the folder named by ``spark.checkpoint.dir``.  On a cluster that setting must
name a shared file system (HDFS, S3, ...); a machine-local folder would be
lost with the executor that wrote it.  Only a ``local[...]`` session without
the setting gets a fresh folder under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_LOCAL_BASES: dict[str, str] = {}
_SHIPPED: set[str] = set()


#: Zone-less text and date parts are in UTC; of a field that a JSON object repeats, the last value counts.
SETTINGS = {"spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true"}


def ensure_settings(spark: SparkSession) -> None:
    """Give the session the settings that all jobs rely on."""
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base and not spark.sparkContext.getCheckpointDir():
        # DataFrame.checkpoint() writes to the context's checkpoint folder.
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        sc = spark.sparkContext
        base = sc.getCheckpointDir()
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder on a cluster"
                )
            app = sc.applicationId
            if app not in _LOCAL_BASES:
                _LOCAL_BASES[app] = tempfile.mkdtemp(prefix="rillet-")
                sc.setCheckpointDir(_LOCAL_BASES[app])
            base = _LOCAL_BASES[app]
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint base for one run."""
    return f"{checkpoint_base(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Jobs with Python functions (UDFs, ``applyInPandas``) pickle references
    to this package; the executors receive it as a zip through
    ``addPyFile``, as with ``--py-files``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="rillet-lib-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def local_session(app: str = "rillet", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the jobs expect (tests and benches)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
