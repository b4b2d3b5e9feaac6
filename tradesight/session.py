"""Spark session settings and the shared storage folder the jobs write to.

Jobs never pick a machine-local folder on a cluster. Stored outputs, checkpoints
and streaming progress live under the folder named by ``spark.checkpoint.dir``,
which a cluster points at shared storage. Only a local-mode session without
that setting (tests, a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI semantics, a UTC session clock for
# timestamp_ntz arithmetic, and adaptive execution for shuffle sizing and skew.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after adaptive coalescing and skew splits.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# Folders that ``stage`` wrote during the current step of a ``StepStore``.
_staged: ContextVar[list[str]] = ContextVar("staged")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tradesight",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When it
    is unset on a local-mode session, a fresh temporary folder is created and
    registered; on a cluster an unset value is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tradesight jobs")
    local = tempfile.mkdtemp(prefix="tradesight-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder.

    Every run gets its own folder, so a run never replaces files it did not make.
    """
    base = shared_dir(spark)
    return f"{base}/runs/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local folder can be opened by plain Python."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Jobs that run Python on executors (statement and workbook decoding) call
    this first; the zip is built from the installed package. One SparkContext
    takes it once, whichever of its sessions asks: every start of a stream hands
    its batches a new session.
    """
    import zipfile

    sc = spark.sparkContext
    if any(path.endswith("/tradesight.zip") for path in sc.listFiles):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    shared = shared_dir(spark)
    if "://" not in shared or shared.startswith("file:"):
        target_dir = f"{local_path(shared)}/pyfiles/{uuid.uuid4().hex[:12]}"
        os.makedirs(target_dir)
    else:
        # Shared storage is not a local path: build the zip on the driver, which serves it to executors.
        target_dir = tempfile.mkdtemp(prefix="tradesight-pyfiles-")
    zip_path = os.path.join(target_dir, "tradesight.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(zip_path)


def stage(df):
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage like a checkpoint but computes the input only once
    (an RDD checkpoint recomputes it in a second job), and later stages read a
    columnar, pruned table. The data survives the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    _staged.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


class StepStore:
    """Stores the results of steps that build on each other, and keeps only the latest.

    Once a step's result is stored, the result before it is removed, and so is all
    that the step itself staged on the way. After a failure nothing is removed.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: list[str] = []

    def store(self, make: Callable[[], DataFrame]) -> DataFrame:
        made: list[str] = []
        token = _staged.set(made)
        try:
            result = stage(make())
        finally:
            _staged.reset(token)
        for name in self._latest + made[:-1]:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(name)
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._latest = made[-1:]
        return result
