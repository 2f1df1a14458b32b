"""Where a run keeps its tables, and the run's clock.

The warehouse lives under a shared folder the cluster names: the session
setting `bankmart.warehouse.dir` when given, else the folder in
`spark.checkpoint.dir`.  Only a local-mode session with neither set gets a
fresh scratch folder of its own (tests and notebooks); a cluster session
without a shared folder is refused rather than writing to one machine's disk.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "bankmart.warehouse.dir"


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def _context(spark: SparkSession):
    """The SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def application_id(spark: SparkSession) -> str:
    sc = _context(spark)
    return sc.applicationId if sc is not None else spark.conf.get("spark.app.id", "remote")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    sc = _context(spark)
    checkpoint = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if sc is None or not master.startswith("local"):
        raise RuntimeError(
            f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder every executor can reach"
        )
    scratch = tempfile.mkdtemp(prefix="bankmart-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir() or scratch


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure `DataFrame.checkpoint()` has a reliable folder to write to."""
    sc = _context(spark)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))


class ScratchTables:
    """Intermediate tables of one job, in a new shared folder that is removed
    with them.  Unlike a checkpoint, a table read back from files is planned by
    its true size.  Sizes of joins are guessed as products, so over many rounds
    of checkpointed joins the guesses alone grow to thousands of digits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = os.path.join(shared_dir(spark), f"scratch-{uuid.uuid4().hex}")
        self._tables = 0

    def __enter__(self) -> ScratchTables:
        return self

    def write(self, df: DataFrame) -> DataFrame:
        """`df` written in full and read back."""
        self._tables += 1
        path = os.path.join(self._folder, str(self._tables))
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *error) -> None:
        folder = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for the feeds in `source_dir`: one per source, so that
    two feed sets processed in one session never overwrite each other."""
    source = _strip_scheme(source_dir)
    source = source.rstrip("/") if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "bankmart-warehouse", tag)


def run_timestamp(run_ts: _dt.datetime | None = None) -> _dt.datetime:
    """The single load time stamped on every row of one run."""
    if run_ts is None:
        run_ts = _dt.datetime.now().replace(microsecond=0)
    return run_ts
