"""Session construction and shared storage locations."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "stallrisk", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    AQE is on so shuffle partitions are coalesced and skewed joins split at run
    time; timestamps are UTC because every table stores UTC instants.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Tables written by the jobs (sinks, streaming progress, lineage cuts) live
    under it, so that every executor and a restarted driver can reach them. A
    cluster must set it. Only a local-mode session without it gets a private
    scratch folder, created once per application.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(or call SparkContext.setCheckpointDir) before running jobs that store tables")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="stallrisk-local-")
        root = _LOCAL_ROOTS[app]
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared storage root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(storage_root(spark) + "/lineage")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared storage root; ``unique`` appends a fresh run id."""
    path = "/".join([storage_root(spark), "stallrisk", *parts])
    if unique:
        path += "/run-" + uuid.uuid4().hex[:12]
    return path


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Used between long training stages so a lost executor does not replay the
    whole chain from the raw tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read again. For large
    intermediate tables: Parquet takes a fraction of the space of a checkpoint, and each
    reader takes only the columns it needs."""
    path = work_path(df.sparkSession, "intermediate", name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder for table ``name`` derived from the input at ``source``:
    reruns over the same input find (and replace or extend) the same table."""
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return work_path(spark, "tables", f"{name}-{key}")
