"""Session settings and the shared work folder used for lineage cuts and streaming progress."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "inmuebla") -> SparkSession:
    """A session tuned for these jobs: adaptive execution, UTC, no web UI."""
    return (SparkSession.builder.master(master).appName(app)
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            # Stored pages run to tens of kilobytes: keep Arrow batches to the Python page
            # parser small enough for executor memory.
            .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
            # Streaming deduplication keeps every seen row number: hold that state on local
            # disk rather than in executor memory.
            .config("spark.sql.streaming.stateStore.providerClass",
                    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
            .getOrCreate())


#: The checkpoint folder of each Spark application in this process.
_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master with no folder configured, one fresh temporary folder serves the whole
    application; a cluster must name a shared folder, since executors cannot see a local one.
    """
    context = spark.sparkContext
    known = _roots.get(context.applicationId)
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    root = root or known or context.getCheckpointDir()
    if not root:
        if not (context.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="inmuebla-")
    if root != known:
        context.setCheckpointDir(root)
        _roots[context.applicationId] = root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so later stages and retries restart from it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(sf_dir: str, name: str) -> str:
    """Path of a named parquet table inside a data folder."""
    return os.path.join(sf_dir, f"{name}.parquet")


def write_through(df: DataFrame, job: str = "stage", compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint root and read it back.

    Like a checkpoint this cuts the lineage, and the reread table is sized by its files, so
    iterative jobs do not carry ever-growing size estimates from round to round. ``compression``
    names another codec than the session's, for tables that hold much text.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)
