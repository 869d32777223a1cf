"""Session helpers: a configured SparkSession and the shared working folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar days, adaptive execution, dynamic
# partition overwrite for idempotent day partitions, and streaming state kept in RocksDB
# (on executor disk, checkpointed incrementally) rather than in the executor heap, since the
# per-(slot, user) state of a busy stream outgrows memory. A stream keeps the state store it
# started with across restarts. It does not count its rows, which would look up each key once more
# for every change, and checkpoints write the changes rather than whole files. Tasks take 16 MB at a time, as event files unpack to many times
# their size and a task's sorts and hash tables hold all of its rows.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SHUFFLE_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(master: str | None = None, app_name: str = "pulseboard",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def deal_finely(spark: SparkSession, tasks: int) -> None:
    """Let shuffles deal rows into two parts at least for each of the ``tasks`` that read them, so
    that parts do not grow with the tables. Adaptive execution joins those that turn out small."""
    parts = max(int(spark.conf.get(key, None) or 0) for key in (SHUFFLE_PARTS, "spark.sql.shuffle.partitions"))
    if 2 * tasks > parts:
        spark.conf.set(SHUFFLE_PARTS, str(2 * tasks))


def shared_dir(spark: SparkSession) -> str:
    """The folder a job may write intermediate and kept tables into.

    It is the checkpoint folder the cluster names in ``spark.checkpoint.dir`` (or the one set
    on the SparkContext). Only a local-mode session without one gets a fresh temporary folder,
    which is then also registered as its checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        ctx_dir = spark.sparkContext.getCheckpointDir()
        if ctx_dir:
            conf_dir = ctx_dir
    if not conf_dir:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        conf_dir = tempfile.mkdtemp(prefix="pulseboard-")
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return a frame reading it.

    Used for intermediate results read by several branches of a job (a per-user table that
    feeds several tests, distinct-value counts that are sampled for split points and then
    joined): they are computed once, and their lineage is cut, so a lost executor re-reads
    the checkpoint instead of recomputing from the event scan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/pulseboard/{name}/{uuid.uuid4().hex}"
