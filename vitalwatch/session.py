"""Session settings shared by every job.

Jobs receive a session from their caller, so they apply the few settings
they depend on themselves instead of assuming a particular builder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# RocksDB keeps keyed state off the JVM heap and is required by
# transformWithStateInPandas.
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings that results depend on.

    Event times are UTC; window text and CSV times are rendered in the
    session zone, so it must be UTC for results to be stable.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def configure_streaming(spark: SparkSession) -> SparkSession:
    """Settings for the stateful streaming queries.

    Watched folders are listed for every micro-batch, by default with a task for each
    of up to 10,000 paths.  Starting so many takes far longer than listing, so each
    core gets a few tasks with many paths instead.
    """
    configure(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    tasks = min(int(spark.conf.get(LISTING_TASKS)), LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    spark.conf.set(LISTING_TASKS, str(tasks))
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``) is the
    one place jobs may write intermediate data that must survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    return sc.getConf().get("spark.checkpoint.dir", None)


def build_session(master: str | None = None, app: str = "vitalwatch", shuffle_partitions: int | None = None) -> SparkSession:
    """A session for command-line use.

    Under ``spark-submit`` the master and shuffle partitions come from the
    launcher (AQE coalesces small shuffles); a local run without a shuffle
    partition count gets 8.
    """
    from pyspark import SparkConf, SparkContext

    # Start the JVM gateway first so the launcher's settings are visible.
    SparkContext._ensure_initialized()
    launched = SparkConf()
    builder = SparkSession.builder.appName(app)
    if master or not launched.contains("spark.master"):
        builder = builder.master(master or "local[*]")
    runs_on = master or launched.get("spark.master", "local[*]")
    if not shuffle_partitions and runs_on.startswith("local") and not launched.contains("spark.sql.shuffle.partitions"):
        shuffle_partitions = 8
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    return spark


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's intermediate files.

    It lies under the shared checkpoint folder, so every executor can read
    what another wrote.  Only a local-mode session without a checkpoint
    folder falls back to a local temporary folder.
    """
    import os
    import tempfile
    import uuid

    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="vitalwatch-")
    path = os.path.join(root, "vitalwatch", name, uuid.uuid4().hex)
    return path


def ship_code() -> None:
    """Let Python workers run this package's functions without installing it.

    Functions handed to ``mapInPandas`` or a stateful processor are pickled
    with their module's code, so executors need not have the package on
    their path.
    """
    import vitalwatch
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(vitalwatch)
