"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins at run
# time, coalesces small shuffle partitions and splits skewed join partitions
# (one product and its seller carry a large share of all order lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # stream state (seen order ids, open windows) grows with the data: keep it
    # in RocksDB off the JVM heap, checkpointing only each batch's changes
    "spark.sql.streaming.stateStore.providerClassName":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # model fits run one per task; keep each Python worker's BLAS single-threaded
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
}


def build_session(master: str | None = None, app_name: str = "tillcast",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, stream state and intermediate tables.

    Taken from ``spark.checkpoint.dir``, which on a cluster names a shared
    file system every executor can reach.  Only a local-mode session without
    that setting gets a fresh private folder of its own.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        conf_dir = jdir.get() if jdir.isDefined() else None
    if conf_dir:
        return conf_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    conf_dir = tempfile.mkdtemp(prefix="tillcast-")
    spark.conf.set("spark.checkpoint.dir", conf_dir)
    spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    import uuid

    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """`df` computed now and kept in the shared folder, for plans that read it several times."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark application).

    Jobs that run Python inside tasks (grouped pandas functions) need the
    package on every executor.  When the workers cannot already import it,
    the package is zipped on the driver and added with ``addPyFile``; Spark
    copies the archive to each executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tillcast-pkg-"), "tillcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
