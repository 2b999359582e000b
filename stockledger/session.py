"""Session helpers.

All event times are UTC instants. The builder below pins the session zone to
UTC, keeps adaptive execution on (runtime coalescing, skew-join splitting and
broadcast conversion from measured sizes), keeps streaming state in RocksDB and
turns the web UI off.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (per-product totals, dedupe keys, windows) lives in RocksDB
    # on local disk rather than on the JVM heap, with incremental checkpoints.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "stockledger", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staging and lineage cuts.

    Taken from ``spark.checkpoint.dir`` as the cluster configures it. A local
    session without it (a test or a laptop) gets a fresh temporary folder,
    recorded in the session so later jobs share it; on a cluster the setting
    is required, so that no job keeps state on one machine's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store prefix) before running stateful jobs")
        root = tempfile.mkdtemp(prefix="stockledger-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_checkpoint(spark: SparkSession, name: str) -> str:
    """A fresh checkpoint folder under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(spark: SparkSession, df):
    """Materialise ``df`` in the shared checkpoint folder and return it with a short lineage.

    It is computed once and written as tightly compressed Parquet, which takes about
    half the room of checkpointed rows; later steps read only the columns they need.
    """
    path = new_checkpoint(spark, "cut")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_by_value(module) -> None:
    """Pickle the functions of ``module`` by value when Spark sends them to executors.

    Pandas functions handed to ``mapInPandas`` or ``applyInPandasWithState``
    are then self-contained, so executors need no copy of this package.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)
