"""Spark session setup, the shared checkpoint directory, and caching and broadcast helpers."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ADAPTIVE_EXECUTION = "spark.sql.adaptive.enabled"
STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ADAPTIVE_CACHING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Sized for narrow rows, such as grid cells and polygon edges: a million take about 100 MB in memory.
MAX_BROADCAST_ROWS = 1_000_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # State can hold an hour of buffered reports or a full backlog, so keep it on disk, off the heap.
    STATE_STORE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The flights plan alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for every Column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_working_tables: ContextVar[list[str]] = ContextVar("working_tables")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("skyledger")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if _is_local_master(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, get_parallelism(spark))
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def configure_checkpoint_dir(spark: SparkSession) -> str:
    """Ensure a checkpoint directory shared by all executors is set, and return its path.

    Uses the session's ``spark.checkpoint.dir``. Only local mode may leave the directory
    unconfigured, in which case a temporary one is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local_master(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skyledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{configure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage with an eager, reliable checkpoint that survives executor loss."""
    configure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but backed by Parquet, for iterative self-joins.

    A checkpoint inherits the optimizer's size estimate, and joins multiply estimates. After twenty
    iterations the estimate itself would not fit in memory, whereas files report their actual size.
    Upstream shuffle files are removed immediately, so only one step's shuffle is on disk at a time.
    """
    temp_path = new_temp_path(rows.sparkSession, "pass")
    with setting(rows.sparkSession, _SHUFFLE_FILE_CLEANUP, True):
        rows.write.parquet(temp_path)
    _working_tables.get([]).append(temp_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(temp_path)


def without_working_tables[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to materialize its result and then delete its intermediate tables.

    Only directories created by ``materialize_to_parquet`` during that call are deleted.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        token = _working_tables.set(temp_paths := [])
        try:
            df = job(*args, **kwargs)
        finally:
            _working_tables.reset(token)
        result_df = materialize_to_parquet(df)
        for temp_path in temp_paths:
            fs, path = get_hadoop_fs_and_path(df.sparkSession, temp_path)
            fs.delete(path, True)
        return result_df

    return wrapper


def get_hadoop_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost blocks are recomputed from lineage."""
    # Spark 4.1 cannot cache a plan that is sorted by a dropped column. This coalesce merges no
    # partitions, but clears the plan's output ordering.
    rows = rows.coalesce(2**31 - 1)
    # Let adaptive query execution size the cached partitions and split skewed ones.
    with setting(rows.sparkSession, _ADAPTIVE_CACHING, True):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(
    df: DataFrame, weight: Column | None = None, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``limit`` rows.

    Each row counts ``weight`` times, to account for array columns. The input is materialized so
    that the count and the join compute it only once. Larger inputs get a sort-merge join hint,
    which lets Spark split skewed partitions.
    """
    df = materialize(df)
    row_count = df.agg(F.sum(F.lit(1) if weight is None else weight)).first()[0] or 0
    return F.broadcast(df) if row_count <= limit else df.hint("merge")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work."""
    min_partitions = get_parallelism(df.sparkSession)
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def create_local_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from driver-side metadata, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _is_local_master(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
