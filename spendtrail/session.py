"""SparkSession creation and default Spark configuration for the jobs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import SparkSession

_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

SQL_DEFAULTS = {
    # Split skewed join partitions aggressively, even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}
STREAM_DEFAULTS = SQL_DEFAULTS | {
    # Use RocksDB: streaming state holds every document key and is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": _STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SQL_DEFAULTS
) -> SparkSession:
    """Apply the defaults without overriding values already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def merging_partitions_up_to(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily cap the advisory size that AQE uses to coalesce shuffle partitions."""
    original_size = spark.conf.get(_PARTITION_SIZE_SETTING, None)
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    if java_utils.byteStringAsBytes(spark.conf.get(_PARTITION_SIZE_SETTING)) <= n_bytes:
        yield
        return
    spark.conf.set(_PARTITION_SIZE_SETTING, str(n_bytes))
    try:
        yield
    finally:
        if original_size is None:
            spark.conf.unset(_PARTITION_SIZE_SETTING)
        else:
            spark.conf.set(_PARTITION_SIZE_SETTING, original_size)


def entry_point(job: Callable) -> Callable:
    """Decorate a job or query to apply the defaults to the session passed as its first argument."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> object:
        return job(apply_defaults(spark), *args, **kwargs)

    return wrapper


def build_session(
    app_name: str = "spendtrail",
    master: str | None = None,
    config: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            # Recording the Python call site of every column expression slows plan building.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A single job compiles more stages than fit in the default 100-entry codegen cache.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(config or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate(), STREAM_DEFAULTS)
