"""DataFrame size estimation and partition sizing. Nothing here triggers a Spark job or changes query results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from quayside.functions.sql import quote_identifier

# Minimum compressed bytes per task when parsing every row, and bytes per core at which a scan is already parallel.
_PARSE_TASK_BYTES = 128 * 1024
_SCAN_TASK_BYTES = 32 * 1024 * 1024
# Compressed bytes below which task startup overhead outweighs the work.
_SMALL_TASK_BYTES = 512 * 1024
# Target compressed bytes per sort or parse task. The rows take ten times as much in memory, for each sort.
_TARGET_TASK_BYTES = 8 * 1024 * 1024
# Compressed bytes per core at which a scan has enough splits to even out their size differences.
_BALANCED_SCAN_BYTES = 512 * 1024 * 1024
# A size estimate that requires more tasks than this is treated as unknown.
_MAX_TASKS = 2**17

_HASHABLE_TYPES = (NumericType, StringType)


def get_shuffle_partitions(df: DataFrame) -> int:
    return df.sparkSession._jconf.numShufflePartitions()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. The value is very large if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether one task can hold all of `frame`, by the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_small_input(
    df: DataFrame, *partition_exprs: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition an input of a few small files across cores before expensive per-row work.

    Other inputs already have enough splits. `partition_exprs` should be high-cardinality and evenly distributed.
    A streaming DataFrame has no size estimate, so pass a comparable table as `like`.
    """
    reference_df = df if like is None else like
    size_bytes = estimate_size_bytes(reference_df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(cores, size_bytes // _PARSE_TASK_BYTES)
    if size_bytes >= cores * _SCAN_TASK_BYTES or num_tasks <= 2 * len(
        reference_df.inputFiles()
    ):
        return df
    return df.repartition(num_tasks, *map(F.expr, partition_exprs))


def repartition_for_parsing(df: DataFrame, *partition_exprs: str) -> DataFrame:
    """Repartition evenly across cores, for rows that cost far more to process than to shuffle.

    Scans split only at row group boundaries, so the largest split dominates runtime unless each core has many splits.
    `partition_exprs` should be high-cardinality and evenly distributed.
    """
    size_bytes = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        _get_balanced_task_count(size_bytes, cores), size_bytes // _PARSE_TASK_BYTES
    )
    if num_tasks < 2 or size_bytes >= cores * _BALANCED_SCAN_BYTES:
        return df
    return df.repartition(num_tasks, *map(F.expr, partition_exprs))


def repartition_for_sorting(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the input to keep partition size stable.

    Adaptive query execution (AQE) only coalesces the session's shuffle partitions, based on compressed size,
    so it is relied on only for inputs of small or unknown size.
    """
    size_bytes = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = _get_balanced_task_count(size_bytes, cores)
    return (
        df.repartition(num_tasks, *keys)
        if cores < num_tasks <= _MAX_TASKS
        else df.repartition(*keys)
    )


def _get_balanced_task_count(size_bytes: int, cores: int) -> int:
    """Return the task count for `size_bytes` at the target task size, rounded up to a multiple of `cores`."""
    return cores * (size_bytes // (cores * _TARGET_TASK_BYTES) + 1)


def _get_target_parallelism(df: DataFrame) -> int:
    return max(
        2 * df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    )


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce a scan into fewer, larger tasks, since each emits a sketch and a single task must merge them all."""
    return df.coalesce(_get_target_parallelism(df))


def coalesce_by_size(df: DataFrame, like: DataFrame) -> DataFrame:
    """Coalesce shuffle output to a partition count based on the estimated size of `like`.

    A job's shuffle partitions are tuned for its largest table. This avoids thousands of tiny tasks and files
    for its smaller tables.
    """
    return df.coalesce(
        min(estimate_size_bytes(like) // _SMALL_TASK_BYTES + 1, 2**31 - 1)
    )


def size_for_partitioned_write(
    df: DataFrame, column: str, num_partitions: int
) -> DataFrame:
    """Size the tasks of a partitioned write to avoid small files, as each task may open one file per partition.

    When `repartition_small_input` applies, the partition column is salted, since one partition may hold most rows.
    """
    parallelism = _get_target_parallelism(df)
    hash_columns = ", ".join(
        quote_identifier(field.name)
        for field in df.schema
        if isinstance(field.dataType, _HASHABLE_TYPES)
    )
    salt_buckets = max(
        3, 3 * df.sparkSession.sparkContext.defaultParallelism // num_partitions
    )
    repartitioned_df = repartition_small_input(
        df, column, f"pmod(xxhash64({hash_columns}), {salt_buckets})"
    )
    return repartitioned_df.coalesce(
        min(
            max(
                parallelism,
                estimate_size_bytes(df) // (num_partitions * _SCAN_TASK_BYTES),
            ),
            2**31 - 1,
        )
    )
