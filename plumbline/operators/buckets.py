"""Bucketed scratch tables, which Spark can group and join on the bucket key without a shuffle.

Shuffle files are row-oriented. Text-heavy rows take about a third of that space as columnar Parquet.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.literals import is_in
from plumbline.operators.grouping import aggregate
from plumbline.session import (
    COMPACT_PARQUET_OPTIONS,
    run_in_parallel,
    scratch_folder,
    shuffle_partitions,
)
from plumbline.sources.files import HadoopFileSystem

ROW = "_row_id"

# Below this source size, shuffling is faster than writing a bucketed table.
MIN_SOURCE_BYTES = 8 << 20
SOURCE_BYTES_PER_BUCKET = 32 << 20
# Every task writes one file per bucket. Above this bucket count, a shuffle is cheaper than writing that many files.
MAX_OPEN_BUCKETS = 256

# Each file name ends in its bucket id, and filtering on the name prunes whole files.
_BUCKET = "int(regexp_extract(_metadata.file_name, '_([0-9]+)[.]', 1))"


@contextmanager
def catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only for catalog tables. These tables are external, so dropping one keeps its files.
    """
    table_name = f"plumbline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def is_large_input(rows: DataFrame) -> bool:
    """Return whether ``rows`` reads a batch source large enough to be worth exchanging in a columnar format."""
    return not rows.isStreaming and _max_source_bytes(rows) >= MIN_SOURCE_BYTES


def materialize_with_row_id(rows: DataFrame) -> DataFrame:
    """Add a unique ``ROW`` id and write ``rows`` bucketed by it, so that joins on that id do not shuffle them."""
    return _write_bucketed(
        rows.selectExpr("*", f"monotonically_increasing_id() AS {ROW}"), [ROW]
    )[0]


def colocate_by_row_id(rows: DataFrame, materialized_df: DataFrame) -> DataFrame:
    """Bucket ``rows`` to match ``materialized_df`` for a join on ``ROW``, if ``materialized_df`` is large.

    ``materialized_df`` must come from :func:`materialize_with_row_id`.
    """
    if not is_large_input(materialized_df):
        return rows
    relation = (
        materialized_df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .relation()
    )
    return in_buckets(rows, [ROW], relation.bucketSpec().get().numBuckets())


def joined(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Return ``left.join(right, key, how)``, using a bucketed join for large inputs. Assumes no hot keys."""
    joined_df = left.join(right, list(key), how)
    if not is_large_input(joined_df):
        return joined_df
    write = partial(in_buckets, key=key, buckets=bucket_count(joined_df))
    bucketed = run_in_parallel(
        left.sparkSession,
        {"left": partial(write, left), "right": partial(write, right)},
    )
    return bucketed["left"].join(bucketed["right"], list(key), how)


def in_buckets(
    rows: DataFrame, key: Sequence[str], buckets: int, order: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, sorted by ``key`` and then ``order`` to reduce file size."""
    return _write_bucketed(rows, key, buckets, [*key, *order])[0]


def reduce_by_key(
    rows: DataFrame, key: Sequence[str], reduce_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_func``, which must group by the ``key`` columns. Large inputs are bucketed first.

    A bucket with over twice the average row count is assumed to contain a hot key. It is read as regular file splits,
    so that many tasks partially aggregate it before the shuffle.
    """
    if not is_large_input(rows):
        return reduce_func(rows)
    bucketed_df, unbucketed_df = _write_bucketed(rows, key, order=key)
    sizes = dict(
        aggregate(
            unbucketed_df.selectExpr(f"{_BUCKET} AS bucket"), ["bucket"], "count(*)"
        ).collect()
    )
    avg_size = sum(sizes.values()) / bucket_count(rows)
    is_skewed = is_in(
        _BUCKET, [bucket for bucket, size in sizes.items() if size > 2 * avg_size]
    )
    return reduce_func(bucketed_df.filter(f"NOT {is_skewed}")).union(
        reduce_func(unbucketed_df.filter(is_skewed))
    )


def _max_source_bytes(rows: DataFrame) -> int:
    """Return the size of the largest source table or checkpoint. Unlike Spark's estimate, joins do not inflate it."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [0]
    for source in map(leaves.apply, range(leaves.size())):
        node_name = source.nodeName()
        if (
            node_name == "LogicalRelation"
            and source.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            sizes.append(source.relation().sizeInBytes())
        elif (
            node_name == "LogicalRDD"
            and (checkpoint_path := source.rdd().getCheckpointFile()).isDefined()
        ):
            sizes.append(
                HadoopFileSystem(rows.sparkSession, checkpoint_path.get()).size(
                    checkpoint_path.get()
                )
            )
    return max(sizes)


def bucket_count(rows: DataFrame) -> int:
    """Choose a bucket count from the source size, or use the shuffle partition count if the size is unknown.

    Allocates about one bucket per MB up to the number of cores, then more once they exceed ``SOURCE_BYTES_PER_BUCKET``.
    """
    spark = rows.sparkSession
    size = _max_source_bytes(rows)
    if not size:
        return shuffle_partitions(spark)
    return max(
        min(spark.sparkContext.defaultParallelism, 2 + (size >> 20)),
        size // SOURCE_BYTES_PER_BUCKET,
    )


def _write_bucketed(
    rows: DataFrame,
    key: Sequence[str],
    buckets: int | None = None,
    order: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` bucketed by ``key``. Return the bucketed table and a plain Parquet scan of the same files."""
    spark = rows.sparkSession
    path = scratch_folder(rows.sparkSession, "buckets")
    buckets = buckets or bucket_count(rows)
    writer = (
        rows if buckets <= MAX_OPEN_BUCKETS else rows.repartition(buckets, *key)
    ).write
    if order:
        writer = writer.sortBy(*order)
    with catalog_entry(spark) as table_name:
        writer.bucketBy(buckets, *key).saveAsTable(
            table_name, "parquet", path=path, **COMPACT_PARQUET_OPTIONS
        )
        return spark.table(table_name), spark.read.schema(rows.schema).parquet(path)
