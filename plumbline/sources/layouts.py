"""Partitioning, bucketing and clustering of Parquet tables, for data skipping and shuffle-free joins."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructType

from plumbline.functions.literals import equals_any, is_in, literal
from plumbline.operators.buckets import catalog_entry, is_large_input
from plumbline.operators.column_blocks import shuffle_in_blocks
from plumbline.operators.grouping import union_all
from plumbline.operators.joins import estimated_bytes
from plumbline.operators.merging import SALT_COL, with_null_key_salt
from plumbline.session import COMPACT_PARQUET_OPTIONS, cached, shuffle_partitions

BUCKET_BYTES = 32 << 20
PAGE_ROWS = 256
# A page-pruning predicate is slow to compile beyond this many keys, so larger lookups use multiple scans.
MAX_PAGED_SCOPES, MAX_SCANS = 512, 32

_BUCKET, _PLACE = "_bucket", "_place"
_RANK_BITS = 40


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: unpartitioned, partitioned by ``partition_by``, or hash-partitioned by ``scope``.

    ``scope`` is the clustering key. Rows with the same key share a directory and are contiguous in its file, however
    many tasks wrote the table. A lookup therefore costs one page per key: Spark prunes partitions, and Parquet
    statistics prune pages. Within a key, rows are sorted by ``order``, so a filter on those columns skips most pages
    of a hot key.

    If ``spread_by`` is set, the clustering key is unique and the files are also Spark buckets, so a join on that key
    does not shuffle them. The ``spread_by`` column is used to salt rows whose key contains a null.
    """

    scope: Sequence[str] = ()
    spread_by: str = ""
    order: Sequence[str] = ()
    partition_by: str = ""

    def write(self, rows: DataFrame, path: str, for_joins: bool, whole: bool) -> int:
        """Write a new directory and return its bucket count, which is capped at the number of shuffle partitions.

        Small inputs get fewer buckets, unless they are bucketed ``for_joins``. Spark's size estimate is trusted for a
        full table (``whole``); an incremental write that looks large is materialized and measured first. Rows that
        already have ``SALT_COL`` are assumed to be partitioned by bucket.
        """
        if not self.scope:
            rows.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
                path, partitionBy=self.partition_by or None
            )
            return 0
        max_buckets = shuffle_partitions(rows.sparkSession)
        options = {
            "path": path,
            "partitionBy": _BUCKET,
            "format": "parquet",
            "parquet.page.row.count.limit": PAGE_ROWS,
        }
        options |= COMPACT_PARQUET_OPTIONS
        if for_joins and self.spread_by:
            bucketed_df = self._placed(rows, max_buckets)
            if SALT_COL not in rows.columns:
                bucketed_df = self._dealt(
                    bucketed_df, lambda df: df.repartitionById(max_buckets, _BUCKET)
                )
            with catalog_entry(rows.sparkSession) as name:
                bucketed_df.write.bucketBy(max_buckets, *self._hashed).sortBy(
                    _PLACE
                ).saveAsTable(name, **options)
            return max_buckets
        with ExitStack() as stack:
            if not whole and estimated_bytes(rows) > BUCKET_BYTES:
                stack.enter_context(cached(rows))
                rows.count()
            buckets = max(
                math.ceil(
                    min(estimated_bytes(rows.select("*")), max_buckets * BUCKET_BYTES)
                    / BUCKET_BYTES
                ),
                1,
            )
            rebalanced_df = self._dealt(
                self._placed(rows, buckets), _rebalance_by_bucket
            )
            rebalanced_df.sortWithinPartitions(_BUCKET, _PLACE, *self.order).write.save(
                **options
            )
        return buckets

    def hashes(self, keys_df: DataFrame) -> DataFrame:
        """Compute the hashes that :meth:`read` uses to look up each distinct clustering key in ``keys_df``.

        Keys that contain a null match nothing.
        """
        salted_df = keys_df.withColumn(SALT_COL, lit(0).cast("long"))
        return salted_df.selectExpr(
            f"{self._hash} AS hash", f"{self._rank} AS rank"
        ).distinct()

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        path: str,
        buckets: int,
        hashes: pa.Table | None = None,
    ) -> DataFrame:
        """Read a directory, optionally keeping only the rows that match the given :meth:`hashes`."""
        internal_fields = (
            StructType.fromDDL(f"{_PLACE} long, {_BUCKET} int").fields
            if self.scope
            else []
        )
        df = spark.read.schema(StructType([*schema, *internal_fields])).parquet(path)
        if hashes is not None:
            bucket_ids = hashes["hash"].to_numpy().astype(np.int64) % buckets
            df = _filter_by_positions(
                df, np.sort(bucket_ids << _RANK_BITS | hashes["rank"].to_numpy())
            )
        return df.selectExpr(*schema.names)

    def read_bucketed(
        self, spark: SparkSession, schema: StructType, path: str, buckets: int
    ) -> DataFrame:
        """Read a directory that was written for joins as a Spark bucketed table, including ``SALT_COL``."""
        with catalog_entry(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}, {SALT_COL} BIGINT) USING parquet "
                f"OPTIONS (recursiveFileLookup 'true') CLUSTERED BY ({', '.join(self._hashed)}) INTO {buckets} BUCKETS "
                f"LOCATION {literal(path)}"
            )
            return spark.table(name)

    def _placed(self, rows: DataFrame, buckets: int) -> DataFrame:
        bucket_expr = f"pmod({self._hash}, {buckets})"
        salted_df = (
            with_null_key_salt(rows, self.scope, self.spread_by)
            if self.spread_by
            else rows
        )
        return salted_df.selectExpr(
            "*",
            f"{self._place(bucket_expr)} AS {_PLACE}",
            f"{bucket_expr} AS {_BUCKET}",
        )

    def _place(self, bucket_expr: str) -> str:
        """Build the sort position, with the bucket ID in the high bits so page ranges never overlap across buckets."""
        return f"shiftleft(bigint({bucket_expr}), {_RANK_BITS}) | {self._rank}"

    def _dealt(
        self, placed: DataFrame, shuffle_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Shuffle rows into their buckets, packing large inputs into blocks sorted by clustering key.

        Sort positions are hashes and do not compress, so they are left out of the blocks and recomputed afterwards.
        """
        if not is_large_input(placed):
            return shuffle_fn(placed)
        shuffled_df = shuffle_in_blocks(
            placed.drop(_PLACE), _BUCKET, [*self.scope, *self.order], shuffle_fn
        )
        return shuffled_df.selectExpr(
            "*", f"{self._place(_BUCKET)} AS {_PLACE}"
        ).select(placed.columns)

    @property
    def _hashed(self) -> list[str]:
        return [*self.scope, SALT_COL] if self.spread_by else list(self.scope)

    @property
    def _hash(self) -> str:
        return f"hash({', '.join(self._hashed)})"

    @property
    def _rank(self) -> str:
        return (
            f"shiftrightunsigned(xxhash64({', '.join(self.scope)}), {64 - _RANK_BITS})"
        )


def _filter_by_positions(rows: DataFrame, positions: np.ndarray) -> DataFrame:
    """Filter rows to the given sort ``positions``, which must be ascending.

    Falls back to a broadcast semi-join over whole buckets when page pruning is not worth the extra scans.
    """

    def prune_buckets(chunk: np.ndarray) -> DataFrame:
        return rows.filter(is_in(_BUCKET, np.unique(chunk >> _RANK_BITS)))

    num_scans = max(math.ceil(len(positions) / MAX_PAGED_SCOPES), 1)
    if num_scans == 1 or num_scans <= min(
        MAX_SCANS, estimated_bytes(rows) // BUCKET_BYTES
    ):
        return union_all(
            prune_buckets(chunk).filter(equals_any(_PLACE, chunk))
            for chunk in np.array_split(positions, num_scans)
        )
    positions_df = rows.sparkSession.createDataFrame(pa.table({_PLACE: positions}))
    return prune_buckets(positions).join(broadcast(positions_df), _PLACE, "left_semi")


def _rebalance_by_bucket(placed: DataFrame) -> DataFrame:
    """Repartition by bucket. AQE splits buckets skewed by a hot key; without AQE, the rebalance hint has no effect."""
    aqe_enabled = placed.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return (
        placed.hint("rebalance", _BUCKET)
        if aqe_enabled
        else placed.repartition(_BUCKET)
    )
