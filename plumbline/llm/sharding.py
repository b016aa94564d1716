"""Split a corpus into a fixed number of shards of similar byte size, each a folder of Parquet files.

Documents are range-partitioned by a key. The default key is a hash of the text, which mixes sources within each shard
and co-locates duplicate texts, so a held-out shard shares no text with the others. A group of duplicates is split
across adjacent shards only if it would otherwise unbalance them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, xxhash64
from pyspark.sql.types import StructType

from plumbline.functions.literals import is_in, literal, numeric_array_literal
from plumbline.llm import splitters
from plumbline.llm.texts import utf8_bytes
from plumbline.operators.grouping import aggregate
from plumbline.session import scratch_table, shuffle_partitions
from plumbline.sources.files import HadoopFileSystem

DEFAULT_NUM_SHARDS = 16
MAX_GROUP_FRACTION = 0.01
MANIFEST_FILE = "_shards.json"

_EMPTY_PART_STATS = (0, 0)


class ShardPart(NamedTuple):
    """Metadata for one part file: its lower bound, shard, row count and size in bytes."""

    start: str
    shard: int
    rows: int
    size: int


@dataclass(frozen=True)
class ShardedDataset:
    """A sharded dataset in ``folder``. Reading ``shard=<n>/part-*`` in numeric order yields rows in slot order."""

    spark: SparkSession
    folder: str
    schema: StructType
    parts: list[ShardPart]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ShardedDataset:
        """Open a dataset written by :func:`write_shards`. Requires the manifest, written last as the commit marker."""
        manifest = HadoopFileSystem(spark, folder).read_json(
            f"{folder}/{MANIFEST_FILE}"
        )
        return cls(
            spark,
            folder,
            StructType.fromJson(manifest["schema"]),
            [ShardPart(*part) for part in manifest["parts"]],
        )

    def read(self) -> DataFrame:
        """Read every ``document`` with its ``key``, ``size``, ``shard`` and ``slot`` (zero-based index in the shard)."""
        return self._from_part(0)

    def resume(self, shard: int, slot: int) -> DataFrame:
        """Return the rows of :meth:`read` in ``shard`` starting at ``slot``, skipping files already consumed.

        Returns no rows if ``slot`` is past the end of the shard.
        """
        part_ends = [
            (part.shard, first_slot + part.rows)
            for part, first_slot in zip(self.parts, self._first_slots())
        ]
        return self._from_part(bisect_right(part_ends, (shard, slot))).filter(
            f"shard = {shard} AND slot >= {slot}"
        )

    def damaged(self) -> list[int]:
        """Return the shards with missing or duplicated files, e.g. after a failed copy. Does not read the text."""
        actual_stats = _compute_part_stats(self._stored())
        mismatched = (
            part
            for i, part in enumerate(self.parts)
            if actual_stats.get(i, _EMPTY_PART_STATS) != (part.rows, part.size)
        )
        return sorted({part.shard for part in mismatched})

    def find(self, key: int | None) -> DataFrame:
        """Return the rows of :meth:`read` matching ``key``, pruning shards whose key range cannot contain it."""
        starts = [part.start for part in self.parts]
        prefix = splitters.position_prefix(key)
        candidate_parts = self.parts[
            max(bisect_right(starts, prefix) - 1, 0) : bisect_right(
                starts, splitters.after(prefix)
            )
        ]
        return self.read().filter(
            f"{is_in('shard', {part.shard for part in candidate_parts})} AND key <=> {literal(key)}"
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def _from_part(self, first_part: int) -> DataFrame:
        slot_expr = f"{numeric_array_literal(list(self._first_slots()) or [0])}[part] + place AS slot"
        return (
            self._stored()
            .filter(f"part >= {first_part}")
            .selectExpr("document", "key", "size", "shard", slot_expr)
        )

    def _first_slots(self) -> Iterator[int]:
        shard_offsets = Counter()
        for part in self.parts:
            yield shard_offsets[part.shard]
            shard_offsets[part.shard] += part.rows


def write_shards(
    docs: DataFrame,
    folder: str,
    num_shards: int = DEFAULT_NUM_SHARDS,
    *,
    key: Column | None = None,
    group_share: float = MAX_GROUP_FRACTION,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ShardedDataset:
    """Write ``docs`` as shards to a new ``folder``, nesting all input columns in a ``document`` struct.

    A document's size is its text length in UTF-8 bytes plus 1. Documents are sorted by the integer ``key`` and then by
    id, nulls first, and split into ``num_shards`` ranges of equal size. Documents with the same key are co-located
    unless they exceed ``group_share`` of a shard. Shard sizes therefore deviate from the mean by at most that fraction
    or the largest document, and the result is independent of input row order and cluster configuration.

    Null and empty texts have size 1, long texts are not split, and each duplicate row gets its own slot. Other columns
    may have any name, and empty input produces empty shards. The texts are read twice and shuffled once.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs.sparkSession
    keyed_docs = docs.select(
        struct("*").alias("document"),
        (xxhash64(utf8_bytes(text_col)) if key is None else key)
        .cast("long")
        .alias("key"),
        (length(utf8_bytes(text_col)).cast("long") + 1).alias("size"),
    )
    records = keyed_docs.select(
        "*", splitters.position(col("key"), col("document")[id_col])
    )
    sizes = scratch_table(records.select("position", "size"), "sizes")
    ranges = splitters.plan_ranges(
        sizes, num_shards, shuffle_partitions(spark), group_share
    )

    with_part = records.selectExpr(
        "*", f"{splitters.range_index([part.start for part in ranges])} AS part"
    )
    with_shard = with_part.selectExpr(
        "*",
        f"{numeric_array_literal([part.shard for part in ranges] or [0], 'INT')}[part] AS shard",
    )
    row_index_expr = (
        "row_number() OVER (PARTITION BY shard, part ORDER BY position) - 1 AS place"
    )
    output = with_shard.repartitionById(max(len(ranges), 1), "part").selectExpr(
        *keyed_docs.columns, "part", row_index_expr, "shard"
    )
    output.write.parquet(folder, partitionBy="shard")

    part_stats = _compute_part_stats(spark.read.schema(output.schema).parquet(folder))
    parts = [
        ShardPart(part.start, part.shard, *part_stats.get(i, _EMPTY_PART_STATS))
        for i, part in enumerate(ranges)
    ]
    HadoopFileSystem(spark, folder).create_json(
        f"{folder}/{MANIFEST_FILE}",
        {"schema": output.schema.jsonValue(), "parts": parts},
    )
    return ShardedDataset.open(spark, folder)


def _compute_part_stats(df: DataFrame) -> dict[int, tuple[int, int]]:
    """Return the row count and total size of each non-empty part."""
    return {
        part: (row_count, size)
        for part, row_count, size in aggregate(
            df, ["part"], "count(*)", "sum(size)"
        ).collect()
    }
