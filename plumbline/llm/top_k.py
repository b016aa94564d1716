"""Exact top-k search by inner product over a bit-sliced index.

The index is a table of blocks with a bounded number of rows. Each (query batch, block) pair forms a tile that returns
its top k rows per query, so nothing is broadcast and per-task memory does not grow with the tables. Blocks are
replicated once per batch, so batches are as large as memory allows and shrink only to give every core a tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, row_number, spark_partition_id

from plumbline.llm import bit_slices
from plumbline.session import scratch_table, shuffle_partitions

SCALE = 1024
BLOCK_VALUES = 1 << 21
BATCH_VALUES = 1 << 20
MIN_BATCH_QUERIES = 128


@dataclass(frozen=True)
class VectorIndex:
    """A stored table of ``block_count`` bit-sliced ``blocks``, with each component x quantized to floor(scale * x)."""

    blocks: DataFrame
    block_count: int
    scale: int


def build_index(
    vectors: DataFrame,
    scale: int = SCALE,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> VectorIndex:
    """Index every row that has an id and a vector of finite components. Duplicate rows are kept.

    Rows are repartitioned round-robin, so each block holds at most about ``block_values`` components.
    """
    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
    row_count, width = vectors.agg(F.count("*"), F.max(array_size(vector_col))).first()
    block_count = max(math.ceil(row_count * (width or 1) / block_values), 1)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            table = pa.Table.from_batches(batch_list)
            block = bit_slices.build_block(
                table["id"].to_numpy(), _quantize(table["vector"], scale)
            )
            columns = {
                name: [array.tobytes()] for name, array in block._asdict().items()
            }
            yield pa.record_batch({"block": batch_list[0]["block"][:1], **columns})

    partitioned_df = valid_df.repartition(block_count).withColumn(
        "block", spark_partition_id()
    )
    blocks = partitioned_df.mapInArrow(
        index_partition,
        "block int, ids binary, floors binary, diameter binary, slices binary",
    )
    return VectorIndex(scratch_table(blocks, "vector-index"), block_count, scale)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    batch_values: int = BATCH_VALUES,
) -> DataFrame:
    """Return up to ``k`` top matches per query by integer inner product: ``query_id``, ``rank``, the id and ``score``.

    Rows with the query's own id are excluded, and ties are broken by the lower id. Queries without an id or a finite
    vector are dropped. Queries are deduplicated by id, keeping the smallest vector in sort order. Shorter vectors,
    including empty ones, are zero-padded. Scores that could overflow a long raise an error.
    Other columns are ignored, and an empty index or query table produces no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    unique_queries = scratch_table(
        _filter_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.min("vector").alias("vector")),
        "queries",
    )
    block_count = index.block_count
    scale = index.scale
    batch_count = _compute_num_batches(unique_queries, k, block_count, batch_values)
    task_count = min(
        batch_count * block_count, shuffle_partitions(queries.sparkSession)
    )

    def group_by_tile(
        df: DataFrame, first_tile: str, num_copies: int, stride: int
    ) -> GroupedData:
        replicated_df = df.selectExpr(
            "*",
            f"explode(sequence(0L, {(num_copies - 1) * stride}L, {stride}L)) AS copy",
        )
        tiled_df = replicated_df.selectExpr(
            *df.columns,
            f"{first_tile} + copy AS tile",
            f"int(tile % {task_count}) AS task",
        )
        return tiled_df.repartitionById(task_count, "task").groupBy("task", "tile")

    def search_tile(batch: pa.Table, block_table: pa.Table) -> pa.Table:
        if not len(batch) or not len(block_table):
            return pa.table(
                dict.fromkeys(("query_id", "id", "score"), np.empty(0, np.int64))
            )
        block = _deserialize_block(block_table)
        query_ids = batch["id"].to_numpy()
        ids, scores = zip(
            *bit_slices.search(
                block,
                query_ids,
                _quantize(batch["vector"], scale, len(block.floors)),
                k,
            )
        )
        result_query_ids = np.repeat(query_ids, list(map(len, ids)))
        return pa.table(
            {
                "query_id": result_query_ids,
                "id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    batches = group_by_tile(
        unique_queries, f"pmod(xxhash64(id), {batch_count})", block_count, batch_count
    )
    blocks = group_by_tile(index.blocks, f"block * {batch_count}L", batch_count, 1)
    candidates = batches.cogroup(blocks).applyInArrow(
        search_tile, "query_id long, id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    ).filter(col("rank") <= k)


def _compute_num_batches(
    queries: DataFrame, k: int, block_count: int, batch_values: int
) -> int:
    """Choose a batch count that caps each batch near ``batch_values`` components and results and uses every core."""
    count, width = queries.agg(F.count("*"), F.max(array_size("vector"))).first()
    cores = queries.sparkSession.sparkContext.defaultParallelism
    min_for_memory = count * ((width or 0) + k) / batch_values
    min_for_cores = min(cores / block_count, count / MIN_BATCH_QUERIES)
    return math.ceil(max(min_for_memory, min_for_cores, 1))


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    return df.filter("id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))")


def _quantize(
    vectors: pa.ChunkedArray, scale: int, width: int | None = None
) -> np.ndarray:
    """Return a matrix of floor(scale * x), zero-padded or truncated to ``width`` (default: the maximum length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.floor(pc.list_flatten(vectors).to_numpy().astype(np.float64) * scale)
    if (np.abs(values) >= 2.0**61).any():
        raise OverflowError(
            "The scaled components do not fit 64 bits; choose a smaller scale."
        )
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _deserialize_block(table: pa.Table) -> bit_slices.BitSlicedBlock:
    dtypes = (np.int64, np.int64, np.float64, np.uint64)
    arrays = (
        np.frombuffer(table[name][0].as_py(), dtype)
        for name, dtype in zip(bit_slices.BitSlicedBlock._fields, dtypes)
    )
    block = bit_slices.BitSlicedBlock(*arrays)
    return block._replace(
        slices=block.slices.reshape(
            len(block.floors), -1, math.ceil(len(block.ids) / 64)
        )
    )
