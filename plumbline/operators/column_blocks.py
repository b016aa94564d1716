"""Shuffle rows as compressed columnar blocks, for cases where they only need to be sorted after the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def shuffle_in_blocks(
    df: DataFrame,
    key_col: str,
    sort_cols: Sequence[str],
    repartition: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Shuffle ``df`` in blocks using ``repartition``, which must depend only on the non-null INT column ``key_col``.

    A block holds the rows for one key from one Arrow batch. Sorting by ``sort_cols`` puts similar rows in one block.
    """

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key_col].unique()
            blocks = [
                _serialize_block(pa.table(batch.filter(pc.equal(batch[key_col], key))))
                for key in keys
            ]
            yield pa.record_batch(
                {key_col: keys, "block": pa.array(blocks, pa.binary())}
            )

    blocks_df = df.sortWithinPartitions(key_col, *sort_cols).mapInArrow(
        serialize, f"{key_col} int, block binary"
    )
    return repartition(blocks_df).mapInArrow(_deserialize_blocks, df.schema)


def _serialize_block(table: pa.Table) -> bytes:
    """Serialize ``table`` to Parquet, with delta encoding for integers and dictionary encoding for other columns."""
    delta_encodings = {
        field.name: "DELTA_BINARY_PACKED"
        for field in table.schema
        if pa.types.is_integer(field.type)
    }
    dictionary_cols = [
        name for name in table.schema.names if name not in delta_encodings
    ]
    sink = pa.BufferOutputStream()
    encodings = {"column_encoding": delta_encodings, "use_dictionary": dictionary_cols}
    pq.write_table(
        table,
        sink,
        compression="zstd",
        compression_level=3,
        write_statistics=False,
        **encodings,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            yield from pq.ParquetFile(pa.BufferReader(block.as_buffer())).read(
                use_threads=False
            ).to_batches()
