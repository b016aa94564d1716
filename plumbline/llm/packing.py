"""Best-fit packing of tokenized documents into training sequences, splitting only documents that exceed one sequence.

The corpus is treated as a single bin-packing problem. The plan is built from a histogram of piece lengths, which has
at most ``capacity`` entries, and each piece is assigned a slot by its rank among pieces of the same length. The plan
is small enough to broadcast: each pattern at least halves the remaining count of one length, so there are fewer than
64 patterns per length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from plumbline.llm.bin_slack import PackingPattern, minimum_slack_patterns
from plumbline.llm.texts import evaluate_once
from plumbline.llm.tokenizing import ID_TYPE
from plumbline.session import scratch_table, small_frame

MAX_SEQUENCE_LENGTH = 2048
PIECES_PER_SALT = 256
SLOT_SCHEMA = "length long, first_rank long, last_rank long, first_sequence long, per_sequence long, first_offset long"


def split_into_pieces(
    docs: DataFrame,
    token_ids: Column,
    capacity: int = MAX_SEQUENCE_LENGTH,
    *,
    end_id: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Append ``end_id`` to each row's binary ``token_ids`` and split them into pieces of up to ``capacity`` tokens.

    Returns the id, ``piece`` (zero-based), ``start``, ``length`` and ``ids``. A null or empty text produces one piece
    containing only ``end_id``. Every input row is processed, including rows with null or duplicate ids.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    id_bytes = ID_TYPE.itemsize
    terminated_ids = concat(
        coalesce(token_ids, lit(b"")), lit(np.array(end_id, ID_TYPE).tobytes())
    )
    step = lit(capacity * id_bytes)

    def split_ids(data: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(data), step),
            lambda start: substring(data, start, step),
        )

    encoded_df = docs.select(col(id_col).alias("id"), terminated_ids.alias("ids"))
    pieces_df = encoded_df.select(
        "id", posexplode(evaluate_once("ids", split_ids)).alias("piece", "ids")
    )
    return pieces_df.selectExpr(
        f"id AS `{id_col}`",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {id_bytes} AS length",
        "ids",
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence, overwriting those columns if present.

    ``length`` must be between 1 and ``capacity``. Sequences are numbered from 0 and filled without gaps. Pieces of
    equal length are ordered by row hash, so the result is deterministic. Duplicate rows each get their own slot.
    """
    spark = pieces_df.sparkSession
    payload_df = pieces_df.drop("sequence_id", "offset").select(
        struct("*").alias("piece"), col("length").cast("long")
    )
    staged_df = scratch_table(payload_df, "pieces")
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = dict(staged_df.groupBy(length_or_zero).count().collect())
    slots_df = small_frame(
        spark, _iter_slots(minimum_slack_patterns(histogram, capacity)), SLOT_SCHEMA
    )
    candidates_df = _rank_within_length(staged_df, histogram).join(
        broadcast(slots_df), "length"
    )
    return candidates_df.filter("rank BETWEEN first_rank AND last_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its binary ``ids`` and the piece start ``offsets``."""
    parts_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    return parts_df.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (ids, more) -> ids || more) AS ids",
        "parts.offset AS offsets",
    )


def _iter_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``SLOT_SCHEMA`` row per pattern and length, mapping a range of piece ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for length_counts, n_bins in patterns:
        offset = 0
        for length, count in length_counts.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * n_bins - 1, first_sequence, count, offset
            next_rank[length] += count * n_bins
            offset += count * length
        first_sequence += n_bins


def _rank_within_length(pieces_df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Assign each piece a zero-based ``rank`` among pieces of the same length.

    A length with n pieces is salted into up to sqrt(n) buckets, which keeps both bucket size and bucket count small.
    """
    salt_counts = [
        (length, min(count // PIECES_PER_SALT, int(count**0.5)) + 1)
        for length, count in histogram.items()
    ]
    salt_counts_df = broadcast(
        small_frame(pieces_df.sparkSession, salt_counts, "length long, lanes long")
    )
    salted_df = pieces_df.join(salt_counts_df, "length").selectExpr(
        "*", "xxhash64(piece) AS draw", "pmod(draw, lanes) AS lane"
    )
    bucket_sizes_df = salted_df.groupBy("length", "lane").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    local_rank = row_number().over(Window.partitionBy("length", "lane").orderBy("draw"))
    offsets_df = bucket_sizes_df.select("length", "lane", bucket_offset.alias("before"))
    return salted_df.join(offsets_df, ["length", "lane"]).select(
        "piece", "length", (offsets_df.before + local_rank - 1).alias("rank")
    )
