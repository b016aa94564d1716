"""Find pairs of 64-bit fingerprints within a small Hamming distance using Golay-code fuzzy hashing.

Each fingerprint is split into three segments, ordered cyclically. If two fingerprints differ in at most d bits, then by
the pigeonhole principle some segment has at most d // 3 bit errors and, together with the next one, at most 2d // 3.
Each such case gets a hash table whose key concatenates the two segments, using the raw bits where no error is allowed
and a codeword index otherwise. A fingerprint is indexed under its nearest codewords and probes all nearby ones, so
every matching pair shares a bucket. At the typical distance of 2, this gives about 16 keys of 33 bits per fingerprint.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list, expr

from plumbline.functions.literals import numeric_array_literal
from plumbline.llm import golay
from plumbline.operators.joins import LookupSpec, lookup
from plumbline.session import scratch_table

# (bit offset, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 4
MAX_BUCKET_SIZE = 64


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``fingerprint`` values within ``max_distance``.

    Every such pair is connected, directly or transitively. Each probe is compared with at most ``max_bucket_size``
    indexed fingerprints. Larger buckets are filtered out before the join, and only the fingerprints that probe them
    fall back to :func:`_find_edges_by_bit_flips`. This avoids quadratic comparisons and task skew on oversized buckets
    while preserving connectivity.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}.")
    keyed = scratch_table(_with_bucket_keys(fingerprints, max_distance), "golay-keys")
    indexed = keyed.selectExpr(
        "fingerprint", "explode(transform(keys, table -> table[0])) AS key"
    )
    probes = keyed.selectExpr("fingerprint", "explode(flatten(keys)) AS key")
    hot_keys = scratch_table(
        indexed.groupBy("key")
        .count()
        .filter(f"count > {max_bucket_size}")
        .select("key"),
        "crowds",
    )
    if hot_keys.isEmpty():
        return _find_edges_in_buckets(indexed, probes, max_distance).distinct()
    lookup_join = partial(lookup, spread_by="fingerprint", like=indexed)
    unskewed_inputs = (
        lookup_join(df, LookupSpec.by(hot_keys, "key"), how="left_anti")
        for df in (indexed, probes)
    )
    hot_fingerprints = (
        lookup_join(probes, LookupSpec.by(hot_keys, "key"), how="left_semi")
        .select("fingerprint")
        .distinct()
    )
    return (
        _find_edges_in_buckets(*unskewed_inputs, max_distance)
        .unionByName(_find_edges_by_bit_flips(hot_fingerprints, max_distance))
        .distinct()
    )


def _find_edges_in_buckets(
    indexed: DataFrame, probes: DataFrame, max_distance: int
) -> DataFrame:
    """Compare each probe with all fingerprints indexed under the same ``key``."""
    buckets = indexed.groupBy("key").agg(collect_list("fingerprint").alias("residents"))
    matches_expr = f"filter(residents, other -> other < fingerprint AND bit_count(other ^ fingerprint) <= {max_distance})"
    return probes.join(buckets, "key").selectExpr(
        "fingerprint AS a", f"explode({matches_expr}) AS b"
    )


def _with_bucket_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``keys``: the bucket keys a fingerprint probes in each hash table, starting with its index key."""
    error_splits = [
        (errors, 2 * max_distance // 3 - errors)
        for errors in range(max_distance // 3 + 1)
    ]
    segment_exprs = [
        f"shiftrightunsigned(fingerprint, {offset}) & {(1 << width) - 1} AS segment{i}"
        for i, (offset, width) in enumerate(SEGMENTS)
    ]
    decoded = fingerprints.selectExpr("fingerprint", *segment_exprs)
    decoded = decoded.withColumns(
        {f"part{i}_0": array(f"segment{i}") for i in range(3)}
    )
    for tolerance in sorted(
        {tolerance for split in error_splits for tolerance in split} - {0}
    ):
        decoded = golay.with_nearby_codewords(
            decoded,
            {f"part{i}_{tolerance}": f"segment{i}" for i in range(3)},
            tolerance,
        )
    column_pairs = [
        (f"part{i}_{left_errors}", f"part{(i + 1) % 3}_{right_errors}")
        for i in range(3)
        for left_errors, right_errors in error_splits
    ]
    key_exprs = [
        f"flatten(transform({left}, x -> transform({right}, y -> shiftleft(shiftleft({table_id}L, 23) | x, 23) | y)))"
        for table_id, (left, right) in enumerate(column_pairs)
    ]
    return decoded.selectExpr("fingerprint", f"array({', '.join(key_exprs)}) AS keys")


def _find_edges_by_bit_flips(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges with a meet-in-the-middle search over bit flips.

    Fingerprints are grouped by every variant with up to ``ceil(max_distance / 2)`` bits flipped. A member that needed
    at most ``floor(max_distance / 2)`` flips is within ``max_distance`` of its whole group, so one edge to it from each
    other member connects the group. The number of masks bounds the group size, however dense the fingerprints are.
    """
    inner_radius = max_distance // 2
    outer_radius = max_distance - max_distance // 2
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(outer_radius + 1)
        for bits in combinations(range(64), count)
    ]
    signed_masks = [mask - (mask >> 63 << 64) for mask in masks]
    variants = fingerprints.selectExpr(
        "fingerprint", f"explode({numeric_array_literal(signed_masks)}) AS flips"
    )
    groups = variants.groupBy(expr("fingerprint ^ flips")).agg(
        expr(f"min(IF(bit_count(flips) <= {inner_radius}, fingerprint, NULL)) AS b"),
        collect_list("fingerprint").alias("met"),
    )
    return groups.selectExpr("explode(filter(met, other -> other != b)) AS a", "b")
