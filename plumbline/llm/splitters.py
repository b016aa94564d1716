"""Compute range partition boundaries (splitters) for shards of similar size, using size-weighted sampling.

As in sample sort (Frazer and McKellar, 1970), sample quantiles divide the sort order into ranges. Exact statistics are
then computed for each range, and any range that crosses a shard boundary or is too large for one task is sampled and
split again. Sampling therefore affects the number of rounds, but never a record's shard assignment.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count, groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lpad,
    monotonically_increasing_id,
    xxhash64,
)

from plumbline.functions.draws import seeded_uniform
from plumbline.functions.literals import numeric_array_literal
from plumbline.operators.grouping import aggregate

KEY_DIGITS = 16
# Fixed overhead added to each record's size, so that large numbers of empty records are also spread across tasks.
RECORD_LOAD = 64
SAMPLES_PER_PIECE = 8
# Target total number of subranges per round for ranges that cross shard boundaries, and the limits per boundary.
PIECES_PER_ROUND = 8192
MIN_PIECES = 4
MAX_PIECES = 128


@dataclass(frozen=True)
class KeyRange:
    """A range with lower bound ``start``, holding ``rows`` records of total ``size`` at positions ``first`` to ``last``.

    ``shard`` is None until all records map to one shard. ``parts_group`` marks a range with only some of a key's records.
    """

    start: str
    first: str
    last: str
    rows: int
    size: int
    shard: int | None = None
    parts_group: bool = False

    @property
    def load(self) -> int:
        return self.size + RECORD_LOAD * self.rows

    @property
    def has_one_key(self) -> bool:
        return self.first[:KEY_DIGITS] == self.last[:KEY_DIGITS]


def position(key: Column, tiebreaker: Column) -> Column:
    """Encode the longs ``key`` and ``tiebreaker`` as a string sort key, nulls first and unique even for duplicate rows."""
    parts = (key, tiebreaker, xxhash64(monotonically_increasing_id()))
    hex_parts = (
        lpad(F.hex(part.cast("long").bitwiseXOR(-(2**63))), KEY_DIGITS, "0")
        for part in parts
    )
    return concat(
        *(coalesce(part, lit(position_prefix(None))) for part in hex_parts)
    ).alias("position")


def position_prefix(key: int | None) -> str:
    """Return the prefix shared by every :func:`position` with this ``key``."""
    return "-" * KEY_DIGITS if key is None else f"{key + 2**63:0{KEY_DIGITS}X}"


def after(prefix: str) -> str:
    """Return an exclusive upper bound for all positions that start with ``prefix``."""
    return f"{prefix}~"


def range_index(starts: Sequence[str]) -> str:
    """Build a SQL expression that binary searches the sorted ``starts`` for the index of a ``position``'s range."""
    steps = [1 << bit for bit in reversed(range(max(len(starts).bit_length(), 1)))]
    condition = (
        f"get({numeric_array_literal(starts, 'STRING')}, found + step) <= position"
    )
    return f"aggregate({numeric_array_literal(steps, 'INT')}, 0, (found, step) -> IF({condition}, found + step, found))"


def plan_ranges(
    records: DataFrame, num_shards: int, num_tasks: int, group_share: float
) -> list[KeyRange]:
    """Split materialized ``records`` (unique ``position``, positive ``size``) into consecutive single-shard ranges.

    The cumulative size is divided into ``num_shards`` equal intervals, and each record is assigned by its midpoint.
    Records with the same key are assigned as a unit unless they exceed ``group_share`` of a shard. No multi-record range
    exceeds twice the average task load. Data collected to the driver scales only with ``num_shards`` and ``num_tasks``.
    """
    ranges = _measured(records, [""])
    if not ranges:
        return []
    total = ranges[0].size
    task_load = math.ceil(ranges[0].load / num_tasks)
    fan_out = min(max(PIECES_PER_ROUND // num_shards, MIN_PIECES), MAX_PIECES)
    for round_no in count():
        ranges = list(
            _coalesce_ranges(
                _assign_shards(ranges, total, num_shards, group_share), task_load
            )
        )
        split_counts = {
            i: max(
                fan_out
                * math.ceil(key_range.size * num_shards / total)
                * (key_range.shard is None),
                2 * key_range.load // task_load,
            )
            for i, key_range in enumerate(ranges)
            if key_range.rows > 1
            and (key_range.shard is None or key_range.load > 2 * task_load)
        }
        if not split_counts:
            return ranges
        ranges = _split_ranges(records, ranges, split_counts, round_no)


def _assign_shards(
    ranges: Iterable[KeyRange], total: int, num_shards: int, group_share: float
) -> Iterator[KeyRange]:
    """Assign a shard to each range that lies within one or cannot be split. Offsets are doubled for integer midpoints."""
    cumulative_size = 0
    for key_range in ranges:
        offsets = (
            2 * cumulative_size + 1,
            2 * cumulative_size + key_range.size,
            2 * (cumulative_size + key_range.size) - 1,
        )
        first_shard, middle_shard, last_shard = (
            offset * num_shards // (2 * total) for offset in offsets
        )
        is_small_group = (
            key_range.has_one_key
            and not key_range.parts_group
            and key_range.size * num_shards <= group_share * total
        )
        can_assign = key_range.shard is None and (
            first_shard == last_shard or key_range.rows == 1 or is_small_group
        )
        yield replace(key_range, shard=middle_shard) if can_assign else key_range
        cumulative_size += key_range.size


def _coalesce_ranges(ranges: Iterator[KeyRange], task_load: int) -> Iterator[KeyRange]:
    """Merge adjacent ranges in the same shard while their combined load fits within ``task_load``."""
    current = next(ranges)
    for key_range in ranges:
        if (
            current.shard is not None
            and key_range.shard == current.shard
            and current.load + key_range.load <= task_load
        ):
            current = replace(
                current,
                last=key_range.last,
                rows=current.rows + key_range.rows,
                size=current.size + key_range.size,
            )
        else:
            yield current
            current = key_range
    yield current


def _split_ranges(
    records: DataFrame,
    ranges: Sequence[KeyRange],
    split_counts: Mapping[int, int],
    seed: int,
) -> list[KeyRange]:
    """Split each range listed in ``split_counts`` into about that many subranges, in one sampling and one stats pass."""
    starts = [key_range.start for key_range in ranges]
    rates = [
        SAMPLES_PER_PIECE * split_counts.get(i, 0) / key_range.load
        for i, key_range in enumerate(ranges)
    ]
    with_range = records.selectExpr(
        "*", f"explode(array({range_index(starts)})) AS number"
    )
    records_to_split = with_range.selectExpr(
        "*", f"{numeric_array_literal(rates, 'DOUBLE')}[number] AS rate"
    ).filter("rate > 0")
    sampled = records_to_split.filter(
        f"{seeded_uniform('position', seed)} < rate * (size + {RECORD_LOAD})"
    )
    samples = sorted(
        sampled.selectExpr(
            "number", "position", f"greatest(size + {RECORD_LOAD}, 1 / rate)"
        ).collect()
    )
    by_range = {
        i: [row[1:] for row in rows] for i, rows in groupby(samples, lambda row: row[0])
    }
    split_points = sorted(
        point
        for i, num_splits in split_counts.items()
        for point in _choose_split_points(ranges[i], by_range.get(i, []), num_splits)
    )
    refined = [key_range for i, key_range in enumerate(ranges) if i not in split_counts]
    for subrange in _measured(records_to_split, split_points):
        parent = ranges[bisect_right(starts, subrange.start) - 1]
        refined.append(
            replace(subrange, shard=parent.shard, parts_group=parent.has_one_key)
        )
    return sorted(refined, key=lambda key_range: key_range.start)


def _choose_split_points(
    whole: KeyRange, samples: Sequence[tuple[str, float]], num_splits: int
) -> set[str]:
    """Choose subrange lower bounds for ``whole`` from the load-weighted quantiles of its samples.

    A range with multiple keys is split on key boundaries, and a key spanning several quantiles gets its own subrange.
    The last position is always a candidate, which guarantees progress even with an unrepresentative sample.
    """
    positions = [pos for pos, _ in samples] + [whole.last]
    cumulative_loads = np.cumsum([0, *(load for _, load in samples)])
    targets = cumulative_loads[-1] * np.arange(1, num_splits) / num_splits
    quantiles = [
        positions[i] for i in np.searchsorted(cumulative_loads[1:], targets, "right")
    ]
    split_points = {*quantiles, whole.last}
    if not whole.has_one_key:
        key_counts = Counter(pos[:KEY_DIGITS] for pos in quantiles)
        split_points = {pos[:KEY_DIGITS] for pos in split_points} | {
            after(key) for key, num_quantiles in key_counts.items() if num_quantiles > 1
        }
    return {whole.start} | {
        point for point in split_points if whole.first < point <= whole.last
    }


def _measured(records: DataFrame, starts: Sequence[str]) -> list[KeyRange]:
    agg_exprs = ("min(position)", "max(position)", "count(*)", "sum(size)")
    range_stats = aggregate(
        records, [f"{range_index(starts)} AS piece"], *agg_exprs
    ).collect()
    return [KeyRange(starts[i], *stats) for i, *stats in range_stats]
