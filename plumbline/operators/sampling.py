"""Exact-size sampling and train/test splits.

Rows are selected by a hash of their unique key and the seed, so results are deterministic regardless of
row order, partitioning or task retries.
"""

from __future__ import annotations

import random
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import ceil, floor, log
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from plumbline.functions.draws import seeded_hash, seeded_randint
from plumbline.functions.literals import (
    is_in,
    literal,
    numeric_array_literal,
    map_values,
)
from plumbline.functions.numbers import log_scale_bin
from plumbline.operators.grouping import aggregate, union_all
from plumbline.operators.ordering import EXACT_TYPE, running_totals
from plumbline.session import shuffle_partitions, small_frame

BUCKET_DIGITS = 3
MAX_BORDER_ROWS = 50_000

_DRAW_DIGITS = 32


class _Bucket(NamedTuple):
    """A bucket of ``size`` rows whose hexadecimal hash has the prefix ``digits``."""

    digits: str
    size: int


def _count_buckets(
    hashed: DataFrame, prefix_length: int
) -> dict[object, list[_Bucket]]:
    counts = aggregate(
        hashed,
        ["_stratum", f"left(_draw, {prefix_length}) AS digits"],
        "count(*) AS size",
    ).toArrow()
    buckets = {}
    for row in counts.sort_by("digits").to_pylist():
        buckets.setdefault(row["_stratum"], []).append(
            _Bucket(row["digits"], row["size"])
        )
    return buckets


def _filter_to_buckets(
    hashed: DataFrame, buckets: Mapping[object, _Bucket]
) -> DataFrame:
    prefix_expr = map_values(
        "_stratum", {stratum: bucket.digits for stratum, bucket in buckets.items()}
    )
    return hashed.filter(f"startswith(_draw, {prefix_expr})")


def _find_boundary_buckets(
    hashed: DataFrame,
    buckets: Mapping[object, list[_Bucket]],
    sample_sizes: Mapping[object, int],
) -> tuple[dict[object, _Bucket], dict[object, int]]:
    """Find a small bucket containing each stratum's cutoff hash, and the cutoff's rank within that bucket.

    The cutoff is the n-th smallest hash, where n is the stratum's sample size. Each pass recounts only the
    boundary buckets using a longer hash prefix, so no input rows are shuffled.
    """
    boundaries, ranks = {}, dict(sample_sizes)
    while True:
        for stratum in sample_sizes.keys() & buckets.keys():
            cumulative_counts = list(
                accumulate(bucket.size for bucket in buckets[stratum])
            )
            index = bisect_left(cumulative_counts, ranks[stratum])
            boundaries[stratum] = buckets[stratum][index]
            ranks[stratum] -= cumulative_counts[index] - boundaries[stratum].size
        oversized = {
            stratum: bucket
            for stratum, bucket in boundaries.items()
            if bucket.size > MAX_BORDER_ROWS
        }
        if not oversized:
            return boundaries, ranks
        prefix_length = max(len(bucket.digits) for bucket in oversized.values())
        if prefix_length == _DRAW_DIGITS:
            raise ValueError("Rows can only be drawn by a unique key.")
        buckets = _count_buckets(
            _filter_to_buckets(hashed, oversized), prefix_length + BUCKET_DIGITS
        )


def stratified_split(
    rows: DataFrame,
    key: str,
    label: str,
    classes: Sequence[object],
    test_fraction: Fraction,
    seed: int,
) -> DataFrame:
    """Filter to the given classes and add a ``split`` column of 'test' or 'train'.

    Exactly ``test_fraction`` of each class, rounded half up, goes to the test set, smallest hashes first.
    Only each class's cutoff hash is looked up; the split itself is a comparison during the scan.
    """
    eligible = rows.filter(is_in(label, classes))
    hashed = eligible.selectExpr(
        f"{label} AS _stratum", f"{seeded_hash(key, seed)} AS _draw"
    )
    buckets = _count_buckets(hashed, BUCKET_DIGITS)
    sizes = {
        stratum: sum(bucket.size for bucket in stratum_buckets)
        for stratum, stratum_buckets in buckets.items()
    }
    test_sizes = {
        stratum: count
        for stratum, size in sizes.items()
        if (count := floor(size * test_fraction + Fraction(1, 2)))
    }
    if not test_sizes:
        return eligible.selectExpr("*", "'train' AS split")
    boundaries, ranks = _find_boundary_buckets(hashed, buckets, test_sizes)
    boundary_rows = _filter_to_buckets(hashed, boundaries).collect()
    cutoffs = {
        stratum: sorted(h for s, h in boundary_rows if s == stratum)[ranks[stratum] - 1]
        for stratum in test_sizes
    }
    return eligible.selectExpr(
        "*",
        f"IF({seeded_hash(key, seed)} <= {map_values(label, cutoffs)}, 'test', 'train') AS split",
    )


class Population:
    """Uniform sampler that orders the rows of a table by a seeded hash."""

    def __init__(self, rows: DataFrame, key: str, seed: int):
        self.rows, self.key, self.seed = rows, key, seed
        self._drawn = rows.selectExpr(
            "*", "0 AS _stratum", f"{seeded_hash(key, f'sample {seed}')} AS _draw"
        )
        self._digits = max(
            BUCKET_DIGITS, ceil(log(2 * shuffle_partitions(rows.sparkSession), 16))
        )

    @cached_property
    def _buckets(self) -> list[_Bucket]:
        """Row counts by hash prefix, with the prefix long enough for at least two buckets per shuffle partition."""
        return _count_buckets(self._drawn, self._digits).get(0, [])

    @property
    def size(self) -> int:
        return sum(bucket.size for bucket in self._buckets)

    def without_replacement(self, count: int) -> DataFrame:
        """Sample ``count`` distinct rows, or all rows if there are fewer, numbered by ``draw_no``.

        Rows past the boundary bucket are filtered out during the scan. The rest are numbered per bucket.
        """
        count = min(count, self.size)
        if count <= 0:
            return self.rows.selectExpr("0L AS draw_no", "*").filter("FALSE")
        candidates = self._drawn
        if count < self.size:
            cutoff_prefix = _find_boundary_buckets(
                self._drawn, {0: self._buckets}, {0: count}
            )[0][0].digits
            candidates = candidates.filter(
                f"left(_draw, {len(cutoff_prefix)}) <= '{cutoff_prefix}'"
            )
        sizes = {int(bucket.digits, 16): bucket.size for bucket in self._buckets}
        offsets = numeric_array_literal(
            accumulate((sizes.get(i, 0) for i in range(max(sizes))), initial=0)
        )
        bucketed = candidates.selectExpr(
            "*", f"int(conv(left(_draw, {self._digits}), 16, 10)) AS _bucket"
        )
        draw_no_expr = f"{offsets}[_bucket] + row_number() OVER (PARTITION BY _bucket ORDER BY _draw, {self.key})"
        return bucketed.selectExpr(
            f"{draw_no_expr} AS draw_no", *self.rows.columns
        ).filter(f"draw_no <= {count}")

    def with_replacement(self, designs: Mapping[str, int]) -> DataFrame:
        """Sample exactly the requested number of rows per ``design`` with replacement, numbered by ``draw_no``."""
        position_expr = seeded_randint("design, draw_no", self.seed, max(self.size, 1))
        draws = union_all(
            self.rows.sparkSession.range(1, count + 1).selectExpr(
                f"{literal(name)} AS design", "id AS draw_no"
            )
            for name, count in designs.items()
        ).selectExpr("*", f"{position_expr} + 1 AS _position")
        indexed = self.without_replacement(self.size).withColumnRenamed(
            "draw_no", "_position"
        )
        return draws.join(indexed, "_position").drop("_position")

    def replicates(self, sample_sizes: Sequence[int], num_replicates: int) -> DataFrame:
        """Draw ``num_replicates`` independent small samples of each ``sample_size``, each without replacement.

        Indices are sampled from the full population. Since the row at any index is random anyway, the
        few distinct sampled indices are remapped to the first rows in hash order.
        """
        rng = random.Random(self.seed)
        draw_no_by_index = {}
        assignments = []
        for size in (size for size in sample_sizes if size <= self.size):
            for replicate_no in range(1, num_replicates + 1):
                for index in rng.sample(range(self.size), size):
                    assignments.append(
                        (
                            size,
                            replicate_no,
                            draw_no_by_index.setdefault(
                                index, len(draw_no_by_index) + 1
                            ),
                        )
                    )
        draws = small_frame(
            self.rows.sparkSession,
            assignments,
            "sample_size int, replicate_no int, draw_no bigint",
        )
        return (
            self.without_replacement(len(draw_no_by_index))
            .join(broadcast(draws), "draw_no")
            .drop("draw_no")
        )


class WeightedPopulation:
    """Sampler with probabilities proportional to the ``weight`` column, which must be finite."""

    def __init__(self, rows: DataFrame, weight: str):
        self.rows, self.weight = rows, weight

    @cached_property
    def _cells(self) -> list[Row]:
        """Count, sum, min and max of the weights per log-scale bin, in descending weight order."""
        weights = self.rows.selectExpr(f"greatest(double({self.weight}), 0) AS weight")
        agg_exprs = (
            "count(*) AS size",
            "sum(weight) AS total",
            "min(weight) AS low",
            "max(weight) AS high",
        )
        bins = aggregate(weights, [log_scale_bin("weight")], *agg_exprs).collect()
        return sorted(bins, key=lambda weight_bin: weight_bin.low, reverse=True)

    @property
    def size(self) -> int:
        return sum(weight_bin.size for weight_bin in self._cells)

    @property
    def drawable(self) -> int:
        """The number of rows with a positive weight, which is the maximum sample size."""
        return sum(weight_bin.size for weight_bin in self._cells if weight_bin.low > 0)

    def probability(self, sample_size: int) -> str:
        """Return SQL for the inclusion probability ``min(1, factor * weight)``, which sums to ``sample_size``.

        Capping the k largest weights gives the factor (sample_size - k) / (remaining weight), and the correct
        factor is the maximum over k. The weight histogram gives it directly unless the cap falls inside a bin.
        """
        if self.drawable <= sample_size:
            return f"IF({self.weight} > 0, 1D, 0D)"
        bins = [weight_bin for weight_bin in self._cells if weight_bin.low > 0]
        capped_counts = accumulate((weight_bin.size for weight_bin in bins), initial=0)
        remaining_weights = reversed(
            list(accumulate(weight_bin.total for weight_bin in reversed(bins)))
        )
        factor = max(
            (sample_size - count) / total
            for count, total in zip(capped_counts, remaining_weights)
        )
        if any(
            weight_bin.low * factor < 1 < weight_bin.high * factor
            for weight_bin in bins
        ):
            factor = self._settle(factor, sample_size)
        return f"least(1D, {literal(factor)} * greatest(double({self.weight}), 0))"

    def _settle(self, factor: float, sample_size: int) -> float:
        """Refine ``factor`` by redistributing excess probability from capped rows until no more reach the cap."""
        previous_count = -1
        while True:
            is_capped = f"{literal(factor)} * {self.weight} >= 1"
            uncapped_weight = f"IF({is_capped}, 0D, greatest({self.weight}, 0))"
            count, remaining_weight = self.rows.selectExpr(
                f"count_if({is_capped})", f"sum({uncapped_weight})"
            ).first()
            if count <= previous_count:
                return factor
            previous_count = count
            factor = max(factor, (sample_size - count) / remaining_weight)

    def inclusion_probabilities(self, designs: Mapping[str, int]) -> DataFrame:
        """Return each row with its inclusion ``probability`` per ``design``. ``designs`` maps names to sample sizes."""
        stack_args = ", ".join(
            f"{literal(name)}, {self.probability(count)}"
            for name, count in designs.items()
        )
        return self.rows.selectExpr(
            "*", f"stack({len(designs)}, {stack_args}) AS (design, probability)"
        )

    def systematic(
        self, designs: Mapping[str, int], order: Sequence[str], seed: int
    ) -> DataFrame:
        """Draw a systematic sample (Madow, 1949) for each design, using the unique sort key ``order``.

        Draw j selects the row where the cumulative probability reaches ``start_point + j - 1``. The sums use
        exact decimals, so rounding cannot drop or duplicate a draw, regardless of table size.
        """
        probability_exprs = (
            f"{self.probability(count)} AS _chance{n}"
            for n, count in enumerate(designs.values())
        )
        eligible = self.rows.filter(f"{self.weight} > 0").selectExpr(
            "*", *probability_exprs
        )
        cumulative, totals = running_totals(
            eligible, order, {f"_total{n}": f"_chance{n}" for n in range(len(designs))}
        )
        draw_exprs = []
        for n, name in enumerate(designs):
            start = _random_start(f"{seed} {name}", totals[f"_total{n}"])
            offset_expr = f"_total{n} - {literal(start)}"
            draw_exprs.append(
                f"struct({literal(name)} AS design, bigint(floor({offset_expr})) + 1 AS draw_no,"
                f" {literal(float(start))} AS start_point, _chance{n} AS probability,"
                f" floor({offset_expr}) > floor({offset_expr} - CAST(_chance{n} AS {EXACT_TYPE})) AS _drawn)"
            )
        candidates = cumulative.selectExpr(
            *self.rows.columns, f"inline(array({', '.join(draw_exprs)}))"
        )
        return candidates.filter("_drawn").drop("_drawn")


def _random_start(seed: str, total: Decimal) -> Decimal:
    """Return a random start in (0, 1), clamped to allow for the rounding error in the near-integer ``total``."""
    margin = abs(total - round(total)) + Decimal("1e-12")
    start = Decimal(random.Random(seed).random())
    return min(max(start, margin), 1 - margin).quantize(Decimal("1e-15"))
