"""List decoding of the binary Golay code, using a broadcast join with a small lookup table.

The code is perfect: each 23-bit word lies within Hamming distance 3 of exactly one of its 4,096 codewords. So if two
words differ in at most e bits, the codeword nearest to one is within 3 + e bits of the other. A codeword's index is
its upper 12 bits. The error patterns that turn a word into a codeword depend only on the word's 11-bit syndrome.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations
from operator import xor

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from plumbline.session import small_frame

LENGTH = 23
CHECK_BITS = 11
COVERING_RADIUS = 3
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def syndrome(word: int) -> int:
    """Return the remainder of ``word`` divided by the generator polynomial, which is zero for a codeword."""
    for shift in reversed(range(LENGTH - CHECK_BITS)):
        if word >> (shift + CHECK_BITS) & 1:
            word ^= GENERATOR << shift
    return word


def build_syndrome_table(extra_radius: int) -> list[list[int]]:
    """List the index bits of each syndrome's error patterns, by ascending Hamming weight up to 3 + ``extra_radius``."""
    bit_syndromes = [syndrome(1 << bit) for bit in range(LENGTH)]
    table: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(COVERING_RADIUS + extra_radius + 1):
        for bits in combinations(range(LENGTH), weight):
            table[reduce(xor, (bit_syndromes[bit] for bit in bits), 0)].append(
                sum(1 << bit for bit in bits) >> CHECK_BITS
            )
    return table


def with_nearby_codewords(
    df: DataFrame, word_cols: Mapping[str, str], extra_radius: int
) -> DataFrame:
    """Add columns with the indices of all codewords within 3 + ``extra_radius`` bits of each word, nearest first.

    ``word_cols`` maps output column names to input columns. The broadcast table has 2,048 rows, one per syndrome.
    """
    syndrome_df = small_frame(
        df.sparkSession,
        enumerate(build_syndrome_table(extra_radius)),
        "syndrome int, errors array<int>",
    )
    parity_masks = [
        sum((syndrome(1 << bit) >> i & 1) << bit for bit in range(LENGTH))
        for i in range(CHECK_BITS)
    ]
    for output_col, word_col in word_cols.items():
        syndrome_expr = " | ".join(
            f"shiftleft(bit_count({word_col} & {mask}) & 1, {i})"
            for i, mask in enumerate(parity_masks)
        )
        indices_expr = f"transform(errors, error -> shiftright({word_col}, {CHECK_BITS}) ^ error) AS {output_col}"
        joined_df = df.withColumn("syndrome", expr(syndrome_expr)).join(
            broadcast(syndrome_df), "syndrome", "left"
        )
        df = joined_df.selectExpr(*df.columns, indices_expr)
    return df
