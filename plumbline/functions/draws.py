"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand()``, they are unaffected by row order, partitioning and task retries.
"""

from __future__ import annotations

from plumbline.functions.literals import literal


def seeded_hash(key: str, seed: int | str) -> str:
    """Return the MD5 hex digest of ``<key>|<seed>``. Sorting by it gives a reproducible random order."""
    return f"md5(concat(string({key}), {literal(f'|{seed}')}))"


def seeded_randint(key: str, seed: int | str, upper_bound: int) -> str:
    """Return a uniformly distributed integer in [0, ``upper_bound``)."""
    return f"pmod(xxhash64({literal(str(seed))}, {key}), {literal(upper_bound)})"


def seeded_uniform(key: str, seed: int | str) -> str:
    """Return a uniformly distributed double in [0, 1)."""
    return f"({seeded_randint(key, seed, 2**53)} / {literal(2.0**53)})"
