"""Repeatable random draws.

A draw depends only on the values it is made from, never on partitioning or row order, so a retried
task or a later run makes the same choices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    get,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 42


def portable_uniform_hash(key: Column, salt: str) -> Column:
    """A number in [0, 1) that any system can recompute: MD5(key + salt), first 32 bits, over 2^32."""
    digest = md5(concat(key, lit(salt)))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32


def seeded_uniform_hash(
    columns: Sequence[str | Column], seed: int = DEFAULT_SEED
) -> Column:
    """A number in [0, 1) from a fast hash of the columns; equal values give equal draws."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2**53


def weighted_choice(draw: Column, weights: Mapping[str, float]) -> Column:
    """The name whose stretch of [0, 1) holds the draw. Stretches follow the mapping's order."""
    exact = [Decimal(str(weight)) for weight in weights.values()]
    if not exact or min(exact) < 0 or sum(exact) == 0:
        raise ValueError("weights must be non-negative and not all zero")
    *inner_ends, _ = (float(end / sum(exact)) for end in accumulate(exact))
    return get(
        lit(list(weights)),
        sum(((draw >= end).cast("int") for end in inner_ends), lit(0)),
    )
