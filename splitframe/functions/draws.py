"""Deterministic random draws.

A draw is a hash of a seed, a namespace and the unit's ID. A unit's draws are therefore stable across
retries, repartitioning and new data, and draws in different namespaces are independent.
"""

import string
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    floor,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from splitframe.errors import InputError
from splitframe.functions.dates import compact_time

DEFAULT_SEED = 2025

_ALPHANUMERICS = string.digits + string.ascii_letters
_HALF_TOKEN_LENGTH = 5
_HALF_TOKEN_SPACE = len(_ALPHANUMERICS) ** _HALF_TOKEN_LENGTH
_FEISTEL_ROUNDS = 4


def random_key(seed: int, namespace: str, *id_cols: Column) -> Column:
    """Return a pseudorandom bigint per unit. IDs are hashed as strings, so their column type does not matter."""
    return xxhash64(
        lit(f"{seed}:{namespace}"), *(id_col.cast("string") for id_col in id_cols)
    )


def uniform(seed: int, namespace: str, *id_cols: Column) -> Column:
    """Return a pseudorandom double in [0, 1) per unit."""
    return shiftrightunsigned(random_key(seed, namespace, *id_cols), 11) / float(2**53)


def require_valid_weights(weights: Mapping[str, float]) -> None:
    """Raise ``InputError`` unless the weights are non-negative and have a positive sum."""
    if sum(weights.values()) <= 0 or min(weights.values()) < 0:
        raise InputError(
            f"Weights must not be negative or all zero; got {dict(weights)}."
        )


def weighted_label(draw: Column, weights: Mapping[str, float]) -> Column:
    """Map a uniform draw to a label, with probability proportional to the label's weight."""
    require_valid_weights(weights)
    bounds = list(accumulate(weights.values()))
    choices = (
        when(draw < bound / bounds[-1], label) for label, bound in zip(weights, bounds)
    )
    return coalesce(*choices)


def _encode_base62(value: Column) -> list[Column]:
    base = len(_ALPHANUMERICS)
    digits = (floor(value / base**power) % base for power in range(_HALF_TOKEN_LENGTH))
    return [
        substring(lit(_ALPHANUMERICS), (digit + 1).cast("int"), 1) for digit in digits
    ]


def random_token(seed: int, unit_id: Column) -> Column:
    """Generate a pseudorandom ten-character alphanumeric token from an integer ID.

    A plain hash would occasionally collide across billions of visits. This uses a seeded Feistel
    permutation instead, so two IDs share a token only if they differ by a multiple of 62^10.
    """
    index = pmod(unit_id.cast("bigint"), lit(_HALF_TOKEN_SPACE**2))
    modulus = lit(_HALF_TOKEN_SPACE)

    def feistel_round(halves: Column, round_number: Column) -> Column:
        round_hash = pmod(
            xxhash64(lit(f"{seed}:token"), round_number, halves[1]), modulus
        )
        return array(halves[1], (halves[0] + round_hash) % modulus)

    return aggregate(
        sequence(lit(1), lit(_FEISTEL_ROUNDS)),
        array(call_function("div", index, modulus), index % modulus),
        feistel_round,
        lambda halves: concat(*_encode_base62(halves[0]), *_encode_base62(halves[1])),
    )


def make_session_id(
    start_time: Column, unit_id: Column, seed: int = DEFAULT_SEED
) -> Column:
    """Build a session ID from the start time as ``yyyyMMddHHmmss``, a hyphen and a random token."""
    return concat(compact_time(start_time), lit("-"), random_token(seed, unit_id))
