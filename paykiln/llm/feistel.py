"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network: each round shifts the digits at even or odd indices by a keyed
hash of the remaining digits. Every round is invertible, so distinct inputs never collide, and every
digit stays within its radix (Bellare, Ristenpart, Rogaway and Stegers, "Format-preserving
encryption").
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    transform,
    when,
    xxhash64,
)

NUM_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` reuses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _join_digits(digits: Column) -> Column:
    return array_join(digits.cast("array<string>"), ",")


def _feistel_round(
    context: Column, radices: Column, digits: Column, round_num: Column
) -> Column:
    unchanged_digits = F.filter(digits, lambda _, index: (index + round_num) % 2 == 1)

    def shift_digits(digest: Column) -> Column:
        def shift_digit(digit: Column, index: Column) -> Column:
            shifted = (digit + pmod(xxhash64(digest, index), radices[index])) % radices[
                index
            ]
            return when((index + round_num) % 2 == 0, shifted).otherwise(digit)

        return transform(digits, shift_digit)

    return let(
        sha2(concat_ws("|", context, round_num, _join_digits(unchanged_digits)), 384),
        shift_digits,
    )


def permute(key: Column, tweak: str, digits: Column, radices: Column) -> Column:
    """Apply the permutation selected by ``key`` and ``tweak`` to an array of digits.

    Each digit must be less than its radix.
    """

    def apply_rounds(radices: Column) -> Column:
        context = concat_ws("|", key, lit(tweak), _join_digits(radices))
        return aggregate(
            sequence(lit(1), lit(NUM_ROUNDS)),
            digits.cast("array<bigint>"),
            lambda state, round_num: _feistel_round(context, radices, state, round_num),
        )

    return let(radices, apply_rounds)
