"""A keyed permutation of mixed-radix numbers, implemented as a Spark SQL expression.

The digits at even and odd indices form the two halves of a Feistel network. Each round leaves one
half unchanged, hashes it with the key, and adds the hash digit by digit to the other half. A round
is invertible for any hash function, so distinct inputs with the same radices never collide.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.errors import JobError
from rowferry.functions.arrays import let

_NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation determined by a secret ``key``. Set ``inverse`` to decrypt."""

    key: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not self.key:
            raise JobError("Pseudonyms need a key")

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Map an array of digits, each less than its radix, to another with the same radices.

        Each ``tweak`` selects an independent permutation.
        """
        key_digest = F.lit(hashlib.sha256(self.key.encode()).hexdigest())
        rounds, sign = (
            (range(_NUM_ROUNDS)[::-1], -1) if self.inverse else (range(_NUM_ROUNDS), 1)
        )

        def apply_rounds(moduli: Column) -> Column:
            def apply_round(state: Column, round_index: Column) -> Column:
                fixed_half = F.filter(
                    state, lambda _, index: index % 2 != round_index % 2
                )
                message = F.concat_ws(
                    "|",
                    key_digest,
                    tweak,
                    round_index,
                    F.size(state),
                    _to_csv_string(fixed_half),
                )

                def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
                    offset = sign * F.pmod(F.xxhash64(seed, index), moduli[index])
                    shifted = F.pmod(digit + offset, moduli[index]).cast("int")
                    return F.when(index % 2 == round_index % 2, shifted).otherwise(
                        digit
                    )

                return let(
                    F.sha2(message, 256),
                    lambda seed: F.transform(
                        state, lambda digit, i: shift_digit(seed, digit, i)
                    ),
                )

            return F.aggregate(
                F.lit(list(rounds)), digits.cast("array<int>"), apply_round
            )

        return let(radices, apply_rounds)


def _to_csv_string(numbers: Column) -> Column:
    return F.array_join(numbers.cast("array<string>"), ",")
