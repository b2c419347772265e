"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

This is an alternating Feistel network with digit-wise addition (Bellare, Rogaway and Spies, "The FFX
Mode of Operation for Format-Preserving Encryption", 2010). Rounds alternate between the digits at
even and odd positions, shifting one half by a keyed hash of the other. Every digit stays within its
radix, so the format is preserved and no cycle walking is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    contains,
    conv,
    length,
    lit,
    pmod,
    position,
    sha2,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillstream.llm.expressions import bind

NUM_ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    """A Feistel permutation determined by ``key``. Set ``inverse`` to reverse it."""

    key: Column
    inverse: bool = False

    def tweaked(self, tweak: Column) -> "Feistel":
        """Derive an independent permutation from the same key and a tweak."""
        return replace(self, key=concat_ws("|", self.key, tweak))

    def digits(self, digits: Column, radices: Column) -> Column:
        """Permute an array of digits, each of which must be less than the radix at its position."""
        rounds = lit(sorted(range(NUM_ROUNDS), reverse=self.inverse))
        initial_state = digits.cast("array<long>")
        return bind(
            radices,
            lambda bound_radices: aggregate(
                rounds, initial_state, partial(self._turn, bound_radices)
            ),
        )

    def characters(self, text: Column, alphabets: Sequence[str]) -> Column:
        """Permute a string, keeping each character within its alphabet. Characters in no alphabet are unchanged."""

        def encode_char(char: Column) -> Column:
            alphabet_matches = (
                when(contains(lit(alphabet), char), alphabet) for alphabet in alphabets
            )
            alphabet = coalesce(*alphabet_matches, char)
            return struct(
                alphabet.alias("alphabet"),
                (position(char, alphabet) - 1).alias("digit"),
            )

        def decode_digit(alphabet: Column, digit: Column) -> Column:
            return substring(alphabet, digit.cast("int") + 1, lit(1))

        def permute(encoded: Column) -> Column:
            radices = transform(encoded["alphabet"], lambda alphabet: length(alphabet))
            return array_join(
                zip_with(
                    encoded["alphabet"],
                    self.digits(encoded["digit"], radices),
                    decode_digit,
                ),
                "",
            )

        return bind(transform(split(text, ""), encode_char), permute)

    def _turn(self, radices: Column, state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, pos: (pos + round_index) % 2 == 1).cast(
            "array<string>"
        )
        seed = sha2(
            concat_ws(
                "|",
                self.key,
                round_index.cast("string"),
                radices.cast("array<string>"),
                fixed_half,
            ),
            256,
        )

        def shift_digit(digit: Column, pos: Column, seed: Column) -> Column:
            digest = sha2(concat(seed, pos.cast("string")), 256)
            shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
            shifted = pmod(
                digit - shift if self.inverse else digit + shift, radices[pos]
            )
            return when((pos + round_index) % 2 == 0, shifted).otherwise(digit)

        return bind(
            seed,
            lambda seed: transform(
                state, lambda digit, pos: shift_digit(digit, pos, seed)
            ),
        )
