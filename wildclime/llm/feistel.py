"""Format-preserving encryption of symbol sequences, implemented as a column expression."""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from wildclime.llm.frames import bind

ROUNDS = 10
# Each round consumes four of a digest's 128 hex digits for every other symbol.
_SYMBOLS_PER_DIGEST = 64
_BLOCK_BYTES = 128


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating mixed-radix Feistel network with HMAC-SHA-512 as the round function.

    The symbols at even and odd indices form the two halves. Each round shifts one half by amounts
    derived from the other, so it is invertible given the key. Each ``tweak`` selects an
    independent permutation.
    """

    key: bytes = field(repr=False)
    tweak: str
    inverse: bool = False

    def permute(
        self, symbols: Column, radices: Column, context: Column | None = None
    ) -> Column:
        """Encrypt or decrypt an integer array of any length, keeping each value in ``[0, radix)``.

        ``context`` acts as an additional tweak.
        """
        rounds, sign = (range(ROUNDS)[::-1], -1) if self.inverse else (range(ROUNDS), 1)
        tweak = (
            F.lit(self.tweak)
            if context is None
            else F.concat(F.lit(self.tweak), context)
        )

        def apply_round(state: Column, round_index: Column, moduli: Column) -> Column:
            def shift(symbol: Column, i: Column, digests: Column) -> Column:
                digest = digests[F.floor(i / _SYMBOLS_PER_DIGEST)]
                offset = i % _SYMBOLS_PER_DIGEST
                digits = F.substring(digest, 2 * (offset - i % 2) + 1, 4)
                shifted = F.pmod(
                    symbol + sign * F.conv(digits, 16, 10).cast("int"), moduli[i]
                )
                return F.when(i % 2 == round_index % 2, shifted).otherwise(symbol)

            def expand_digest(seed: Column) -> Column:
                counters = F.sequence(
                    F.lit(0), F.floor(F.size(state) / _SYMBOLS_PER_DIGEST)
                )
                return F.transform(
                    counters,
                    lambda n: F.when(
                        n > 0, self._hmac(F.concat_ws("", seed, n))
                    ).otherwise(seed),
                )

            other_half = F.filter(state, lambda _, i: i % 2 != round_index % 2)
            round_input = F.concat(F.array(round_index), moduli, other_half).cast(
                "array<string>"
            )
            return bind(
                bind(self._hmac(F.concat_ws(",", tweak, round_input)), expand_digest),
                lambda digests: F.transform(
                    state, lambda symbol, i: shift(symbol, i, digests)
                ),
            )

        return bind(
            radices,
            lambda moduli: F.aggregate(
                F.sequence(F.lit(rounds[0]), F.lit(rounds[-1])),
                symbols.cast("array<int>"),
                lambda state, round_index: apply_round(state, round_index, moduli),
            ),
        )

    def _hmac(self, message: Column) -> Column:
        padded_key = hashlib.sha512(self.key).digest().ljust(_BLOCK_BYTES, b"\0")
        inner, outer = (
            F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
        )
        digest = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 512))
        return F.sha2(F.concat(outer, digest), 512)
