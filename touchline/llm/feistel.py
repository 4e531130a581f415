"""Keyed, format-preserving permutations using a Feistel network with cycle walking."""

import hashlib
import math
from collections.abc import Callable, Sequence

_FEISTEL_ROUNDS = 10


class FeistelPermutation:
    """Shifts a value ``step`` positions along a keyed cycle over all values of its format.

    The cycle orders values by their Feistel ciphertext, so unlike plain encryption, a single step never maps a
    value to itself. A step of -1 inverts a step of 1.
    """

    def __init__(self, secret: bytes, step: int = 1) -> None:
        self._key = hashlib.sha256(secret).digest()
        self._step = step

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Map ``value`` to another integer in ``range(domain_size)``. Each ``tweak`` selects its own cycle."""
        modulus = math.isqrt(domain_size - 1) + 1
        num_bytes = modulus.bit_length() // 8 + 8
        keyed_hash = hashlib.shake_256(self._key + f"{tweak}:{domain_size:x}:".encode())

        def round_function(round_idx: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(bytes([round_idx]) + half.to_bytes(num_bytes))
            return int.from_bytes(state.digest(num_bytes))

        def apply_network(value: int, rounds: Sequence[int], sign: int) -> int:
            # Cycle walking: the network permutes a slightly larger square domain, so repeat until the value is in range.
            while True:
                halves = list(divmod(value, modulus))
                for i in rounds:
                    halves[i % 2] = (
                        halves[i % 2] + sign * round_function(i, halves[1 - i % 2])
                    ) % modulus
                if (value := halves[0] * modulus + halves[1]) < domain_size:
                    return value

        ciphertext = apply_network(value, range(_FEISTEL_ROUNDS), 1)
        return apply_network(
            (ciphertext + self._step) % domain_size, range(_FEISTEL_ROUNDS)[::-1], -1
        )

    def symbols(
        self,
        symbols: Sequence,
        alphabets: Sequence[Sequence],
        tweak: str,
        is_valid: Callable[[list], bool] | None = None,
    ) -> list:
        """Map ``symbols`` to another sequence, drawing each position from its own alphabet.

        If the input satisfies ``is_valid``, so does the output.
        """
        value, domain_size = 0, 1
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value + domain_size * alphabet.index(symbol)
            domain_size = domain_size * len(alphabet)
        while True:
            value = remaining = self.number(value, domain_size, tweak)
            permuted = []
            for alphabet in alphabets:
                remaining, index = divmod(remaining, len(alphabet))
                permuted.append(alphabet[index])
            if is_valid is None or is_valid(permuted):
                return permuted
