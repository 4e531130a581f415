"""Identifiers that are stable across seasons, unlike the feed's IDs, which reset each season."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, when

NAME_HASH_MODULUS = 10**8

# Maps the code of each club promoted for 2022/23 to the code of its counterpart promoted for 2023/24.
PROMOTED_CLUB_SUCCESSORS = {91: 90, 54: 102, 17: 49}

_DIGEST_DIGITS = 64
_WORD_DIGITS = 8


def full_name() -> Column:
    """Concatenate ``first_name`` and ``second_name`` without a separator; return null if either is null."""
    return concat("first_name", "second_name")


def name_hash(
    first_name: str = "first_name", second_name: str = "second_name"
) -> Column:
    """Return the SHA-256 digest of the full name as an integer modulo 10^8, or null if either name is null.

    No SQL numeric type can hold 256 bits, so each 32-bit word is weighted by its place value modulo 10^8.
    Do not use the hash as a key: players with the same name share a hash, and different names can collide.
    """
    digest_sql = f"sha2(concat(`{first_name}`, `{second_name}`), 256)"
    terms = []
    for offset in range(0, _DIGEST_DIGITS, _WORD_DIGITS):
        word_sql = (
            f"bigint(conv(substr({digest_sql}, {offset + 1}, {_WORD_DIGITS}), 16, 10))"
        )
        place_value = pow(16, _DIGEST_DIGITS - offset - _WORD_DIGITS, NAME_HASH_MODULUS)
        terms.append(f"{word_sql} * {place_value}")
    return expr(" + ".join(terms)) % NAME_HASH_MODULUS


def effective_team_id(
    team_code: str = "team_code",
    successors: Mapping[int, int] = PROMOTED_CLUB_SUCCESSORS,
) -> Column:
    """Map each promoted club's code to that of its next-season counterpart, leaving other codes unchanged."""
    code = col(team_code)
    return coalesce(
        *[
            when(code == old_code, new_code)
            for old_code, new_code in successors.items()
        ],
        code,
    )
