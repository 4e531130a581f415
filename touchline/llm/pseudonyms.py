"""Format-preserving pseudonymization of PII in text.

A pseudonym depends only on the secret and the value, so the mapping is deterministic and one-to-one across
documents and runs, with no lookup table or shuffle. A pseudonym passes the same validation as its original,
and may coincide with another person's real value.
"""

import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from touchline.llm.feistel import FeistelPermutation
from touchline.llm.tasks import ship_library, slice_bounds

DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_HEX_CLASSES = (string.digits, "abcdef", "ABCDEF")
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


@cache
def _alphabet(char: str) -> str:
    """Return the same-category characters in the 128-code-point block of ``char``, or ``char`` if not alphanumeric."""
    if not char.isalnum():
        return char
    block_start = ord(char) & ~0x7F
    category = unicodedata.category(char)
    return "".join(
        c
        for c in map(chr, range(block_start, block_start + 0x80))
        if unicodedata.category(c) == category
    )


def _hex_alphabet(char: str) -> str:
    return next((chars for chars in _HEX_CLASSES if char in chars), char)


def _permute_text(
    text: str,
    shuffler: FeistelPermutation,
    tweak: str,
    alphabet: Callable[[str], str] = _alphabet,
) -> str:
    return "".join(shuffler.symbols(text, [alphabet(char) for char in text], tweak))


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_separators(chars: Iterable[str], template: str) -> str:
    """Join ``chars``, inserting the separators from ``template`` at their original positions."""
    remaining = iter(chars)
    return "".join(next(remaining) if char.isalnum() else char for char in template)


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    total = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return str(-total % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02d}"


def _pseudonymize_card(value: str, shuffler: FeistelPermutation) -> str | None:
    digits = _strip_separators(value)
    if luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_text(digits[1:-1], shuffler, f"card {digits[0]}")
    return _restore_separators(payload + luhn_check_digit(payload), value)


def _pseudonymize_iban(value: str, shuffler: FeistelPermutation) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = _strip_separators(value[4:])
    if iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_text(account, shuffler, f"iban {country}")
    return _restore_separators(
        country + iban_check_digits(country, account) + account, value
    )


def _pseudonymize_ssn(value: str, shuffler: FeistelPermutation) -> str | None:
    def is_valid_ssn(digits: Iterable[str]) -> bool:
        return (
            re.match(r"(?!000|666|9)...(?!00)..(?!0000)", "".join(digits)) is not None
        )

    if not is_valid_ssn(digits := _strip_separators(value)):
        return None
    return _restore_separators(
        shuffler.symbols(digits, [string.digits] * len(digits), "ssn", is_valid_ssn),
        value,
    )


def _pseudonymize_phone(value: str, shuffler: FeistelPermutation) -> str:
    """Permute at most the last ten digits, so a number maps the same way with or without its country code."""
    digits = _strip_separators(value)
    country_code_len = (1 if digits[0] in "17" else 2) if value.startswith("+") else 0
    prefix_len = max(country_code_len, len(digits) - 10)
    return _restore_separators(
        digits[:prefix_len] + _permute_text(digits[prefix_len:], shuffler, "phone"),
        value,
    )


def _pseudonymize_ipv4(value: str, shuffler: FeistelPermutation) -> str | None:
    octets, ranges = zip(
        *((int(octet), _OCTETS_BY_WIDTH[len(octet)]) for octet in value.split("."))
    )
    if not all(octet in allowed for octet, allowed in zip(octets, ranges)):
        return None
    return ".".join(map(str, shuffler.symbols(octets, ranges, "ipv4")))


def _pseudonymize_ipv6(value: str, shuffler: FeistelPermutation) -> str | None:
    """Permute an IPv6 address. A compressed one must omit a group and, to rule out code identifiers, have a digit."""
    if "::" in value and (value.count(":") > 7 or _strip_separators(value).isalpha()):
        return None
    return _permute_text(value, shuffler, "ipv6", _hex_alphabet)


def _pseudonymize_date(value: str, shuffler: FeistelPermutation) -> str | None:
    """Permute a date, preserving its format.

    Slash-separated dates are parsed month-first unless the first number exceeds 12. If such a date is day-first,
    the pseudonym's day also exceeds 12, so it parses the same way.
    """
    tokens = re.split(r"(\W+)", value)
    fields = tokens[::2]
    has_slashes = tokens[1] == "/"
    month_first = fields[0].isalpha() or has_slashes and int(fields[0]) <= 12
    order = "ymd" if re.match(r"\d{4}", value) else "mdy" if month_first else "dmy"
    parts = dict(zip(order, fields))
    month_names = next(
        (names for names in (_MONTHS, _SHORT_MONTHS) if parts["m"] in names), None
    )
    month = month_names.index(parts["m"]) + 1 if month_names else int(parts["m"])
    try:
        dt = date(int(parts["y"]), month, int(parts["d"]))
    except ValueError:
        return None
    if dt.toordinal() not in DAYS:
        return None

    min_day = 13 if has_slashes and order == "dmy" else 1
    permuted = shuffler.symbols(
        [dt.toordinal()],
        [DAYS],
        "date",
        lambda new: date.fromordinal(*new).day >= min_day,
    )
    dt = date.fromordinal(*permuted)
    width = 2 if len(parts["m"]) == len(parts["d"]) == 2 else 1
    parts = {
        "y": str(dt.year),
        "m": str(dt.month).zfill(width),
        "d": str(dt.day).zfill(width),
    }
    if month_names:
        parts["m"] = month_names[dt.month - 1]
    tokens[::2] = [parts[field] for field in order]
    return "".join(tokens)


def _pseudonymize_email(value: str, shuffler: FeistelPermutation) -> str:
    """Permute an email address, keeping its TLD. Domains map consistently, and the mapping ignores ASCII case."""
    lower = value.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    user, _, host = lower.partition("@")
    domain, _, tld = host.rpartition(".")
    pseudonym = f"{_permute_text(user, shuffler, f'name at {tld}')}@{_permute_text(domain, shuffler, 'domain')}.{tld}"
    return "".join(
        new.upper() if old in string.ascii_uppercase else new
        for old, new in zip(value, pseudonym)
    )


def _pseudonymize_access_key(value: str, shuffler: FeistelPermutation) -> str:
    return value[:4] + _permute_text(value[4:], shuffler, "access key")


def _pseudonymize_secret(value: str, shuffler: FeistelPermutation) -> str:
    """Permute a secret, mapping hex values to hex and non-hex values to non-hex."""

    def is_hex(chars: Iterable[str]) -> bool:
        return all(char in string.hexdigits for char in chars if char.isalnum())

    if is_hex(value):
        return _permute_text(value, shuffler, "hex secret", _hex_alphabet)
    return "".join(
        shuffler.symbols(
            value, list(map(_alphabet, value)), "secret", lambda new: not is_hex(new)
        )
    )


class PiiFormat(NamedTuple):
    """Detection and replacement rules for one PII type.

    ``pattern`` matches candidates between ``before`` and ``after``. ``rewrite`` returns None for invalid candidates.
    """

    pattern: str
    rewrite: Callable[[str, FeistelPermutation], str | None]
    before: str = r"(?<![0-9A-Za-z])(?<!\d\.)"
    after: str = r"(?![0-9A-Za-z]|\.\d)"


_MONTH = f"(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})"
_HEX = "[0-9A-Fa-f]"
_IPV6_GROUP = f"(?::{_HEX}{{1,4}})"
_SECRET_NAME = r"(?i:token|secret|password|api[_-]?key)[\"']? ?[:=] ?[\"']?"
PII_FORMATS = {
    "email": PiiFormat(
        r"(?u:[\w.%+-]{1,128}+@(?:[\w-]{1,63}+\.){1,8})[A-Za-z]{2,24}",
        _pseudonymize_email,
        r"(?u:(?<![\w.%+-]))",
        "",
    ),
    "access_key": PiiFormat(
        r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}", _pseudonymize_access_key
    ),
    "secret": PiiFormat(
        r"[\w+/-]{16,512}+", _pseudonymize_secret, _SECRET_NAME, r"(?![\w+/@-])"
    ),
    "iban": PiiFormat(
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    "ipv6": PiiFormat(
        f"{_HEX}{{1,4}}{_IPV6_GROUP}{{7}}|{_HEX}{{4}}{_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}}",
        _pseudonymize_ipv6,
    ),
    "ipv4": PiiFormat(r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    "ssn": PiiFormat(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "date": PiiFormat(
        rf"\d{{4}}(?:-\d\d-|/\d\d/)\d\d|\d\d?(?:\.\d\d?\.|/\d\d?/)\d{{4}}|(?:\d\d? {_MONTH}|{_MONTH} \d\d?,) \d{{4}}",
        _pseudonymize_date,
        after=r"(?!\.?\d)",
    ),
    "card": PiiFormat(
        r"\d{13,19}|\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    "phone": PiiFormat(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}|\+\d(?:[ -]?\d){7,14}(?![-/:]\d)",
        _pseudonymize_phone,
    ),
}
_CANDIDATE_PATTERN = re.compile(
    "|".join(
        f"{fmt.before}(?P<{kind}>{fmt.pattern}){fmt.after}"
        for kind, fmt in PII_FORMATS.items()
    ),
    re.ASCII,
)
# Candidates never span lines, and each one contains or closely follows a match of this pattern.
_PREFILTER_PATTERN = re.compile(r"[0-9@:=_]|A[KS]IA")


def rewrite(
    text: str, shuffler: FeistelPermutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Replace all valid PII values. Return the new text and the (kind, start, end) span of each replacement in it."""
    segments = []
    spans = []
    last_end = 0
    shift = 0
    position = 0
    while prefilter_match := _PREFILTER_PATTERN.search(text, position):
        position = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.end()) % (len(text) + 1)
        while match := _CANDIDATE_PATTERN.search(text, position, line_end):
            kind = match.lastgroup
            start, end = match.span(kind)
            if (pseudonym := PII_FORMATS[kind].rewrite(match[kind], shuffler)) is None:
                position = start + 1
                continue
            segments += text[last_end:start], pseudonym
            spans.append((kind, start + shift, start + shift + len(pseudonym)))
            shift += len(pseudonym) - (end - start)
            position = last_end = end
        position = line_end
    return "".join(segments) + text[last_end:], spans


def pseudonymize(
    documents: DataFrame,
    secret: bytes,
    spans: str | None = "spans",
    restore: bool = False,
) -> DataFrame:
    """Pseudonymize values in ``text`` that match :data:`PII_FORMATS`, or reverse the mapping if ``restore`` is set.

    If ``spans`` names a column, it receives the ``kind``, ``start`` and ``end`` of each replacement, as code point
    offsets into the new text. Candidates that fail checksum, range or date validation are left unchanged. Restoring
    is exact, except that a date may gain or lose a leading zero, or have its month name spelled out.

    Null and empty texts pass through with no spans. Long texts are scanned in full. Rows are processed
    independently, so duplicate rows and null ids are preserved. Other columns are preserved, but an existing column
    named by ``spans`` is overwritten. Empty input produces empty output.
    """
    if not secret:
        raise ValueError("The secret must not be empty")
    shuffler = FeistelPermutation(secret, -1 if restore else 1)

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def rewrite_udf(texts: pa.Array) -> pa.Array:
        chunks = (texts[bounds].to_pylist() for bounds in slice_bounds(texts))
        results = (
            [rewrite(text, shuffler) if text else (text, []) for text in chunk]
            for chunk in chunks
        )
        return pa.chunked_array(
            [pa.array(chunk, _RESULT_TYPE) for chunk in results], _RESULT_TYPE
        ).combine_chunks()

    ship_library(documents.sparkSession)
    result = rewrite_udf("text")
    return documents.withColumns(
        {"text": result["text"]} | ({spans: result["spans"]} if spans else {})
    )
