"""Format-preserving pseudonymization of PII, using only native Spark expressions.

Each value is matched by a regex, validated, and parsed into a list of *symbols*, each restricted to
the range that its position in the format allows. A keyed Feistel network permutes these lists: each
round adds a keyed hash of the odd symbols to the even ones, or vice versa, modulo their ranges. The
result is formatted with the original separators and recomputed check digits.

A pseudonym is therefore a valid value in the same format. Equal values get the same pseudonym
across documents and notations, distinct values never collide, and no mapping table is stored or
shuffled. Anyone with the key can reverse it. This is pseudonymization, not anonymization: names and
postal addresses are left unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.documents import let

_FEISTEL_ROUNDS = 10

# The 73,049 days from 1900 through 2099 are encoded as two symbols with these range sizes.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RANGES = (17, 4297)

# Supported IBAN country codes, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|LU",
    21: "CH",
    22: "DE|GB|IE",
    24: "CZ|ES|SE",
    25: "PT",
    27: "FR|GR|IT",
    28: "HU|PL",
}

# A match must not be part of a longer word or dotted number, but a time may follow a date.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9]\.(?=[0-9]))"
_RIGHT_BOUNDARY = r"(?:(?=T[0-9]{2}:)|(?![0-9A-Za-z])(?!(?<=[0-9])\.[0-9]))"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


@dataclass(frozen=True)
class _PiiFormat:
    """Rules to match one kind of PII, validate it, parse it into symbols and format the result."""

    kind: str
    pattern: str
    symbols: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda _: F.lit(True)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace the PII in ``text`` with pseudonyms derived from a secret key.

    Covers payment cards (Luhn), IBANs (mod 97), social security numbers, phone numbers, IPv4
    addresses, dates from 1900 to 2099, and the local part of email addresses. Values that fail
    validation are left unchanged. A key derived from ``key`` appears in the query plan, so protect
    the event logs as carefully as the key itself.

    Returns all rows and columns, plus ``replaced``, which lists the kind of each replaced value in
    order and overwrites any existing column of that name. Each row is processed independently,
    deterministically and in full: null and empty texts are unchanged, duplicate rows are preserved,
    and empty input produces empty output.
    """
    return _replace_pii(docs, partial(_permute, key, range(_FEISTEL_ROUNDS), 1))


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key."""
    return _replace_pii(docs, partial(_permute, key, range(_FEISTEL_ROUNDS)[::-1], -1))


def _replace_pii(
    docs: DataFrame, permute: Callable[[Column, Column], Column]
) -> DataFrame:
    pii_pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in _PII_FORMATS)}){_RIGHT_BOUNDARY}"
    text = F.col("text")

    def apply_replacements(replacements: Column) -> Column:
        return F.struct(
            F.when(
                F.size(replacements) > 0,
                _replace_matches(text, pii_pattern, replacements["text"]),
            )
            .otherwise(text)
            .alias("text"),
            F.array_compact(replacements["kind"]).alias("replaced"),
        )

    matches = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pii_pattern), 0)
    )
    replacements = F.transform(
        F.coalesce(matches, F.array()), lambda match: _build_replacement(match, permute)
    )
    rows = docs.select(
        F.struct("*").alias("row"), let(replacements, apply_replacements).alias("new")
    )
    row = F.col("row").withField("text", F.col("new.text"))
    row = row.withField("replaced", F.col("new.replaced"))
    return rows.select(row.alias("row")).select("row.*")


def _build_replacement(
    match: Column, permute: Callable[[Column, Column], Column]
) -> Column:
    """Return a match's ``kind`` and replacement ``text``, or null and the original text if invalid."""
    matched_format_index = F.coalesce(
        *(
            F.when(
                match.rlike(rf"\A(?:{fmt.pattern})\z"),
                F.when(fmt.is_valid(match), format_index),
            )
            for format_index, fmt in enumerate(_PII_FORMATS)
        )
    )

    def replace(format_index: Column) -> Column:
        def dispatch_by_format(build_expr: Callable[[_PiiFormat], Column]) -> Column:
            cases = (
                F.when(format_index == n, build_expr(fmt))
                for n, fmt in enumerate(_PII_FORMATS)
            )
            return F.coalesce(*cases)

        kind = dispatch_by_format(lambda fmt: F.lit(fmt.kind))
        permuted_values = let(
            dispatch_by_format(lambda fmt: fmt.symbols(match)), partial(permute, kind)
        )
        pseudonym = let(
            permuted_values,
            lambda new_values: dispatch_by_format(
                lambda fmt: fmt.write(match, new_values)
            ),
        )
        return F.struct(kind.alias("kind"), F.coalesce(pseudonym, match).alias("text"))

    return let(matched_format_index, replace)


def _permute(
    key: str, rounds: range, sign: int, kind: Column, symbols: Column
) -> Column:
    """Return the symbol values after the Feistel rounds. ``sign`` is 1 to encrypt, -1 to decrypt."""
    if not key:
        raise ValueError("the key must not be empty")
    derived_key = F.lit(hashlib.sha256(key.encode()).hexdigest())

    def feistel_round(state: Column, round_index: Column) -> Column:
        other_half = F.filter(state, lambda _, i: (i + round_index) % 2 == 1)
        message = [
            kind,
            symbols["size"].cast("string"),
            round_index,
            other_half.cast("string"),
        ]

        def shift_symbol(digest: Column, value: Column, i: Column) -> Column:
            offset = F.conv(
                F.substring(F.sha2(F.concat_ws("/", digest, i), 256), 1, 12), 16, 10
            )
            shifted = F.pmod(
                value + sign * offset.cast("long"), symbols[i]["size"]
            ).cast("int")
            return F.when((i + round_index) % 2 == 0, shifted).otherwise(value)

        return let(
            F.sha2(F.concat_ws("/", derived_key, *message), 256),
            lambda digest: F.transform(
                state, lambda value, i: shift_symbol(digest, value, i)
            ),
        )

    initial_state = F.transform(symbols, lambda symbol: symbol["value"] - symbol["low"])
    final_state = F.aggregate(F.lit(list(rounds)), initial_state, feistel_round)
    return F.zip_with(final_state, symbols, lambda value, symbol: value + symbol["low"])


def _make_symbol(value: Column, *ranges: tuple[int, int]) -> Column:
    """Build a symbol limited to the inclusive range containing ``value``, or fixed if none does."""

    def build_struct(low: Column | int, size: int) -> Column:
        return F.struct(
            value.alias("value"), F.lit(low).alias("low"), F.lit(size).alias("size")
        )

    cases = (
        F.when(value.between(low, high), build_struct(low, high - low + 1))
        for low, high in ranges
    )
    return F.coalesce(*cases, build_struct(value, 1))


def _extract_numbers(text: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0).cast("array<int>")


def _digit_symbols(digits: Column) -> Column:
    return F.transform(digits, lambda digit: _make_symbol(digit, (0, 9)))


def _replace_matches(text: Column, pattern: str, parts: Column) -> Column:
    """Replace each match of ``pattern`` in ``text`` with the corresponding element of ``parts``."""
    segments = F.zip_with(
        F.split(text, pattern),
        parts,
        lambda unmatched, part: F.concat_ws("", unmatched, part),
    )
    return F.array_join(segments, "")


def _luhn_remainder(digits: Column) -> Column:
    weighted = F.transform(F.reverse(digits), lambda digit, i: digit * (1 + i % 2))
    total = F.aggregate(
        weighted, F.lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
    )
    return total % 10


def _card_symbols(card: Column) -> Column:
    """Return symbols for all digits except the first (the card network) and the check digit."""
    return _digit_symbols(_extract_numbers(F.substring(card, 2, F.length(card) - 2)))


def _format_card(card: Column, middle: Column) -> Column:
    payload = F.concat(F.slice(_extract_numbers(card), 1, 1), middle)
    check_digit = F.pmod(-_luhn_remainder(F.array_append(payload, 0)), 10)
    return _replace_matches(card, r"\d", F.array_append(payload, check_digit))


def _iban_remainder(iban: Column) -> Column:
    rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4))
    characters = F.regexp_extract_all(rotated, F.lit(r"\w"), 0)
    digits = _extract_numbers(
        F.array_join(F.transform(characters, lambda c: F.conv(c, 36, 10)), "")
    )
    return F.aggregate(digits, F.lit(0), lambda acc, digit: (10 * acc + digit) % 97)


def _format_iban(iban: Column, digits: Column) -> Column:
    country = F.substring(iban, 1, 2)
    account = _replace_matches(F.substr(iban, F.lit(5)), r"\d", digits)
    check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _ssn_symbols(ssn: Column) -> Column:
    """Return area, group and serial symbols. Area 666 is never issued, so higher areas shift down."""
    area, group, serial = (_extract_numbers(ssn, r"\d+")[i] for i in range(3))
    area = area - (area > 666).cast("int")
    return F.array(
        _make_symbol(area, (1, 898)),
        _make_symbol(group, (1, 99)),
        _make_symbol(serial, (1, 9999)),
    )


def _format_ssn(_: Column, parts: Column) -> Column:
    area = parts[0] + (parts[0] >= 666).cast("int")
    return F.format_string("%03d-%02d-%04d", area, parts[1], parts[2])


def _nanp_phone_symbols(phone: Column) -> Column:
    """Return symbols for the ten digits. A leading 2-9 in an area or exchange code stays in 2-9."""
    return F.transform(
        F.slice(_extract_numbers(phone), -10, 10),
        lambda digit, i: F.when(
            i.isin(0, 3), _make_symbol(digit, (0, 1), (2, 9))
        ).otherwise(_make_symbol(digit, (0, 9))),
    )


def _replace_last_digits(phone: Column, digits: Column) -> Column:
    old_digits = _extract_numbers(phone)
    return _replace_matches(
        phone,
        r"\d",
        F.concat(F.slice(old_digits, 1, F.size(old_digits) - F.size(digits)), digits),
    )


def _ipv4_symbols(address: Column) -> Column:
    """Return symbols for the four octets, preserving the digit count of each."""
    octets = _extract_numbers(address, r"\d+")
    return F.transform(
        octets, lambda octet: _make_symbol(octet, (0, 9), (10, 99), (100, 255))
    )


def _email_symbols(address: Column) -> Column:
    characters = F.regexp_extract_all(F.substring_index(address, "@", 1), F.lit("."), 0)
    ascii_ranges = [(ord(first), ord(last)) for first, last in ("09", "AZ", "az")]
    return F.transform(
        characters, lambda character: _make_symbol(F.ascii(character), *ascii_ranges)
    )


def _format_email(address: Column, codes: Column) -> Column:
    local_part = F.array_join(F.transform(codes, lambda code: F.char(code)), "")
    return F.concat_ws("@", local_part, F.substring_index(address, "@", -1))


def _make_date_format(pattern: str, date_format: str) -> _PiiFormat:
    """Build the PII rules for one date format. A date gets the same pseudonym in every format."""
    field_order = sorted("yMd", key=date_format.index)
    num_periods, days_per_period = _DAY_RANGES

    def parse_day_offset(text: Column) -> Column:
        parts = F.regexp_extract_all(text, F.lit(r"\d+"), 0)
        parsed_date = F.concat_ws(
            "-", *(parts[field_order.index(field)] for field in "yMd")
        ).try_cast("date")
        return F.datediff(parsed_date, F.lit(_FIRST_DAY))

    def to_symbols(day_offset: Column) -> Column:
        period = (day_offset / days_per_period).cast("int")
        day = day_offset % days_per_period
        return F.array(
            _make_symbol(period, (0, num_periods - 1)),
            _make_symbol(day, (0, days_per_period - 1)),
        )

    return _PiiFormat(
        "date",
        pattern,
        lambda text: let(parse_day_offset(text), to_symbols),
        lambda _, new_values: F.date_format(
            F.date_add(
                F.lit(_FIRST_DAY), new_values[0] * days_per_period + new_values[1]
            ),
            date_format,
        ),
        lambda text: parse_day_offset(text).between(
            0, num_periods * days_per_period - 1
        ),
    )


# Order matters: if two patterns match at the same position, the first takes precedence.
_PII_FORMATS = (
    _PiiFormat(
        "email",
        r"[\w.%+-]{1,64}+@(?:[0-9A-Za-z-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _email_symbols,
        _format_email,
    ),
    _PiiFormat(
        "iban",
        "|".join(
            rf"(?:{countries})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
            for length, countries in _IBAN_COUNTRIES.items()
        ),
        lambda iban: _digit_symbols(_extract_numbers(F.substr(iban, F.lit(5)))),
        _format_iban,
        lambda iban: _iban_remainder(iban) == 1,
    ),
    _PiiFormat(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}| \d{6} \d{4,5}|-\d{6}-\d{4,5})",
        _card_symbols,
        _format_card,
        lambda card: _luhn_remainder(_extract_numbers(card)) == 0,
    ),
    _PiiFormat(
        "ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _ssn_symbols, _format_ssn
    ),
    _PiiFormat(
        "phone",
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
        r"|\(\d{3}\) ?\d{3}[ .-]\d{4}"
        r"|[2-9]\d\d[ .-][2-9]\d\d[.-]\d{4}",
        _nanp_phone_symbols,
        _replace_last_digits,
    ),
    _PiiFormat(
        "phone",
        r"\+[2-9](?:[ .()-]{0,2}\d){7,14}",
        lambda phone: _digit_symbols(F.slice(_extract_numbers(phone), 3, 13)),
        _replace_last_digits,
    ),
    _PiiFormat(
        "ip_address",
        rf"{_OCTET}(?:\.{_OCTET}){{3}}",
        _ipv4_symbols,
        lambda _, octets: F.concat_ws(".", octets.cast("array<string>")),
    ),
    _make_date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    _make_date_format(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    _make_date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
)
