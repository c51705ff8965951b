"""PII formats: how each type of value is detected, validated, parsed and formatted.

A valid value is parsed into an array of symbols, each with a `value` less than its `radix`. Every
such array encodes a valid value of the same shape, so any permutation of the set of possible arrays
is format-preserving.
"""

from __future__ import annotations

import string
from calendar import monthrange
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from nichescout.llm.expressions import constant, let

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Four groups of four digits, unless all of them look like years.
_GROUPED_CARD_PATTERN = r"(?!(?:(?:19|20)\d\d[ -]?){4})\d{4}(?:[ -]\d{4}){3}"


@dataclass(frozen=True)
class Format:
    """A PII format, with its detection pattern, parser and formatter.

    `read(text)` returns the symbols, or null if the text is invalid. `write(text, values)` renders
    new symbol values in the format of `text`.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _symbol(value: Column, radix: Column | int) -> Column:
    return F.struct(value.cast("int").alias("value"), F.lit(radix).alias("radix"))


def _char_class_base(char: Column) -> Column:
    """Return the ASCII code of "0", "A" or "a", depending on the character's class."""
    return F.when(char <= "9", 48).when(char <= "Z", 65).otherwise(97)


def _read_characters(text: Column) -> Column:
    """Return one symbol per ASCII letter or digit, ignoring case and separators."""
    return F.transform(
        F.regexp_extract_all(text, F.lit("[A-Za-z0-9]"), 0),
        lambda char: _symbol(
            F.ascii(char) - _char_class_base(char),
            F.when(char <= "9", 10).otherwise(26),
        ),
    )


def _write_characters(text: Column, values: Column) -> Column:
    def replace_last_char(part: Column, value: Column) -> Column:
        char = F.char(_char_class_base(F.right(part, F.lit(1))) + value)
        return F.concat(F.left(part, F.length(part) - 1), char)

    parts = F.regexp_extract_all(text, F.lit("[^A-Za-z0-9]*[A-Za-z0-9]"), 0)
    suffix = F.regexp_extract(text, "[^A-Za-z0-9]*$", 0)
    return F.concat(
        F.array_join(F.zip_with(parts, values, replace_last_char), ""), suffix
    )


def _make_inner_group_format(kind: str, pattern: str, group_pattern: str) -> Format:
    """Build a format that rewrites only the second of `group_pattern`'s three capture groups."""

    def write(text: Column, values: Column) -> Column:
        prefix, inner, suffix = (
            F.regexp_extract(text, group_pattern, i) for i in (1, 2, 3)
        )
        return F.concat(prefix, _write_characters(inner, values), suffix)

    return Format(
        kind,
        pattern,
        lambda text: _read_characters(F.regexp_extract(text, group_pattern, 2)),
        write,
    )


def _luhn_digit(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(digits),
        lambda digit, i: F.when(i % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return F.pmod(
        -F.aggregate(terms, F.lit(0), lambda acc, term: acc + term), F.lit(10)
    )


def _read_card(text: Column) -> Column:
    def validate_luhn(symbols: Column) -> Column:
        return F.when(
            _luhn_digit(symbols["value"]) == F.right(text, F.lit(1)).cast("int"),
            symbols,
        )

    return let(_read_characters(F.left(text, F.length(text) - 1)), validate_luhn)


def _write_card(text: Column, values: Column) -> Column:
    return _write_characters(text, F.array_append(values, _luhn_digit(values)))


def _find_card_in_sequence(text: Column) -> Column:
    """Return the first four consecutive four-digit groups that form a valid card, or null."""
    candidates = F.regexp_extract_all(
        text, F.lit(rf"\b(?=({_GROUPED_CARD_PATTERN}))"), 1
    )
    return F.get(
        F.filter(candidates, lambda candidate: _read_card(candidate).isNotNull()), 0
    )


def _read_card_sequence(text: Column) -> Column:
    return let(_find_card_in_sequence(text), _read_card)


def _write_card_sequence(text: Column, values: Column) -> Column:
    def replace_card(card: Column) -> Column:
        return F.overlay(text, _write_card(card, values), F.position(card, text))

    return let(_find_card_in_sequence(text), replace_card)


def _iban_pattern() -> str:
    """Build the IBAN regex.

    A space-separated IBAN ends at its country's length, even if a word or number follows it.
    """
    spaced_patterns = []
    for length, countries in _IBAN_COUNTRIES.items():
        n_groups, remainder = divmod(length - 4, 4)
        last_group = f" [A-Z0-9]{{{remainder}}}" if remainder else ""
        country = "|".join(countries.split())
        spaced_patterns.append(
            rf"(?:{country})\d\d(?: [A-Z0-9]{{4}}){{{n_groups}}}{last_group}"
        )
    fallback_pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
    )
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(spaced_patterns)}|{fallback_pattern})"


def _with_iban_check_digits(country: Column, account: Column) -> Column:
    def update_mod97(acc: Column, char: Column) -> Column:
        char_value = F.instr(F.lit(string.digits + string.ascii_uppercase), char) - 1
        return (acc * F.when(char_value < 10, 10).otherwise(100) + char_value) % 97

    chars = F.regexp_extract_all(
        F.concat(account, country, F.lit("00")), F.lit(r"\w"), 0
    )
    check_digits = 98 - F.aggregate(chars, F.lit(0), update_mod97)
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _read_iban(text: Column) -> Column:
    account = F.substr(text, F.lit(5))
    is_valid = _with_iban_check_digits(F.left(text, F.lit(2)), account) == text
    return F.when(is_valid, _read_characters(account))


def _write_iban(text: Column, values: Column) -> Column:
    account = _write_characters(F.substr(text, F.lit(5)), values)
    return let(
        account, lambda bban: _with_iban_check_digits(F.left(text, F.lit(2)), bban)
    )


def _read_social_security(text: Column) -> Column:
    """Parse an SSN. No part may be 0, and area numbers 666 and 900-999 are never issued."""
    area, group, serial = (F.split(text, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area_index = area - 1 - (area > 666).cast("int")
    symbols = (
        _symbol(area_index, 898),
        _symbol(group - 1, 99),
        _symbol(serial - 1, 9999),
    )
    return F.when(is_valid, F.array(*symbols))


def _write_social_security(_: Column, values: Column) -> Column:
    area = values[0] + 1 + (values[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, values[1] + 1, values[2] + 1)


def _octet_range(octet: Column) -> tuple[Column, Column]:
    """Return the start and size of the range of octets with the same number of digits."""
    return (
        F.lit([0, 10, 100])[F.length(octet) - 1],
        F.lit([10, 90, 156])[F.length(octet) - 1],
    )


def _read_ipv4(text: Column) -> Column:
    def parse_octet(octet: Column) -> Column:
        range_start, range_size = _octet_range(octet)
        return _symbol(octet.cast("int") - range_start, range_size)

    return F.transform(F.split(text, r"\."), parse_octet)


def _write_ipv4(text: Column, values: Column) -> Column:
    octets = F.zip_with(
        F.split(text, r"\."), values, lambda octet, x: _octet_range(octet)[0] + x
    )
    return F.array_join(octets.cast("array<string>"), ".")


def _read_ipv6(text: Column) -> Column:
    """Parse an IPv6 address. `::` replaces at least one group, so it allows at most seven more."""
    is_valid = (
        F.regexp_count(text, F.lit(_HEXTET_PATTERN)) + text.contains("::").cast("int")
        <= 8
    )
    digits = F.regexp_extract_all(text, F.lit("[0-9a-f]"), 0)
    return F.when(
        is_valid, F.transform(digits, lambda digit: _symbol(F.conv(digit, 16, 10), 16))
    )


def _write_ipv6(text: Column, values: Column) -> Column:
    def append_hex_digit(separator: Column, value: Column) -> Column:
        return F.concat(separator, F.lower(F.hex(value)))

    separators = F.regexp_extract_all(text, F.lit("(:*)[0-9a-f]"), 1)
    return F.array_join(F.zip_with(separators, values, append_hex_digit), "")


# The years 1900 to 2099 have 17 x 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_N_SPANS = 17
_DAYS_PER_SPAN = 4297


def date_format(pattern: str, spark_format: str) -> Format:
    """Build a format for dates from 1900 to 2099 in the given Spark datetime pattern.

    A date maps to the same pseudonym regardless of `spark_format`.
    """

    def read(text: Column) -> Column:
        day_offset = F.datediff(F.try_to_date(text, spark_format), F.lit(_FIRST_DAY))
        span = F.floor(day_offset / _DAYS_PER_SPAN)
        remainder = day_offset % _DAYS_PER_SPAN
        symbols = F.array(_symbol(span, _N_SPANS), _symbol(remainder, _DAYS_PER_SPAN))
        return F.when(span.between(0, _N_SPANS - 1), symbols)

    def write(_: Column, values: Column) -> Column:
        new_date = F.date_add(F.lit(_FIRST_DAY), values[0] * _DAYS_PER_SPAN + values[1])
        return F.date_format(new_date, spark_format)

    return Format("date", pattern, read, write)


# Days of a non-leap year that cannot be mistaken for a month, encoded as month * 100 + day.
_UNAMBIGUOUS_DAYS = [
    100 * m + day for m in range(1, 13) for day in range(13, monthrange(1900, m)[1] + 1)
]
# The years 1900 to 2099 have 7 x 7 leap days.
_LEAP_DAY = 229
_FIRST_LEAP_YEAR = 1904
_LEAP_RADIX = 7


def day_first_date_format(pattern: str, spark_format: str) -> Format:
    """Build a format for day-first dates (day >= 13) in a layout otherwise parsed month-first.

    These dates map only to each other, so a pseudonym is parsed the same way as its original.
    """

    def parse_year_and_month_day(text: Column) -> tuple[Column, Column]:
        parsed_date = F.try_to_date(text, spark_format)
        return F.year(parsed_date), 100 * F.month(parsed_date) + F.day(parsed_date)

    def read(text: Column) -> Column:
        year, month_day = parse_year_and_month_day(text)
        leap_index = F.floor((year - _FIRST_LEAP_YEAR) / 4)
        leap_symbols = (
            _symbol(x, _LEAP_RADIX)
            for x in (leap_index / _LEAP_RADIX, leap_index % _LEAP_RADIX)
        )
        day_index = (
            F.array_position(constant(_UNAMBIGUOUS_DAYS, "array<int>"), month_day) - 1
        )
        regular_symbols = _symbol(year - _FIRST_DAY.year, 200), _symbol(
            day_index, len(_UNAMBIGUOUS_DAYS)
        )
        symbols = F.when(month_day == _LEAP_DAY, F.array(*leap_symbols)).otherwise(
            F.array(*regular_symbols)
        )
        return F.when(year.between(1900, 2099), symbols)

    def write(text: Column, values: Column) -> Column:
        is_leap_day = parse_year_and_month_day(text)[1] == _LEAP_DAY
        leap_year = _FIRST_LEAP_YEAR + 4 * (_LEAP_RADIX * values[0] + values[1])
        year = F.when(is_leap_day, leap_year).otherwise(_FIRST_DAY.year + values[0])
        month_day = F.when(is_leap_day, _LEAP_DAY).otherwise(
            constant(_UNAMBIGUOUS_DAYS, "array<int>")[values[1]]
        )
        return F.date_format(
            F.make_date(year, (month_day / 100).cast("int"), month_day % 100),
            spark_format,
        )

    return Format("date", pattern, read, write)


_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_UNAMBIGUOUS_DAY_PATTERN = r"(?:1[3-9]|[23]\d)"
_HEXTET_PATTERN = "[0-9a-f]{1,4}+"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# If two formats match at the same position, the one listed first takes precedence.
FORMATS = (
    _make_inner_group_format(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        r"^()(.*)(\.[A-Za-z]+)$",
    ),
    Format("iban", _iban_pattern(), _read_iban, _write_iban),
    # A full run of digit groups too short for two cards. Stops before a date or e-mail address.
    Format(
        "card",
        r"\d{4}(?:[ -]\d{4}){4,6}(?![^\s\w]\w| \d{4}(?![^\s\w]?\w))",
        _read_card_sequence,
        _write_card_sequence,
    ),
    Format(
        "card",
        rf"\d{{13,19}}|{_GROUPED_CARD_PATTERN}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}",
        _read_card,
        _write_card,
    ),
    Format(
        "social_security",
        r"\d{3}-\d\d-\d{4}",
        _read_social_security,
        _write_social_security,
    ),
    Format(
        "ip_address",
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
        _read_ipv4,
        _write_ipv4,
    ),
    Format(
        "ip_address",
        rf"(?={_HEXTET_PATTERN}:)(?<!\b[0-9a-f]{{1,4}}:|::)"
        rf"(?:(?:{_HEXTET_PATTERN}:){{7}}{_HEXTET_PATTERN}|(?:{_HEXTET_PATTERN}:){{2,6}}(?::{_HEXTET_PATTERN}){{1,5}})(?!:[\w:])",
        _read_ipv6,
        _write_ipv6,
    ),
    _make_inner_group_format(
        "phone",
        r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
        r"|\+1 ?\d{3} ?\d{3}[ -]?\d{4}",
        r"^(\+1|1-|)(.*)()$",
    ),
    _make_inner_group_format(
        "phone",
        r"\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ -]?\d){7,12}",
        r"^(\+\d\d?)(.*)()$",
    ),
    date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    date_format(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    date_format(r"\d\d-\d\d-\d{4}", "dd-MM-yyyy"),
    day_first_date_format(rf"{_UNAMBIGUOUS_DAY_PATTERN}/\d\d/\d{{4}}", "dd/MM/yyyy"),
    day_first_date_format(rf"{_UNAMBIGUOUS_DAY_PATTERN}/\d/\d{{4}}", "d/M/yyyy"),
    date_format(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    date_format(r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
    date_format(r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    date_format(rf"\d\d? {_MONTH_PATTERN} \d{{4}}", "d MMMM yyyy"),
    date_format(rf"{_MONTH_PATTERN} \d\d?, \d{{4}}", "MMMM d, yyyy"),
    date_format(rf"\d\d? {_SHORT_MONTH_PATTERN} \d{{4}}", "d MMM yyyy"),
    date_format(rf"{_SHORT_MONTH_PATTERN} \d\d?, \d{{4}}", "MMM d, yyyy"),
)
