"""PII types with their detection patterns, validation and format-preserving pseudonymization."""

import json
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import cache, partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wildclime.llm.feistel import FeistelCipher
from wildclime.llm.frames import bind

Ranges = Sequence[tuple[int, int]]

# Issuing countries, keyed by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Country calling codes, keyed by the typical (min, max) digit count of their national numbers.
_PHONE_DIGITS = {
    (8, 8): "45 47 65",
    (8, 9): "32 36 51 53",
    (8, 10): "60 64 82",
    (9, 9): "27 31 33 34 40 41 46 48 56 61 66",
    (9, 10): "20 39 44 81 84",
    (9, 11): "43 49 62",
    (10, 10): "7 30 52 57 58 63 90 91 92 98",
    (10, 11): "54 55 86",
}
# One- and two-digit country calling codes are listed explicitly; all others have three digits.
_CALLING_CODE = (
    r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)
_MONTHS = "January February March April May June July August September October November December"
_FIRST_YEAR, _LEAP_CYCLES = 1900, 50
_ALPHANUMERIC = r"[\p{L}\p{M}\p{Nd}]"
_ASCII_ALPHABETS = [(ord(first), ord(last)) for first, last in ("09", "AZ", "az")]
# Chinese and Japanese have no spaces, so only a change of script delimits an email's local part.
_CJK_RANGE = r"\x{3040}-\x{9FFF}"


class PiiType(NamedTuple):
    """A PII type. ``replace`` returns the pseudonym for a ``pattern`` match, or null if invalid."""

    name: str
    pattern: str
    replace: Callable[[Column, FeistelCipher], Column]


def email_pii_type() -> PiiType:
    non_cjk = rf"[{_ALPHANUMERIC}&&[^{_CJK_RANGE}]]"
    cjk = rf"[\p{{L}}&&[{_CJK_RANGE}]]"
    local_char = rf"[{non_cjk}._%+-]"
    local_part = (
        rf"(?:\G|(?<!{local_char})){local_char}++|(?:\G|(?<!{cjk})){cjk}++[\d._%+-]*+"
    )
    domain_label = rf"(?:[{non_cjk}-]++|{cjk}++)\."
    tld = rf"(?!\d)(?:{non_cjk}{{2,}}+|{cjk}{{2}})"
    return PiiType(
        "email",
        rf"(?:{local_part})@(?:{domain_label}){{1,127}}{tld}",
        _pseudonymize_email,
    )


def numeric_pii_types(day_first: bool) -> list[PiiType]:
    year = r"(?:19|20)\d\d"
    month_names = _MONTHS.split()
    month = f"(?:{'|'.join(f'{name[:3]}(?:{name[3:]})?' for name in month_names)})"
    date_formats = {
        rf"{year}-\d\d-\d\d": "ymd",
        rf"\d\d?\.\d\d?\.{year}": "dmy",
        rf"\d\d?/\d\d?/{year}": "dmy" if day_first else "mdy",
        rf"\d\d? {month} {year}": "dmy",
        rf"{month} \d\d?, {year}": "mdy",
    }
    iban_patterns = [
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in _IBAN_LENGTHS.items()
    ]
    fallback_iban = r"....(?: ?[A-Z\d]{4}){2,7} ?[A-Z\d]{1,4}"
    phone_digit = r"(?:\)?[ -]?\(?\d)"
    national = [
        rf"(?:{codes.replace(' ', '|')})(?:[ -]?\(?0)?{phone_digit}{{{min_digits},{max_digits}}}"
        for (min_digits, max_digits), codes in _PHONE_DIGITS.items()
    ]
    north_american = r"(?:\+1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}"
    international = (
        rf"\+(?:1(?:[ .-]?\d){{10}}|{'|'.join(national)}|[2-9]{phone_digit}{{7,14}})"
    )
    card = r"\d{13,19}|\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})(?!-\d\d-\d\d)"
    return [
        PiiType(
            "iban",
            rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(iban_patterns)}|{fallback_iban})",
            _pseudonymize_iban,
        ),
        PiiType("card", rf"(?=2[2-7]|[3-6])(?:{card})", _pseudonymize_card),
        PiiType("phone", f"{north_american}|{international}", _pseudonymize_phone),
        PiiType("social_security", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
        PiiType("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
        PiiType(
            "date", "|".join(date_formats), partial(_pseudonymize_date, date_formats)
        ),
    ]


def interleave(separators: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(separators, values, lambda sep, item: F.concat_ws("", sep, item)), ""
    )


def _int_array_literal(numbers: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(numbers)), "array<int>")


def _extract_all(pattern: str, text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_numbers(value: Column) -> Column:
    return _extract_all(r"\d+", value).cast("array<int>")


@cache
def _unicode_alphabets() -> Ranges:
    """Return contiguous code point ranges of letters, marks or digits from the same script.

    Ranges are split by case unless upper and lower case alternate. They are based on Unicode 3.2,
    which Python keeps frozen, so pseudonyms are stable across upgrades.
    """

    def get_alphabet_key(code_point: int) -> tuple | None:
        prev_category, own_category, next_category = (
            unicodedata.ucd_3_2_0.category(chr(code_point + n)) for n in (-1, 0, 1)
        )
        latest_category = unicodedata.category(chr(code_point))
        if not all(
            category.startswith(("L", "M", "Nd"))
            for category in (own_category, latest_category)
        ):
            return None
        case_alternates = own_category in ("Lu", "Ll") and own_category not in (
            prev_category,
            next_category,
        )
        return (
            unicodedata.name(chr(code_point)).split()[0],
            case_alternates or own_category,
            "А" <= chr(code_point) <= "я",
        )

    runs = (
        list(code_points)
        for key, code_points in groupby(range(1, 0x30000), get_alphabet_key)
        if key
    )
    return [(run[0], run[-1]) for run in runs]


def _range_boundaries(ranges: Ranges) -> Column:
    return _int_array_literal(
        [bound for first, last in ranges for bound in (first, last + 1)]
    )


def _permute_within_ranges(
    numbers: Column, boundaries: Column, cipher: FeistelCipher
) -> Column:
    """Permute each number within its `_range_boundaries` range; out-of-range numbers are unchanged."""

    def find_range(n: Column, bounds: Column) -> Column:
        def get_range_at(idx: Column) -> Column:
            enclosing_range = F.array(F.get(bounds, idx - 1), F.get(bounds, idx))
            return F.when(idx % 2 == 1, enclosing_range).otherwise(F.array(n, n + 1))

        return bind(F.size(F.filter(bounds, lambda bound: bound <= n)), get_range_at)

    def permute_offsets(values: Column, ranges: Column) -> Column:
        symbols = cipher.permute(
            F.zip_with(values, ranges, lambda n, interval: n - interval[0]),
            F.transform(ranges, lambda interval: interval[1] - interval[0]),
        )
        return F.zip_with(symbols, ranges, lambda n, interval: n + interval[0])

    def permute_values(values: Column) -> Column:
        ranges = bind(
            boundaries,
            lambda bounds: F.transform(values, lambda n: find_range(n, bounds)),
        )
        return bind(ranges, partial(permute_offsets, values))

    return bind(numbers, permute_values)


def _permute_characters(
    text: Column, cipher: FeistelCipher, alphabets: Column | None = None
) -> Column:
    """Permute each digit and letter within its alphabet, leaving other characters unchanged."""
    code_points = F.transform(
        _extract_all(_ALPHANUMERIC, text), lambda char: F.ascii(char)
    )
    boundaries = _range_boundaries(_ASCII_ALPHABETS) if alphabets is None else alphabets
    chars = F.transform(
        _permute_within_ranges(code_points, boundaries, cipher),
        lambda code_point: F.decode(
            F.unhex(F.format_string("%08x", code_point)), "UTF-32"
        ),
    )
    return interleave(F.split(text, _ALPHANUMERIC), chars)


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    local_part, domain = (F.substring_index(value, "@", side) for side in (1, -1))
    is_ascii = F.length(local_part) == F.octet_length(local_part)
    alphabets = F.when(is_ascii, _range_boundaries(_ASCII_ALPHABETS)).otherwise(
        _range_boundaries(_unicode_alphabets())
    )
    return F.concat_ws("@", _permute_characters(local_part, cipher, alphabets), domain)


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the national number, preserving the calling code and any trunk prefix zero.

    A leading zero is never introduced, so the pseudonym is parsed with the same length.
    """

    def permute_national_number(number: Column) -> Column:
        digits = _extract_all(r"\d", number).cast("array<int>")
        shifted = F.transform(
            digits, lambda digit, i: digit + F.when(i > 0, 10).otherwise(0)
        )
        permuted = _permute_within_ranges(
            shifted, _range_boundaries([(1, 9), (10, 19)]), cipher
        )
        new_digits = F.transform(permuted, lambda digit: (digit % 10).cast("string"))
        return interleave(F.split(number, r"\d"), new_digits)

    prefix = F.regexp_extract(value, rf"^(?:\+1|{_CALLING_CODE}(?:\D*0)?)", 0)
    return F.concat(
        prefix, bind(F.substr(value, F.length(prefix) + 1), permute_national_number)
    )


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving each four-digit group's contribution to the Luhn checksum.

    The last digit of each group acts as its check digit, so replacing a card number never changes
    whether an overlapping run of digit groups is a valid card number.
    """
    luhn_doubled = _int_array_literal([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])

    def luhn_checksum(digits: Column, start: Column, count: Column | int = 4) -> Column:
        digit_slice = F.slice(digits, start + 1, count)
        terms = F.transform(
            digit_slice, lambda d, i: F.when(i % 2 == 1, luhn_doubled[d]).otherwise(d)
        )
        return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10

    def permute_digits(old_digits: Column) -> Column:
        def is_permutable(i: Column) -> Column:
            return (i % 4 > 0) & (i < F.size(old_digits) - 4)

        def restore_checksums(new_digits: Column) -> Column:
            def adjust_check_digit(digit: Column, i: Column) -> Column:
                delta = F.when(
                    i % 4 == 0,
                    luhn_checksum(old_digits, i) - luhn_checksum(new_digits, i),
                ).otherwise(0)
                return F.pmod(digit + delta, F.lit(10)).cast("string")

            return interleave(
                F.split(value, r"\d"),
                F.reverse(F.transform(new_digits, adjust_check_digit)),
            )

        tweak_digits = F.transform(
            old_digits,
            lambda d, i: F.when(i % 4 == 0, luhn_checksum(old_digits, i)).when(
                ~is_permutable(i), d
            ),
        )
        radices = F.transform(
            old_digits, lambda _, i: F.when(is_permutable(i), 10).otherwise(1)
        )
        symbols = F.zip_with(old_digits, radices, lambda digit, radix: digit % radix)
        encrypted = cipher.permute(
            symbols, radices, F.array_join(tweak_digits.cast("array<string>"), "")
        )
        permuted = F.transform(
            encrypted, lambda d, i: F.when(is_permutable(i), d).otherwise(old_digits[i])
        )
        return F.when(
            luhn_checksum(old_digits, F.lit(0), F.size(old_digits)) == 0,
            bind(permuted, restore_checksums),
        )

    return bind(
        _extract_all(r"\d", F.reverse(value)).cast("array<int>"), permute_digits
    )


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def with_check_digits(number: Column) -> Column:
        chars = _extract_all(r"\w", F.concat(number, country, F.lit("00")))
        remainder = F.aggregate(
            F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int")),
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, number)

    is_valid = with_check_digits(account) == value
    return F.when(
        is_valid, bind(_permute_characters(account, cipher), with_check_digits)
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""

    def format_ssn(symbols: Column) -> Column:
        new_area = symbols[0] + F.when(symbols[0] < 665, 1).otherwise(2)
        return F.format_string(
            "%03d-%02d-%04d", new_area, symbols[1] + 1, symbols[2] + 1
        )

    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    symbols = F.array(area - F.when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    return F.when(
        is_valid, bind(cipher.permute(symbols, F.lit([898, 99, 9999])), format_ssn)
    )


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    def format_ip(numbers: Column) -> Column:
        return F.array_join(numbers.cast("array<string>"), ".")

    octets = _extract_numbers(value)
    width_boundaries = _range_boundaries([(0, 9), (10, 99), (100, 255)])
    is_valid = (F.array_max(octets) <= 255) & (format_ip(octets) == value)
    return F.when(
        is_valid, format_ip(_permute_within_ranges(octets, width_boundaries, cipher))
    )


def _leap_cycle() -> tuple[list[int], Ranges]:
    """Return a four-year cycle's days as ``ymmdd``, and index ranges of days with equal field widths."""

    def get_format_key(day: date) -> tuple[bool, ...]:
        return day.day < 10, day.month < 10, day.month == 5

    days = sorted(
        (date(2000, 1, 1) + timedelta(n) for n in range(4 * 365 + 1)),
        key=get_format_key,
    )
    runs = [
        list(run)
        for _, run in groupby(range(len(days)), lambda n: get_format_key(days[n]))
    ]
    day_codes = [day.year % 4 * 10_000 + day.month * 100 + day.day for day in days]
    return day_codes, [(run[0], run[-1]) for run in runs]


def _pseudonymize_date(
    date_formats: dict[str, str], value: Column, cipher: FeistelCipher
) -> Column:
    """Permute a date, preserving its format.

    A date is encoded as its day index in `_leap_cycle` and its cycle number. The cycle number is
    offset past the day indices so that their ranges do not overlap.
    """
    day_codes, format_ranges = _leap_cycle()
    calendar = _int_array_literal(day_codes)
    month_names = F.split(F.lit(_MONTHS), " ")
    cycle_offset = len(day_codes)
    boundaries = _range_boundaries(
        [*format_ranges, (cycle_offset, cycle_offset + _LEAP_CYCLES - 1)]
    )
    invalid_leap_day = _int_array_literal([day_codes.index(229), cycle_offset])

    def cycle_walk(encoded_date: Column, step: Column) -> Column:
        """Permute once, then again if the result is February 29, 1900, which does not exist."""
        should_permute = (step == 0) | (encoded_date == invalid_leap_day)
        return F.when(
            should_permute, _permute_within_ranges(encoded_date, boundaries, cipher)
        ).otherwise(encoded_date)

    def parse_and_permute(field_order: Column) -> Column:
        fields = {
            field: _extract_all(r"\w+", value)[F.instr(field_order, field) - 1]
            for field in "ymd"
        }
        month_from_name = F.array_position(
            F.transform(month_names, lambda name: name.startswith(fields["m"])), True
        )
        month = F.coalesce(fields["m"].try_cast("int"), month_from_name.cast("int"))
        year_offset = fields["y"].cast("int") - _FIRST_YEAR
        day_position = F.array_position(
            calendar, year_offset % 4 * 10_000 + month * 100 + fields["d"].cast("int")
        )

        def format_date(encoded_date: Column) -> Column:
            def replace_field(original: Column, i: Column) -> Column:
                day_code = calendar[encoded_date[0]]
                field_key = F.substring(field_order, i + 1, 1)
                year = (
                    _FIRST_YEAR
                    + 4 * (encoded_date[1] - cycle_offset)
                    + F.floor(day_code / 10_000)
                )
                date_parts = F.array(
                    year, F.floor(day_code / 100) % 100, day_code % 100
                ).cast("array<int>")
                return bind(
                    date_parts[F.instr(F.lit("ymd"), field_key) - 1],
                    partial(format_field, original),
                )

            return interleave(
                F.split(value, r"\w+"),
                F.transform(_extract_all(r"\w+", value), replace_field),
            )

        def permute_if_valid(encoded_date: Column) -> Column:
            pseudonym = bind(
                F.aggregate(F.lit([0, 1]), encoded_date, cycle_walk), format_date
            )
            return F.when(
                (encoded_date[0] >= 0) & (encoded_date != invalid_leap_day), pseudonym
            )

        cycle = cycle_offset + F.floor(year_offset / 4)
        return bind(
            F.array(day_position - 1, cycle).cast("array<int>"), permute_if_valid
        )

    def format_field(original: Column, number: Column) -> Column:
        month_name = F.element_at(month_names, number)
        digits = F.lpad(number.cast("string"), F.length(original), F.lit("0"))
        month = F.when(F.length(original) > 3, month_name).otherwise(
            F.substring(month_name, 1, 3)
        )
        return F.when(original.rlike(r"\d"), digits).otherwise(month)

    format_cases = (
        F.when(value.rlike(f"^{pattern}$"), field_order)
        for pattern, field_order in date_formats.items()
    )
    return bind(F.coalesce(*format_cases), parse_and_permute)
