"""PII formats, each with a detection pattern, a validity check and a format-preserving permutation."""

import string
from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    floor,
    format_string,
    greatest,
    left,
    length,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from tillstream.llm.expressions import bind
from tillstream.llm.feistel import Feistel

_ALPHANUMERIC = "0-9A-Za-zÀ-ÖØ-öø-ÿ_"
# Don't match a number inside a word or a longer number, such as a version or a decimal.
_NUMBER_START = rf"(?<![{_ALPHANUMERIC}])(?<!\d[.-])"
_NUMBER_END = rf"(?:(?=T\d\d:)|(?![{_ALPHANUMERIC}]|[.-]\d))"
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"


class PiiFormat(ABC):
    """Base class for a PII format. If a value matches the ``shape`` regex, so does its pseudonym."""

    kind: str
    shape: str

    @property
    def pattern(self) -> str:
        """The regex that finds candidate values in free text."""
        return f"{_NUMBER_START}(?:{self.shape}){_NUMBER_END}"

    def is_valid(self, value: Column) -> Column:
        """Return whether a string that matches ``shape`` is a valid value."""
        return lit(True)

    @abstractmethod
    def permuted(self, value: Column, cipher: Feistel) -> Column:
        """Map ``value`` to another valid value with the same length and separators."""


class Email(PiiFormat):
    """An email address. The local part is permuted within each character class; the domain is preserved."""

    kind = "email"
    shape = (
        rf"[{_ALPHANUMERIC}.%+-]++@(?:[A-Za-z0-9-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}"
    )
    pattern = rf"(?<![{_ALPHANUMERIC}.%+-]){shape}"
    _ALPHABETS = (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        _ACCENTED,
        _ACCENTED.upper(),
    )

    def permuted(self, value: Column, cipher: Feistel) -> Column:
        local_part = substring_index(value, "@", 1)
        domain = substring_index(value, "@", -1)
        return concat_ws(
            "@",
            cipher.tweaked(lower(domain)).characters(local_part, self._ALPHABETS),
            domain,
        )


class Card(PiiFormat):
    """A payment card number that passes the Luhn check. The first digit identifies the network and is preserved."""

    kind = "card"
    shape = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"

    def is_valid(self, value: Column) -> Column:
        return self._luhn_sum(_extract_digits(value)) % 10 == 0

    def permuted(self, value: Column, cipher: Feistel) -> Column:
        def append_check_digit(payload: Column) -> Column:
            return concat(
                payload,
                pmod(-self._luhn_sum(concat(payload, lit("0"))), 10).cast("string"),
            )

        payload = regexp_replace(_extract_digits(value), r"\d$", "")
        return _replace_digits(
            value, bind(_permute_suffix(payload, lit(1), cipher), append_check_digit)
        )

    @staticmethod
    def _luhn_sum(digits: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            return (
                when(index % 2 == 0, digit)
                .when(digit < 5, 2 * digit)
                .otherwise(2 * digit - 9)
            )

        terms = transform(split(reverse(digits), "").cast("array<int>"), weight_digit)
        return aggregate(terms, lit(0), lambda acc, term: acc + term)


class Iban(PiiFormat):
    """An IBAN with valid check digits. Letters are preserved and the check digits are recomputed."""

    kind = "iban"
    shape = r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)"

    def is_valid(self, value: Column) -> Column:
        return substring(value, 3, 2) == self._check_digits(value)

    def permuted(self, value: Column, cipher: Feistel) -> Column:
        permuted_iban = _replace_digits(
            value, _permute_suffix(_extract_digits(value), lit(2), cipher)
        )
        return bind(
            permuted_iban, lambda iban: overlay(iban, self._check_digits(iban), 3)
        )

    @staticmethod
    def _check_digits(value: Column) -> Column:
        rotated = concat(
            replace(substr(value, lit(5)), lit(" ")), substring(value, 1, 2), lit("00")
        )
        numbers = transform(
            split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
        )
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return lpad((98 - remainder).cast("string"), 2, "0")


class SocialSecurityNumber(PiiFormat):
    """A structurally valid US SSN: area 001 to 899 except 666, and no all-zero segment."""

    kind = "ssn"
    shape = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"

    def permuted(self, value: Column, cipher: Feistel) -> Column:
        def format_ssn(parts: Column) -> Column:
            return format_string(
                "%03d-%02d-%04d",
                parts[0] + 1 + (parts[0] >= 665).cast("int"),
                parts[1] + 1,
                parts[2] + 1,
            )

        area, group, serial = (
            split(value, "-")[index].cast("int") for index in range(3)
        )
        digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
        return bind(cipher.digits(digits, lit([898, 99, 9999])), format_ssn)


class Ipv4(PiiFormat):
    """An IPv4 address with four octets up to 255. Each octet's digit count is preserved."""

    kind = "ip"
    shape = r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}"

    def is_valid(self, value: Column) -> Column:
        return array_max(split(value, r"\.").cast("array<int>")) <= 255

    def permuted(self, value: Column, cipher: Feistel) -> Column:
        octets = split(value, r"\.")
        minimums = transform(
            octets, lambda octet: element_at(lit([0, 10, 100]), length(octet))
        )
        radices = transform(
            octets, lambda octet: element_at(lit([10, 90, 156]), length(octet))
        )
        digits = zip_with(octets, minimums, lambda octet, low: octet.cast("int") - low)
        new_octets = zip_with(
            cipher.digits(digits, radices),
            minimums,
            lambda digit, low: (digit + low).cast("string"),
        )
        return array_join(new_octets, ".")


class Phone(PiiFormat):
    """A North American or international number. The last ten digits are permuted, except the one after ``+``."""

    kind = "phone"
    shape = r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ ()-]{0,2}\d){7,14}"

    def permuted(self, value: Column, cipher: Feistel) -> Column:
        prefix_length = greatest(
            length(_extract_digits(value)) - 10, value.startswith("+").cast("int")
        )
        return _replace_digits(
            value, _permute_suffix(_extract_digits(value), prefix_length, cipher)
        )


class Date(PiiFormat):
    """A date from 1900 to 2099, formatted as ``layout``. A date maps to the same pseudonym in every layout."""

    kind = "date"
    _FIRST, _LAST = date(1900, 1, 1), date(2099, 12, 31)
    # These 200 years have 17 * 4297 days.
    _RADICES = [17, 4297]
    _FIELDS = ("yyyy", "MM", "dd")

    def __init__(self, layout: str):
        self.layout = layout
        self.shape = "".join(
            r"\d" if character.isalpha() else f"[{character}]" for character in layout
        )

    def is_valid(self, value: Column) -> Column:
        return self._day(value).between(self._FIRST, self._LAST)

    def permuted(self, value: Column, cipher: Feistel) -> Column:
        radix = self._RADICES[1]

        def format_date(digits: Column) -> Column:
            new_date = date_add(
                lit(self._FIRST), (digits[0] * radix + digits[1]).cast("int")
            )
            formatted = lit(self.layout)
            for index, field in enumerate(self._FIELDS):
                formatted = replace(
                    formatted, lit(field), split(new_date.cast("string"), "-")[index]
                )
            return formatted

        offset = datediff(self._day(value), lit(self._FIRST))
        return bind(
            cipher.digits(
                array(floor(offset / radix), offset % radix), lit(self._RADICES)
            ),
            format_date,
        )

    def _day(self, value: Column) -> Column:
        fields = (
            substring(value, self.layout.index(field) + 1, len(field))
            for field in self._FIELDS
        )
        return concat_ws("-", *fields).try_cast("date")


FORMATS = (
    Email(),
    Card(),
    Iban(),
    SocialSecurityNumber(),
    Ipv4(),
    Phone(),
    Date("yyyy-MM-dd"),
    Date("MM/dd/yyyy"),
    Date("dd.MM.yyyy"),
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _permute_suffix(digits: Column, prefix_length: Column, cipher: Feistel) -> Column:
    prefix = left(digits, prefix_length)
    suffix = substr(digits, prefix_length + 1)
    return when(suffix == "", prefix).otherwise(
        concat(prefix, cipher.characters(suffix, [string.digits]))
    )


def _replace_digits(template: Column, digits: Column) -> Column:
    """Replace the digits in ``template`` with ``digits``, in order."""
    separators = split(template, r"\d")
    return array_join(
        zip_with(
            separators, split(digits, ""), lambda sep, digit: concat_ws("", sep, digit)
        ),
        "",
    )
