"""Format-preserving pseudonymisation of PII, using only Spark SQL expressions.

A single regex finds candidates. Each is validated, parsed as a mixed-radix number, permuted by a
keyed `FeistelCipher` and written back in its original format and length. Pseudonyms are themselves
valid values. Equal values map to equal pseudonyms across documents regardless of punctuation, and
distinct values never collide. No lookup table or shuffle is needed.

| Kind | Validation | Preserved |
| --- | --- | --- |
| ``email`` | an address with a dotted domain | punctuation, case and the top-level domain |
| ``iban`` | passes the mod-97 check | country and letters; check digits are recomputed |
| ``card`` | 13 to 19 digits, passes the Luhn check | the first digit; check digit is recomputed |
| ``ipv4`` | four octets up to 255 | the width of each octet |
| ``date`` | a calendar date from 1900 to 2099 | the format |
| ``ssn`` | an issuable US social security number | the format |
| ``phone`` | North American, or a plus and 8 to 15 digits | the first digit of a country code |

Pseudonymisation is not anonymisation: it reveals which values recur, and anyone with the key can
reverse it. A digest of the key appears in the query plan, so protect Spark logs like the key itself.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.arrays import let, prefix_sums
from rowferry.llm.columns import split_with_matches, with_struct_fields
from rowferry.llm.feistel import FeistelCipher

# Each character of an email address is replaced by one from the same alphabet.
_ALPHABETS = [ascii_lowercase, digits, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"]
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9À-ÖØ-öø-ÿ._%+-]"

# Each entry is (regex, replacement that converts to ISO, replacement that converts back from ISO).
_DATE_FORMATS = (
    ("([0-9]{4})-([0-9]{2})-([0-9]{2})", "$1-$2-$3", "$1-$2-$3"),
    ("([0-9]{4})/([0-9]{2})/([0-9]{2})", "$1-$2-$3", "$1/$2/$3"),
    ("([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$1-$2", "$2/$3/$1"),
    (r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})", "$3-$2-$1", "$3.$2.$1"),
)
# The 73,049 days from 1900 to 2099 factor into 17 * 4,297.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]

# A match can't start or end inside a word or a dotted number, except that a time may follow a date.
_NUMBER_START = r"(?=[0-9+(]|[A-Z]{2}[0-9])(?<![0-9A-Za-z])(?<![0-9]\.)"
_NUMBER_END = r"(?:(?=T[0-9])|(?![0-9A-Za-z]|\.[0-9]))"


@dataclass(frozen=True)
class _PiiType:
    """A PII type's regex and its ``replace`` function, which returns null for invalid values."""

    name: str
    pattern: str
    replace: Callable[[Column, FeistelCipher], Column]


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace the PII in ``text`` with pseudonyms and add a ``pii_spans`` column.

    Each span holds the value's ``kind`` and its ``start`` and exclusive ``end`` in code points.
    Offsets are the same before and after replacement. Invalid candidates are left unchanged.

    Each row is processed independently and in full, so duplicates get the same result and ids are
    ignored. Null and empty texts are returned unchanged, with no spans. An existing ``pii_spans``
    column is overwritten.
    """
    return with_struct_fields(docs, _replace_pii(F.col("text"), FeistelCipher(key)))


def depseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Reverse `pseudonymise`, given the same key."""
    return with_struct_fields(
        docs, _replace_pii(F.col("text"), FeistelCipher(key, inverse=True))
    )


def _replace_pii(text: Column, cipher: FeistelCipher) -> Column:
    def classify_and_replace(value: Column) -> Column:
        result = F.lit(None)
        for pii_type in reversed([_EMAIL_PII_TYPE, *_NUMERIC_PII_TYPES]):
            pseudonym = pii_type.replace(value, cipher).alias("new")
            replacement = F.struct(F.lit(pii_type.name).alias("kind"), pseudonym)
            result = F.when(
                value.rlike(f"^(?:{pii_type.pattern})$"), replacement
            ).otherwise(result)
        return result.withField("old", value)

    def apply_replacements(gaps: Column, replacements: Column) -> Column:
        def build_segment(value: Column, index: Column) -> Column:
            return F.concat(gaps[index], F.coalesce(value["new"], value["old"]))

        def build_span(value: Column, end: Column) -> Column:
            start = (end - F.length(value["old"])).alias("start")
            span = F.struct(value["kind"].alias("kind"), start, end.alias("end"))
            return F.when(value["new"].isNotNull(), span)

        segments = F.transform(replacements, build_segment)
        end_offsets = prefix_sums(
            F.transform(segments, lambda segment: F.length(segment))
        )
        full_text = F.concat(F.array_join(segments, ""), F.element_at(gaps, -1))
        return build_result(
            full_text,
            F.array_compact(F.zip_with(replacements, end_offsets, build_span)),
        )

    def build_result(new_text: Column, spans: Column) -> Column:
        return F.struct(new_text.alias("text"), spans.alias("pii_spans"))

    def replace_all(parts: Column) -> Column:
        return let(
            F.transform(parts["matches"], classify_and_replace),
            lambda replacements: apply_replacements(parts["gaps"], replacements),
        )

    numeric_pattern = f"{_NUMBER_START}(?:{'|'.join(pii_type.pattern for pii_type in _NUMERIC_PII_TYPES)}){_NUMBER_END}"
    combined_pattern = (
        f"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_PII_TYPE.pattern}|{numeric_pattern}"
    )
    parts = F.when(text.contains("@"), split_with_matches(text, combined_pattern))
    rewritten = let(
        parts.otherwise(split_with_matches(text, numeric_pattern)), replace_all
    )
    return F.when(text.rlike("[0-9@]"), rewritten).otherwise(
        build_result(text, F.array())
    )


def _split_chars(text: Column) -> Column:
    return F.split(text, "")


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _permute_digits(text: Column, cipher: FeistelCipher, tweak: str) -> Column:
    radices = F.array_repeat(F.lit(10), F.length(text))
    permuted = cipher.permute(_split_chars(text), radices, F.lit(tweak))
    return F.array_join(permuted.cast("array<string>"), "")


def _substitute_digits(template: Column, new_digits: Column) -> Column:
    """Replace the digits in ``template`` with ``new_digits``. The digit counts must match."""
    separators = F.split(template, "[0-9]", -1)
    interleaved = F.zip_with(
        separators, _split_chars(new_digits), lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(interleaved, "")


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, digit).otherwise(
            F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit]
        )

    weighted = F.transform(
        _split_chars(F.reverse(number)).cast("array<int>"), weight_digit
    )
    return F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x)


def _replace_card(value: Column, cipher: FeistelCipher) -> Column:
    def with_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            F.pmod(-_luhn_sum(F.concat(payload, F.lit("0"))), 10).cast("string"),
        )

    number = _extract_digits(value)
    middle_digits = _permute_digits(
        F.substring(number, 2, F.length(number) - 2), cipher, "card"
    )
    new_number = let(
        F.concat(F.substring(number, 1, 1), middle_digits), with_check_digit
    )
    return F.when(_luhn_sum(number) % 10 == 0, _substitute_digits(value, new_number))


def _iban_remainder(account: Column, country: Column, check_digits: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10)
        return (F.concat(remainder.cast("string"), char_value).cast("int") % 97).cast(
            "int"
        )

    rearranged = F.replace(F.concat(account, country, check_digits), F.lit(" "))
    return F.aggregate(_split_chars(rearranged), F.lit(0), update_remainder)


def _replace_iban(value: Column, cipher: FeistelCipher) -> Column:
    country = F.substring(value, 1, 2)
    account = F.substring(value, 5, F.length(value))

    def with_check_digits(bban: Column) -> Column:
        check_digits = (98 - _iban_remainder(bban, country, F.lit("00"))).cast("string")
        return F.concat(country, F.lpad(check_digits, 2, "0"), bban)

    new_account = _substitute_digits(
        account, _permute_digits(_extract_digits(account), cipher, "iban")
    )
    is_valid = account.rlike("[0-9]") & (with_check_digits(account) == value)
    return F.when(is_valid, let(new_account, with_check_digits))


def _replace_phone(value: Column, cipher: FeistelCipher) -> Column:
    number = _extract_digits(value)
    prefix_length = (value.startswith("+") | (F.length(number) > 10)).cast("int")
    permuted = _permute_digits(
        F.substring(number, prefix_length + 1, F.length(number)), cipher, "phone"
    )
    return _substitute_digits(value, F.concat(F.left(number, prefix_length), permuted))


def _replace_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""

    def format_ssn(permuted: Column) -> Column:
        area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, permuted[1] + 1, permuted[2] + 1)

    fields = F.split(value, "-").cast("array<int>")
    ranks = F.array(
        fields[0] - 1 - (fields[0] > 666).cast("int"), fields[1] - 1, fields[2] - 1
    )
    pseudonym = let(
        cipher.permute(ranks, F.lit([898, 99, 9999]), F.lit("ssn")), format_ssn
    )
    return F.when(~value.rlike("^(000|666|9)|-00-|0000$"), pseudonym)


def _replace_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    def select_by_width(octet: Column, values: list[int]) -> Column:
        return F.element_at(F.lit(values), F.length(octet.cast("int").cast("string")))

    def format_octet(octet: Column, rank: Column) -> Column:
        return F.lpad(
            (rank + select_by_width(octet, range_starts)).cast("string"),
            F.length(octet),
            "0",
        )

    range_starts = [0, 10, 100]
    range_sizes = [10, 90, 156]
    octets = F.split(value, r"\.")
    ranks = F.transform(
        octets, lambda octet: octet.cast("int") - select_by_width(octet, range_starts)
    )
    radices = F.transform(octets, lambda octet: select_by_width(octet, range_sizes))
    new_octets = F.zip_with(
        octets, cipher.permute(ranks, radices, F.lit("ipv4")), format_octet
    )
    return F.when(
        F.array_max(octets.cast("array<int>")) <= 255, F.array_join(new_octets, ".")
    )


def _replace_date(value: Column, cipher: FeistelCipher) -> Column:
    def format_date(permuted: Column) -> Column:
        iso_date = F.date_add(
            F.lit(_FIRST_DAY), permuted[0] * low_radix + permuted[1]
        ).cast("string")
        templates = [
            F.when(value.rlike(pattern), from_iso)
            for pattern, _, from_iso in _DATE_FORMATS
        ]
        return F.regexp_replace(iso_date, _DATE_FORMATS[0][0], F.coalesce(*templates))

    def permute_day(day_offset: Column) -> Column:
        day_digits = F.array(F.floor(day_offset / low_radix), day_offset % low_radix)
        pseudonym = let(
            cipher.permute(day_digits, F.lit(_DAY_RADICES), F.lit("date")), format_date
        )
        return F.when(day_offset.between(0, high_radix * low_radix - 1), pseudonym)

    high_radix, low_radix = _DAY_RADICES
    iso_date = value
    for pattern, to_iso, _ in _DATE_FORMATS:
        iso_date = F.regexp_replace(iso_date, pattern, to_iso)
    return let(F.datediff(iso_date.try_cast("date"), F.lit(_FIRST_DAY)), permute_day)


def _replace_email(value: Column, cipher: FeistelCipher) -> Column:
    def encode_char(char: Column) -> Column:
        lowercase = F.lower(char)
        matching_alphabets = F.filter(
            F.lit(_ALPHABETS), lambda alphabet: alphabet.contains(lowercase)
        )
        alphabet = F.coalesce(F.get(matching_alphabets, 0), lowercase)
        return F.struct(
            alphabet.alias("alphabet"),
            (F.position(lowercase, alphabet) - 1).alias("rank"),
            (lowercase != char).alias("capital"),
        )

    def decode_char(encoded_char: Column, rank: Column) -> Column:
        lowercase = F.substring(encoded_char["alphabet"], rank + 1, 1)
        return F.when(encoded_char["capital"], F.upper(lowercase)).otherwise(lowercase)

    def permute_chars(encoded_chars: Column) -> Column:
        radices = F.transform(
            encoded_chars["alphabet"], lambda alphabet: F.length(alphabet)
        )
        ranks = cipher.permute(encoded_chars["rank"], radices, F.lit("email"))
        return F.array_join(F.zip_with(encoded_chars, ranks, decode_char), "")

    tld = F.substring_index(value, ".", -1)
    prefix = F.left(value, F.length(value) - F.length(tld))
    return F.concat(
        let(F.transform(_split_chars(prefix), encode_char), permute_chars), tld
    )


_EMAIL_PII_TYPE = _PiiType(
    "email",
    rf"{_EMAIL_LOCAL_CHAR}++@(?:[A-Za-z0-9-]++\.){{1,16}}[A-Za-z]{{2,}}",
    _replace_email,
)
_NUMERIC_PII_TYPES = (
    _PiiType(
        "iban",
        "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _replace_iban,
    ),
    _PiiType(
        "card",
        "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        _replace_card,
    ),
    _PiiType("ipv4", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _replace_ipv4),
    _PiiType(
        "date", "|".join(pattern for pattern, _, _ in _DATE_FORMATS), _replace_date
    ),
    _PiiType("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", _replace_ssn),
    _PiiType(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[1-9](?:[ .()-]{0,2}[0-9]){7,14}",
        _replace_phone,
    ),
)
