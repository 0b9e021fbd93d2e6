"""Format-preserving pseudonyms for personal data, by a keyed Feistel network. Native expressions only.

Each format reads a valid value as a list of symbols, each below its own radix, such that every such list is a valid
value again: a card number without its check digit, say, or a date as a day number. The network permutes those lists,
so different values get different pseudonyms, equal values stay linked across documents and runs, and no table of
originals exists.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    get,
    greatest,
    isnotnull,
    lit,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

FEISTEL_ROUNDS = 10

# The 73,049 days of the years 1900 to 2099 are exactly 17 times 4,297.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)

_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# How dates are written, and the pattern of each. The first layout in which a text is a real day applies.
DATE_FORMATS = {
    "yyyy-MM-dd": rf"{_YEAR_PATTERN}-\d\d-\d\d",
    "yyyy/MM/dd": rf"{_YEAR_PATTERN}/\d\d/\d\d",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR_PATTERN}",
    "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR_PATTERN}",
    "dd/MM/yyyy": rf"\d\d/\d\d/{_YEAR_PATTERN}",
    "M/d/yyyy": rf"\d\d?/\d\d?/{_YEAR_PATTERN}",
    "MMMM d, yyyy": rf"{_MONTH_PATTERN} \d\d?, {_YEAR_PATTERN}",
    "d MMMM yyyy": rf"\d\d? {_MONTH_PATTERN} {_YEAR_PATTERN}",
}

# The countries whose international bank account numbers have so many characters (ISO 13616).
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}

_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"


@dataclass(frozen=True)
class PiiFormat:
    """One way of writing one kind of value. ``before`` and ``after`` keep it from matching inside something longer."""

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = isnotnull
    before: str = r"(?<![0-9A-Za-z])(?<!\d\.)"
    after: str = r"(?![0-9A-Za-z]|\.\d)"


def pseudonymise(docs: DataFrame, key: str, restore: bool = False) -> DataFrame:
    """``(doc_id, text, n_replaced, kinds)`` for every row; ``kinds`` names the replaced values in order.

    These are replaced, and keep their punctuation:

    - ``card``: 13 to 19 digits that pass the Luhn check. The first digit stays and the check digit is valid again.
    - ``iban``: account numbers of the ``IBAN_COUNTRIES`` with right check digits, which are right again afterwards.
    - ``phone``: North American numbers, and others of 8 to 15 digits after a plus. The last ten digits change.
    - ``ssn``: social security numbers with an area, group and serial that can be issued.
    - ``ipv4``: four numbers up to 255, each of which keeps its width.
    - ``date``: real days from 1900 to 2099 in the ``DATE_LAYOUTS``. One day has one pseudonym in every layout.
    - ``email``: the ASCII letters and digits before the at sign.

    Look-alikes that fail validation stay, and so does everything else. With ``restore`` the same key turns pseudonyms
    back. Only a value with two readings can come back differently, if its pseudonym is valid in the earlier one: a
    date with slashes, or a card that is the last four of five groups of digits.

    Every row is treated on its own, in time linear in its length and without a shuffle, so ids may be null or repeat.
    A null text stays null and an empty one empty, with nothing replaced. No rows give no rows.
    """
    found = docs.select(
        "doc_id", "text", _build_replacements(col("text"), key, restore).alias("found")
    )
    kinds = array_compact(col("found.kind"))
    return found.select(
        "doc_id",
        _apply_replacements(col("text"), col("found.text")).alias("text"),
        size(kinds).cast("long").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def pseudonymise_text(text: Column, key: str) -> Column:
    """The text that ``pseudonymise`` gives, as an expression for tables whose other columns are to stay."""
    return _apply_replacements(
        text, _build_replacements(text, key, restore=False)["text"]
    )


def feistel_permute(
    symbols: Column, key: str, tweak: Column, restore: bool = False
) -> Column:
    """Permute a list of ``(value, radix)``; the result lists the new values.

    The halves of the network are the even and the odd positions. Each step adds, to every symbol of one half, a keyed
    SHA-256 of the other half. Query plans show a digest of the key that is as good as the key, so guard event logs.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    secret = lit(sha256(key.encode()).hexdigest())
    radices = symbols["radix"]
    steps = lit(list(range(FEISTEL_ROUNDS)))

    def mix(values: Column, step: Column) -> Column:
        other_half = F.filter(values, lambda _, position: (position + step) % 2 == 1)

        def shifted(value: Column, position: Column) -> Column:
            message = [
                part.cast("string")
                for part in (secret, tweak, radices, step, position, other_half)
            ]
            shift = conv(
                substring(sha2(concat_ws("|", *message), 256), 1, 15), 16, 10
            ).cast("long")
            moved = pmod(
                value - shift if restore else value + shift, get(radices, position)
            ).cast("int")
            return when((position + step) % 2 == 0, moved).otherwise(value)

        return transform(values, shifted)

    return aggregate(reverse(steps) if restore else steps, symbols["value"], mix)


def _build_replacements(text: Column, key: str, restore: bool) -> Column:
    """``(kind, text)`` for every candidate in the text; one that is valid in no format has no kind and stays."""

    def read(found: Column) -> Column:
        readings = [
            when(
                found.rlike(rf"\A(?:{form.pattern})\z"),
                when(
                    form.is_valid(found),
                    _match_struct(found, number, form.kind, form.read(found)),
                ),
            )
            for number, form in enumerate(FORMATS)
        ]
        return coalesce(*readings, _match_struct(found, None, None, lit(None)))

    def permute(reading: Column) -> Column:
        return reading.withField(
            "symbols",
            feistel_permute(reading["symbols"], key, reading["kind"], restore),
        )

    def write(reading: Column) -> Column:
        written = [
            when(
                reading["format"] == number,
                form.write(reading["text"], reading["symbols"]),
            )
            for number, form in enumerate(FORMATS)
        ]
        return struct(
            reading["kind"].alias("kind"),
            coalesce(*written, reading["text"]).alias("text"),
        )

    candidates = when(
        _may_contain_pii(text), regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0)
    ).otherwise(array())
    return reduce(transform, (read, permute, write), candidates)


def _match_struct(
    found: Column, number: int | None, kind: str | None, symbols: Column
) -> Column:
    return struct(
        found.alias("text"),
        lit(number).alias("format"),
        lit(kind).alias("kind"),
        symbols.alias("symbols"),
    )


def _apply_replacements(text: Column, replacements: Column) -> Column:
    parts = zip_with(
        split(text, _CANDIDATE_PATTERN),
        replacements,
        lambda between, value: concat_ws("", between, value),
    )
    return when(_may_contain_pii(text), array_join(parts, "")).otherwise(text)


def _may_contain_pii(text: Column) -> Column:
    return text.rlike("[0-9@]")


def _symbol(value: Column, radix: Column | int) -> Column:
    return struct(value.cast("int").alias("value"), lit(radix).alias("radix"))


def _extract_numbers(text: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(text, lit(pattern), 0).cast("array<int>")


def _replace_digits(text: Column, new_digits: Column, digit: str = r"\d") -> Column:
    parts = zip_with(
        split(text, digit),
        new_digits,
        lambda gap, new: concat_ws("", gap, new.cast("string")),
    )
    return array_join(parts, "")


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _get_alphabet(character: Column) -> Column:
    alphabets = (ascii_lowercase, ascii_uppercase, digits)
    return coalesce(
        *[when(lit(letters).contains(character), letters) for letters in alphabets],
        character,
    )


def _text_to_symbols(text: Column) -> Column:
    """Every character as a symbol of its alphabet. All but ASCII letters and digits are alone in theirs."""
    return transform(
        _split_characters(text),
        lambda c: _symbol(
            F.position(c, _get_alphabet(c)) - 1, F.length(_get_alphabet(c))
        ),
    )


def _values_to_characters(text: Column, values: Column) -> Column:
    return zip_with(
        _split_characters(text),
        values,
        lambda c, value: substring(_get_alphabet(c), value + 1, lit(1)),
    )


def _card_format() -> PiiFormat:
    def luhn_remainder(number: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = transform(
            reverse(number),
            lambda d, at: when(at % 2 == 1, get(doubled, d)).otherwise(d),
        )
        return aggregate(terms, lit(0), lambda total, term: total + term) % 10

    def read(text: Column) -> Column:
        return transform(
            F.slice(_extract_numbers(text), 2, size(_extract_numbers(text)) - 2),
            lambda digit: _symbol(digit, 10),
        )

    def write(text: Column, values: Column) -> Column:
        body = concat(F.slice(_extract_numbers(text), 1, 1), values)
        return _replace_digits(
            text, array_append(body, pmod(-luhn_remainder(array_append(body, 0)), 10))
        )

    pattern = r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
    return PiiFormat(
        "card",
        pattern,
        read,
        write,
        lambda text: luhn_remainder(_extract_numbers(text)) == 0,
    )


def _five_group_card_format(pattern: str, start: int) -> PiiFormat:
    """A card in four groups beside a fifth, such as a year. Only the check digit tells which four are the card."""
    card = _card_format()

    def number(text: Column) -> Column:
        return substring(text, start, 19)

    return PiiFormat(
        card.kind,
        pattern,
        lambda text: card.read(number(text)),
        lambda text, values: overlay(text, card.write(number(text), values), start),
        lambda text: card.is_valid(number(text)),
        after=r"(?![0-9A-Za-z@]|[./-]\d| \d{4})",
    )


def _iban_format() -> PiiFormat:
    def account(text: Column) -> Column:
        return regexp_replace(text, "^....| ", "")

    def heading(text: Column, characters: Column) -> Column:
        """The text's country, and the check digits that an account of these characters has there."""

        def carried(remainder: Column, character: Column) -> Column:
            value = conv(character, 36, 10).cast("int")
            return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

        country = substring(text, 1, 2)
        remainder = aggregate(
            concat(characters, _split_characters(country)), lit(0), carried
        )
        return format_string("%s%02d", country, 98 - remainder * 100 % 97)

    def is_valid(text: Column) -> Column:
        return text.startswith(heading(text, _split_characters(account(text))))

    def write(text: Column, values: Column) -> Column:
        changed = _values_to_characters(account(text), values)
        return _replace_digits(
            text,
            concat(_split_characters(heading(text, changed)), changed),
            digit="[0-9A-Z]",
        )

    by_length = [
        rf"(?:{'|'.join(countries.split())})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    pattern = rf"(?=[A-Z][A-Z]\d)(?:{'|'.join(by_length)})"
    return PiiFormat(
        "iban", pattern, lambda text: _text_to_symbols(account(text)), write, is_valid
    )


def _phone_format() -> PiiFormat:
    def kept_digits(text: Column) -> Column:
        return greatest(
            size(_extract_numbers(text)) - 10, text.startswith("+").cast("int")
        )

    def ranges(text: Column) -> Column:
        """An area code or exchange that begins with 2-9, as those in service do, still does afterwards."""

        def range_of(digit: Column, position: Column) -> Column:
            leads = position.isin(0, 3)
            lowest = when(leads & (digit >= 2), 2).otherwise(0)
            radix = when(~leads, 10).when(digit >= 2, 8).otherwise(2)
            return struct(
                digit.alias("digit"), lowest.alias("lowest"), radix.alias("radix")
            )

        return transform(
            F.slice(_extract_numbers(text), kept_digits(text) + 1, 10), range_of
        )

    def read(text: Column) -> Column:
        return transform(
            ranges(text),
            lambda place: _symbol(place["digit"] - place["lowest"], place["radix"]),
        )

    def write(text: Column, values: Column) -> Column:
        changed = zip_with(
            ranges(text), values, lambda place, value: place["lowest"] + value
        )
        return _replace_digits(
            text, concat(F.slice(_extract_numbers(text), 1, kept_digits(text)), changed)
        )

    north_american = r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}|\+1(?: \d{3}){2} \d{4}"
    international = r"\+[1-9](?:[ -]?\(?\d\)?){6,13}[ -]?\d"
    return PiiFormat(
        "phone",
        f"{north_american}|{international}",
        read,
        write,
        after=r"(?![0-9A-Za-z]|[.-]\d)",
    )


def _ssn_format() -> PiiFormat:
    def is_valid(text: Column) -> Column:
        return ~text.rlike("^(?:000|666|9)|-00-|-0000")

    def read(text: Column) -> Column:
        area, group, serial = (
            _extract_numbers(text, r"\d+")[part] for part in range(3)
        )
        area_number = area - 1 - (area > 666).cast("int")
        return array(
            _symbol(area_number, 898), _symbol(group - 1, 99), _symbol(serial - 1, 9999)
        )

    def write(_: Column, values: Column) -> Column:
        area = values[0] + 1 + (values[0] + 1 >= 666).cast("int")
        return format_string("%03d-%02d-%04d", area, values[1] + 1, values[2] + 1)

    return PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        read,
        write,
        is_valid,
        after=r"(?![0-9A-Za-z]|[.-]\d)",
    )


def _ipv4_format() -> PiiFormat:
    def octets(text: Column) -> Column:
        return _extract_numbers(text, r"\d+")

    def by_width(octet: Column, *choices: int) -> Column:
        return get(lit(list(choices)), F.length(octet.cast("string")) - 1)

    def read(text: Column) -> Column:
        return transform(
            octets(text),
            lambda n: _symbol(n - by_width(n, 0, 10, 100), by_width(n, 10, 90, 156)),
        )

    def write(text: Column, values: Column) -> Column:
        changed = zip_with(
            octets(text),
            values,
            lambda octet, value: by_width(octet, 0, 10, 100) + value,
        )
        return array_join(changed.cast("array<string>"), ".")

    pattern = r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})"
    return PiiFormat(
        "ipv4", pattern, read, write, lambda text: array_max(octets(text)) <= 255
    )


def _date_format(layout: str, pattern: str) -> PiiFormat:
    periods, period_days = DAY_RADICES

    def read(text: Column) -> Column:
        day = datediff(try_to_date(text, layout), lit(FIRST_DAY))
        return array(
            _symbol(floor(day / period_days), periods),
            _symbol(day % period_days, period_days),
        )

    def write(_: Column, values: Column) -> Column:
        return date_format(
            date_add(lit(FIRST_DAY), values[0] * period_days + values[1]), layout
        )

    def is_valid(text: Column) -> Column:
        return try_to_date(text, layout).isNotNull()

    return PiiFormat(
        "date",
        pattern,
        read,
        write,
        is_valid,
        after=r"(?:(?=T\d\d)|(?![0-9A-Za-z]|\.\d))",
    )


def _email_format() -> PiiFormat:
    def read(text: Column) -> Column:
        return _text_to_symbols(substring_index(text, "@", 1))

    def write(text: Column, values: Column) -> Column:
        changed = _values_to_characters(substring_index(text, "@", 1), values)
        return concat_ws("@", array_join(changed, ""), substring_index(text, "@", -1))

    pattern = _EMAIL_LOCAL_CHAR + r"{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,63}"
    return PiiFormat(
        "email", pattern, read, write, before=f"(?<!{_EMAIL_LOCAL_CHAR})", after=""
    )


FORMATS: Sequence[PiiFormat] = (
    _email_format(),
    _iban_format(),
    _five_group_card_format(r"[2-6]\d{3}(?: \d{4}){4}", start=1),
    _five_group_card_format(r"[2-6]\d{3} [2-6]\d{3}(?:[ -]\d{4}){3}", start=6),
    _card_format(),
    _phone_format(),
    _ssn_format(),
    _ipv4_format(),
    *(_date_format(layout, pattern) for layout, pattern in DATE_FORMATS.items()),
)


def _build_combined_pattern(formats: Sequence[PiiFormat]) -> str:
    """One pattern for all formats. They share their look-behinds, so that the middle of a word costs two tests."""
    bodies: dict[str, list[str]] = {}
    for form in formats:
        bodies.setdefault(form.before, []).append(f"(?:{form.pattern}){form.after}")
    return "|".join(
        f"{before}(?:{'|'.join(choices)})" for before, choices in bodies.items()
    )


_CANDIDATE_PATTERN = _build_combined_pattern(FORMATS)
