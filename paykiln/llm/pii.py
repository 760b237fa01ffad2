"""Format-preserving PII pseudonymization using only built-in Spark functions.

A single regex finds the candidates in a text. Each is validated, parsed as a mixed-radix number,
permuted with a secret key and written back in the same format and length. Equal values map to the
same pseudonym in every document without a lookup table, so no shuffle is needed.

Pseudonyms are themselves valid: card numbers pass the Luhn check and dates are real calendar dates.
As with any permutation, a value maps to itself with probability 1/N for a format with N values.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    floor,
    format_string,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from paykiln.llm.columns import with_struct_fields
from paykiln.llm.feistel import let, permute

# Dates are permuted within the years 1900 to 2099, which span 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
_YEAR_PATTERN = r"(?:19|20)\d\d"

_MAILBOX_PATTERN = r"[\w\xC0-\x{24F}][\w\xC0-\x{24F}.%+-]{0,63}+"
_SECRET_LABEL_PATTERN = r"(?i:password|passwd|secret|token|api[_-]?key)[\x22']? {0,2}(?:= {0,2}[\x22']?|: ?[\x22'])"

# Access token prefixes of some widely used services.
_TOKEN_PREFIX_PATTERN = (
    r"(?:gh[pousr]_|github_pat_|glpat-|xox[abpr]-|[sr]k_(?:live|test)_)"
)

# Eight hextets, or at least three around a double colon. Shorter matches tend to be identifiers.
_HEXTET_PATTERN = r"\p{XDigit}{1,4}+"
_IPV6_PATTERN = (
    rf"(?<!:){_HEXTET_PATTERN}(?:(?::{_HEXTET_PATTERN}){{7}}|(?::{_HEXTET_PATTERN}){{1,5}}:(?::{_HEXTET_PATTERN}){{1,5}}"
    rf"|:(?::{_HEXTET_PATTERN}){{2,6}})(?![:.]\p{{XDigit}})"
)
# Six hex pairs. The hyphenated form must contain a letter, to avoid matching lists of numbers.
_MAC_PATTERN = (
    r"(?<!\p{XDigit}[:-])\p{XDigit}{2}(?:(?::\p{XDigit}{2}){5}"
    r"|(?!(?<=\d\d)(?:-\d\d){5})(?:-\p{XDigit}{2}){5})(?![:-]\p{XDigit})"
)


@dataclass(frozen=True)
class PiiType:
    """A regex without capture groups, and a function from (key, match) to a pseudonym.

    The pseudonym is null for an invalid match. Every match must lie within one line and contain a
    match of ``hint``, a much simpler regex used to prefilter lines.
    """

    name: str
    pattern: str
    pseudonym: Callable[[Column, Column], Column]
    hint: str = r"[0-9@=:_-]"


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _extract_digits(text: Column) -> Column:
    return _extract_matches(text, "[0-9]").cast("array<bigint>")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of ``pattern`` in the text with ``replacements``, in order."""
    segments = zip_with(
        split(text, pattern),
        replacements.cast("array<string>"),
        lambda segment, value: concat_ws("", segment, value),
    )
    return array_join(segments, "")


def _permute_chars(key: Column, tweak: str, text: Column, letters: int = 26) -> Column:
    """Permute digits to digits, and ASCII letters within the first ``letters`` of the alphabet.

    Case is preserved and does not affect the permutation.
    """

    def permute_codes(codes: Column) -> Column:
        base_codes = transform(
            codes,
            lambda code: when(code >= ord("a"), ord("a"))
            .when(code >= ord("A"), ord("A"))
            .otherwise(ord("0")),
        )
        radices = transform(
            codes, lambda code: when(code >= ord("A"), letters).otherwise(10)
        )
        offsets = permute(
            key, tweak, zip_with(codes, base_codes, lambda a, b: a - b), radices
        )
        return zip_with(offsets, base_codes, lambda offset, base: F.char(offset + base))

    codes = transform(_extract_matches(text, "[0-9A-Za-z]"), lambda char: F.ascii(char))
    return _replace_matches(text, "[0-9A-Za-z]", let(codes, permute_codes))


def _permute_after_prefix(head: str, tweak: str, key: Column, value: Column) -> Column:
    """Preserve the prefix matching the regex ``head`` and permute the rest of the value."""
    suffix = regexp_replace(value, f"^(?:{head})", "")
    return concat(
        regexp_extract(value, f"^(?:{head})", 0), _permute_chars(key, tweak, suffix)
    )


def _pseudonymize_hex(tweak: str, key: Column, value: Column) -> Column:
    return _permute_chars(key, tweak, value, letters=6)


def _pseudonymize_email(key: Column, value: Column) -> Column:
    """Permute mailbox and host separately, so addresses that share a host still share one."""
    host = regexp_extract(value, r"@(.*)\.", 1)
    return format_string(
        "%s@%s.%s",
        _permute_chars(key, "mailbox", substring_index(value, "@", 1)),
        _permute_chars(key, "host", host),
        substring_index(value, ".", -1),
    )


def _with_luhn_digit(digits: Column) -> Column:
    weighted = transform(
        reverse(digits),
        lambda digit, i: when(i % 2 == 1, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    total = aggregate(weighted, lit(0).cast("bigint"), lambda acc, digit: acc + digit)
    return array_append(digits, pmod(-total, lit(10)))


def _pseudonymize_card(key: Column, value: Column) -> Column:
    """Permute a card number, keeping the first (network) digit and recomputing the check digit."""

    def permute_digits(digits: Column) -> Column:
        n_middle = size(digits) - 2
        middle = permute(
            key, "card", F.slice(digits, 2, n_middle), array_repeat(lit(10), n_middle)
        )
        new_digits = let(concat(F.slice(digits, 1, 1), middle), _with_luhn_digit)
        is_valid = _with_luhn_digit(F.slice(digits, 1, n_middle + 1)) == digits
        return when(is_valid, _replace_matches(value, "[0-9]", new_digits))

    return let(_extract_digits(value), permute_digits)


def _pseudonymize_iban(key: Column, value: Column) -> Column:
    """Permute an IBAN, keeping the country code and recomputing the two mod-97 check digits."""
    country = value.substr(1, 2)
    account = value.substr(5, 64)

    def build_iban(account: Column) -> Column:
        chars = _extract_matches(concat(account, country, lit("00")), "[0-9A-Z]")
        remainder = aggregate(
            chars,
            lit(0),
            lambda acc, char: concat(acc, conv(char, 36, 10)).cast("int") % 97,
        )
        return format_string("%s%02d%s", country, 98 - remainder, account)

    return when(
        build_iban(account) == value,
        let(_permute_chars(key, "iban", account), build_iban),
    )


def _pseudonymize_nanp_phone(key: Column, value: Column) -> Column:
    """Permute a NANP number, keeping a leading 1. Area code and exchange still start with 2-9."""
    min_digits = [2, 0, 0, 2, 0, 0, 0, 0, 0, 0]

    def permute_digits(digits: Column) -> Column:
        offsets = zip_with(
            F.slice(digits, -10, 10), lit(min_digits), lambda digit, low: digit - low
        )
        offsets = permute(key, "phone", offsets, lit([10 - low for low in min_digits]))
        new_digits = zip_with(
            offsets, lit(min_digits), lambda offset, low: offset + low
        )
        return concat(F.slice(digits, 1, size(digits) - 10), new_digits)

    return _replace_matches(value, "[0-9]", let(_extract_digits(value), permute_digits))


def _pseudonymize_international_phone(key: Column, value: Column) -> Column:
    """Permute a phone number, keeping the first two digits, which identify the region."""
    digits = _extract_digits(value)
    suffix = F.slice(digits, 3, size(digits) - 2)
    permuted = permute(key, "phone", suffix, array_repeat(lit(10), size(suffix)))
    return _replace_matches(value, "[0-9]", concat(F.slice(digits, 1, 2), permuted))


def _pseudonymize_ssn(key: Column, value: Column) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 except 666, nonzero group and serial."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    offsets = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return when(
        is_valid, let(permute(key, "ssn", offsets, lit([898, 99, 9999])), format_ssn)
    )


def _pseudonymize_ipv4(key: Column, value: Column) -> Column:
    """Permute an IPv4 address, preserving each octet's width (0-9, 10-99 or 100-255)."""
    parts = split(value, r"\.")
    octets = parts.cast("array<int>")

    def choose_by_width(one_digit: int, two_digits: int, three_digits: int) -> Column:
        return transform(
            octets,
            lambda octet: when(octet < 10, one_digit)
            .when(octet < 100, two_digits)
            .otherwise(three_digits),
        )

    lower_bounds = choose_by_width(0, 10, 100)
    offsets = zip_with(octets, lower_bounds, lambda octet, low: octet - low)
    offsets = permute(key, "ip", offsets, choose_by_width(10, 90, 156))
    new_parts = zip_with(
        offsets, lower_bounds, lambda offset, low: (offset + low).cast("string")
    )
    padded = zip_with(new_parts, parts, lambda new, old: lpad(new, length(old), "0"))
    return when(array_max(octets) <= 255, array_join(padded, "."))


def _pseudonymize_date(order: str, key: Column, value: Column) -> Column:
    """Permute a date whose fields are in ``order``, e.g. "ymd". All orders share one mapping."""
    parts = _extract_matches(value, r"\d+")
    date = concat_ws("-", *(parts[order.index(unit)] for unit in "ymd")).try_cast(
        "date"
    )
    epoch = lit(_FIRST_DAY).cast("date")
    radix = _DAY_RADICES[0]
    day_offset = date_diff(date, epoch)
    digits = array(day_offset % radix, floor(day_offset / radix))

    def format_date(new_digits: Column) -> Column:
        new_date = date_add(epoch, (new_digits[0] + new_digits[1] * radix).cast("int"))
        new_parts = split(new_date.cast("string"), "-")
        return _replace_matches(
            value, r"\d+", array(*(new_parts["ymd".index(unit)] for unit in order))
        )

    permuted = permute(key, "date", digits, lit(list(_DAY_RADICES)))
    return when(date.isNotNull(), let(permuted, format_date))


# If two patterns match at the same position, the one listed first takes precedence.
PII_TYPES = (
    PiiType(
        "email",
        _MAILBOX_PATTERN + r"@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiType(
        "secret",
        _SECRET_LABEL_PATTERN + r"[\w+/!#$%&*@^~.-]{6,}+",
        partial(_permute_after_prefix, _SECRET_LABEL_PATTERN, "secret"),
    ),
    PiiType(
        "secret",
        r"A[KS]IA[0-9A-Z]{16}",
        partial(_permute_after_prefix, "A[KS]IA", "secret"),
        "IA",
    ),
    PiiType(
        "secret",
        _TOKEN_PREFIX_PATTERN + r"[\w-]{20,}+",
        partial(_permute_after_prefix, _TOKEN_PREFIX_PATTERN, "secret"),
    ),
    PiiType("ip", _IPV6_PATTERN, partial(_pseudonymize_hex, "ip")),
    PiiType("mac", _MAC_PATTERN, partial(_pseudonymize_hex, "mac")),
    PiiType(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    PiiType(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    PiiType(
        "phone",
        r"(?:\+1[ .-]?|1-)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])[2-9]\d\d[ .-]\d{4}"
        r"|\+1 ?[2-9]\d\d ?[2-9]\d\d[ -]?\d{4}",
        _pseudonymize_nanp_phone,
    ),
    PiiType(
        "phone",
        r"\+[1-9](?:[ -]?\(?\d\)?){6,13}[ -]?\d(?![./-]\d)",
        _pseudonymize_international_phone,
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiType("ip", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ipv4),
    PiiType(
        "date",
        _YEAR_PATTERN + r"(?:-\d\d-|/\d\d/)\d\d",
        partial(_pseudonymize_date, "ymd"),
    ),
    PiiType(
        "date",
        r"(?:0\d|1[0-2])/\d\d/" + _YEAR_PATTERN,
        partial(_pseudonymize_date, "mdy"),
    ),
    PiiType(
        "date",
        r"\d\d(?:\.\d\d\.|/\d\d/)" + _YEAR_PATTERN,
        partial(_pseudonymize_date, "dmy"),
    ),
)


def _replace_pii(text: Column, secret: str, pii_types: Sequence[PiiType]) -> Column:
    """Return a struct of the pseudonymized ``text`` and the PII types ``replaced`` in it."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = lit(hashlib.sha256(secret.encode()).hexdigest())
    alternation = "|".join(pii_type.pattern for pii_type in pii_types)
    # A match must not be adjacent to a letter or digit, except for the time that may follow a date.
    pattern = rf"(?<![0-9A-Za-z])(?:{alternation})(?:(?![0-9A-Za-z])|(?=T\d\d:))"

    def pseudonymize_match(value: Column) -> Column:
        branches = (
            when(
                value.rlike(f"^(?:{pii_type.pattern})$"),
                struct(
                    lit(pii_type.name).alias("kind"),
                    pii_type.pseudonym(key, value).alias("new"),
                ),
            )
            for pii_type in pii_types
        )
        return struct(value.alias("old"), coalesce(*branches).alias("verdict"))

    def apply_replacements(matches: Column) -> Column:
        replacements = transform(
            matches, lambda m: coalesce(m["verdict"]["new"], m["old"])
        )
        valid = F.filter(matches["verdict"], lambda result: result["new"].isNotNull())
        return struct(
            when(size(valid) > 0, _replace_matches(text, pattern, replacements))
            .otherwise(text)
            .alias("text"),
            valid["kind"].alias("replaced"),
        )

    prefilter = "|".join(dict.fromkeys(pii_type.hint for pii_type in pii_types))
    lines = F.filter(
        split(coalesce(text, lit("")), "\n"), lambda line: line.rlike(prefilter)
    )
    return let(
        transform(
            _extract_matches(array_join(lines, "\n"), pattern), pseudonymize_match
        ),
        apply_replacements,
    )


def pseudonymize(
    docs: DataFrame, secret: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Pseudonymize ``text`` and add ``replaced``, the PII type of each replaced value, in order.

    Anyone who knows the secret or can read the job's query plan can reverse the pseudonyms.

    Null and empty texts are unchanged, with nothing replaced. Candidates that fail validation are
    left as is. Each row is processed in full and independently, including duplicates. Other columns
    are preserved, except an existing ``replaced``. Empty input yields empty output.
    """
    return with_struct_fields(
        docs, _replace_pii(col("text").cast("string"), secret, pii_types)
    )


def pseudonymized_text(
    text: Column, secret: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> Column:
    """Return only the text column that :func:`pseudonymize` produces."""
    return _replace_pii(text.cast("string"), secret, pii_types)["text"]
