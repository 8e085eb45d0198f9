"""Value rules applied while shredding and validating: trimming, id normalisation,
surrogate ids, defaults, event-time parsing and typed conversion.

Every function builds a Column expression; nothing runs row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from shredline.functions import variant as V

# White space removed at both ends of text: Unicode white space plus the ASCII
# information separators 0x1C-0x1F, the set Python's str.strip() removes.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# ISO-8601 instant: date, 'T', time, optional fraction, then Z or a +hh:mm/-hh:mm offset.
ISO_INSTANT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
# The same form without a zone.
ISO_LOCAL_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_RE = r"^[+-]?[0-9]+$"
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Kind of a parsed integer of 19 to 38 digits that does not fit 64 bits.
LONG_INTEGER_KIND = r"^DECIMAL\((19|2[0-9]|3[0-8]),0\)$"


def strip(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks, Unicode spaces) at both ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def normalize_id(v: Column) -> Column:
    """Identifier rule: a string becomes its trimmed text (NULL if blank), an integer
    its decimal text, a boolean ``true``/``false``; a number with a fraction or
    exponent, JSON null, a list or an object counts as missing (NULL).

    Integers beyond 64 bits are held as decimals without a fraction; up to 38 digits
    they keep every digit."""
    k = V.kind(v)
    text = F.try_variant_get(v, "$", "string")
    trimmed = strip(text)
    return (
        F.when(k == "STRING", F.when(trimmed != "", trimmed))
        .when(k.isin("BIGINT", "BOOLEAN"), text)
        .when(k.rlike(LONG_INTEGER_KIND), F.try_variant_get(v, "$", "decimal(38,0)").cast("string"))
        .otherwise(F.lit(None).cast("string"))
    )


def normalize_value(v: Column) -> Column:
    """Non-id rule: strings trimmed (case and inner spaces kept), numbers and booleans
    as their JSON text, lists and objects as JSON text, missing or null as NULL."""
    # A value that is no string is read as its JSON text, which has no white space at its ends.
    return strip(F.try_variant_get(v, "$", "string"))


def surrogate_id(*parts: Column) -> Column:
    """16 lowercase hex characters derived from the row's identity.

    Hashing (table, column, seq, element position) instead of drawing a random value
    means a retried batch produces the same ids, and distinct identities give
    distinct ids.
    """
    return F.substring(F.sha2(F.to_json(F.array(*[p.cast("string") for p in parts])), 256), 1, 16)


def required_default(value: Column, default: str | None) -> Column:
    """A missing required value takes ``default`` when it is text, else empty text."""
    return F.coalesce(value, F.lit(default if isinstance(default, str) else ""))


def event_time_status(text: Column) -> Column:
    """'ok' for an ISO-8601 instant with a zone, 'no_zone' for the same form without
    one, 'invalid' for anything else (missing, not text, compact or other layouts)."""
    ts = parse_instant(text)
    local = F.when(text.rlike(ISO_LOCAL_RE), F.try_to_timestamp(F.regexp_replace(text, "T", " ")))
    return (
        F.when(ts.isNotNull(), F.lit("ok"))
        .when(local.isNotNull(), F.lit("no_zone"))
        .otherwise(F.lit("invalid"))
    )


def parse_instant(text: Column) -> Column:
    """The instant of an ISO-8601 text with a zone; NULL otherwise."""
    return F.when(text.rlike(ISO_INSTANT_RE), text.try_cast("timestamp"))


def to_date_strict(text: Column) -> Column:
    """A real ``yyyy-MM-dd`` date; NULL for other layouts (``2025-04``, timestamps)."""
    return F.when(text.rlike(DATE_RE), F.try_to_date(text, "yyyy-MM-dd"))


def to_double_strict(text: Column) -> Column:
    """A number or numeric text as DOUBLE; NULL for anything else."""
    return F.when(text.rlike(NUMBER_RE), text.try_cast("double"))


def to_bigint_strict(text: Column) -> Column:
    """Integer text as BIGINT. Integral JSON numbers such as 20.0 are held as integer
    text after normalisation, so they pass; fractions do not."""
    return F.when(text.rlike(INTEGER_RE), text.try_cast("bigint"))


def convert(text: Column, data_type: str) -> Column:
    """Text converted to a spec type; NULL when it does not convert."""
    dt = data_type.upper()
    if dt == "DATE":
        return to_date_strict(text)
    if dt in ("DOUBLE", "FLOAT64"):
        return to_double_strict(text)
    if dt in ("BIGINT", "INT64"):
        return to_bigint_strict(text)
    if dt == "TIMESTAMP":
        return parse_instant(text)
    return text


def merged_text(v: Column) -> Column:
    """Text of a change value: strings without quotes, numbers as written, booleans,
    containers as JSON text, JSON null as NULL."""
    return V.as_text(v)
