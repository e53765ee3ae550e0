"""Column functions that clean text taken from directory pages and files.

All are native Spark expressions (no Python UDFs), so they run inside
whole-stage code generation next to the scan.

Whitespace follows Python's ``str.isspace`` (the collector strips with
Python), which is wider than Spark's ``trim``: it includes no-break spaces,
the Unicode space separators and the ASCII file/group/record/unit
separators. The set is derived from that rule at import time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python treats as whitespace.
PY_WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())

# The same set as a Java regex character class.
WS_CLASS = "[" + "".join(f"\\u{ord(ch):04x}" for ch in PY_WHITESPACE) + "]"

# Labels the search page puts in front of each listing field for screen readers.
NAME_LABEL = "navigates to more detail for"
ADDRESS_LABEL = "Address for this organisation is"
PHONE_LABEL = "Phone number for this organisation is"
DISTANCE_LABEL = "This organisation is"

# Phrases the reviews page uses around ratings, titles, dates and replies.
RATING_PATTERN = r"Rated ([0-9]+) star"
TITLE_PREFIX_PATTERN = r"Review titled" + WS_CLASS + "*"
DATE_PATTERN = r"(?U)Posted on (\d{1,2} \w+ \d{4})"
NO_REPLY_PATTERN = r"(?iu)has not yet replied\.\z"

# A plain decimal number: digits with an optional fraction.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"


def strip(col: Column) -> Column:
    """Remove leading and trailing whitespace, as Python's ``str.strip``."""
    return F.btrim(col, F.lit(PY_WHITESPACE))


def collapse_whitespace(col: Column) -> Column:
    """Turn each whitespace run into one space and drop the ends
    (``" ".join(text.split())``)."""
    return strip(F.regexp_replace(col, WS_CLASS + "+", " "))


def normalise_postcode(col: Column) -> Column:
    """Delete every U+0020 space and nothing else; null when nothing is left.

    Case, tabs and no-break spaces are kept, so ``' qa1 1aa'`` becomes
    ``'qa11aa'`` while ``'QA1 1AA'`` becomes ``'QA11AA'``.
    """
    squeezed = F.replace(col, F.lit(" "), F.lit(""))
    return F.when(squeezed != "", squeezed)


def plain_decimal(col: Column) -> Column:
    """The text as a double when it is a plain decimal number, else null."""
    return F.when(col.rlike(PLAIN_DECIMAL), col.cast("double"))


def first_without_label(nodes: Column, label: str) -> Column:
    """First clean text node that does not start with ``label``, else ``''``;
    null when the element (``nodes``) is absent."""
    kept = F.filter(nodes, lambda x: ~x.startswith(label))
    return F.when(nodes.isNotNull(), F.coalesce(F.get(kept, 0), F.lit("")))


def glued(nodes: Column) -> Column:
    """Clean text nodes joined with nothing."""
    return F.array_join(nodes, "")


def parse_distance(text: Column) -> Column:
    """``'0.4 miles away'`` -> 0.4; null without the phrase ``miles away`` or
    when what is left is not a plain number (``'1 mile away'``)."""
    number = strip(F.replace(text, F.lit("miles away"), F.lit("")))
    return F.when(text.contains("miles away"), plain_decimal(number))


def parse_rating(text: Column) -> Column:
    """The integer in the first ``Rated <digits> star`` (case-sensitive)."""
    digits = F.regexp_extract(text, RATING_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def clean_title(text: Column) -> Column:
    """Stripped title with every ``Review titled`` and the whitespace after it
    removed."""
    return strip(F.regexp_replace(strip(text), TITLE_PREFIX_PATTERN, ""))


def parse_review_date(text: Column) -> Column:
    """``'... Posted on 5 March 2024'`` -> ``'05/03/2024'``.

    The month must be a full English month name, in any case; impossible
    dates such as 31 February give null.
    """
    found = F.regexp_extract(text, DATE_PATTERN, 1)
    day = F.try_to_date(found, "d MMMM yyyy")
    return F.when(found != "", F.date_format(day, "dd/MM/yyyy"))


def real_reply(text: Column) -> Column:
    """Stripped reply text, or null for the placeholder ending in
    ``has not yet replied.`` (any case)."""
    stripped = strip(text)
    return F.when(~stripped.rlike(NO_REPLY_PATTERN), stripped)
