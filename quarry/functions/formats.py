"""Phone, email and date standardizers, their guards and full-value detectors.

Every function maps a string ``Column`` to a ``Column`` and compiles to native
Spark expressions, so whole-column rewrites stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PHONE_FORMAT = "phone number format"
EMAIL_FORMAT = "email format"
DATE_FORMAT = "date format"

# A cut between a phone number and its extension: a comma, or "ext" in any
# case. What is left of a longer marker holds no digits and goes with them.
PHONE_CUT = r"(?i),|ext"
# A spelled-out "at" between white space, in any case.
SPELLED_AT = r"(?i)\s+at\s+"
# An address whose domain has no dot: text, one "@", then no "@" and no ".".
DOTLESS_ADDRESS = r"^[^@]*@[^@.]+$"
# Guard patterns: four digits in a row; one well-formed address anywhere.
PHONE_GUARD = r"[0-9]{4}"
EMAIL_GUARD = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

# English month names in calendar order; a date may use the full name or its
# first three letters, in any case.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# Date layouts (mutually exclusive) and the readings each allows, tried in
# order, the first valid calendar date winning:
#   yyyy-M-d and yyyy/M/d   four-digit year, month, day, one separator kind
#   yyyyMMdd                eight digits
#   M/d/yyyy, M-d-yyyy      month first ...
#   d/M/yyyy, d-M-yyyy      ... then day first, when month first is invalid
#   MMM d, yyyy / MMMM d, yyyy
#   d MMM yyyy / d MMMM yyyy
YEAR_FIRST = r"^[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}$"
COMPACT = r"^[0-9]{8}$"
YEAR_LAST = r"^[0-9]{1,2}([-/])[0-9]{1,2}\1[0-9]{4}$"
NAME_FIRST = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"
NAME_MIDDLE = r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$"


def standardize_phone(phone: Column) -> Column:
    """``+digits``, plus `` Ext digits`` when an extension has digits.

    The text is cut at every comma and ``ext``/``extn`` marker; the first piece
    is the number and the second the extension, later pieces are dropped, and
    only ASCII digits survive. ``x`` is not a marker, no country code is added
    and no length is checked. NULL, or a number without digits, gives NULL.
    """
    pieces = F.split(phone, PHONE_CUT)
    number = F.regexp_replace(F.get(pieces, 0), "[^0-9]", "")
    extension = F.regexp_replace(F.coalesce(F.get(pieces, 1), F.lit("")), "[^0-9]", "")
    suffix = F.when(extension != "", F.concat(F.lit(" Ext "), extension)).otherwise(F.lit(""))
    return F.when(number == "", F.lit(None).cast("string")).otherwise(F.concat(F.lit("+"), number, suffix))


def standardize_email(email: Column) -> Column:
    """A spelled-out `` at `` becomes ``@``; a dotless domain gains ``.com`` once.

    No trimming or lower-casing; other text passes through and NULL stays NULL.
    """
    joined = F.regexp_replace(email, SPELLED_AT, "@")
    return F.when(joined.rlike(DOTLESS_ADDRESS), F.concat(joined, F.lit(".com"))).otherwise(joined)


def _month_number(name: Column) -> Column:
    lowered = F.lower(name)
    full = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), lowered)
    short = F.array_position(F.array(*[F.lit(m[:3]) for m in MONTH_NAMES]), lowered)
    return F.when(full > 0, full).when(short > 0, short).cast("int")


def _calendar_date(year: Column, month: Column, day: Column) -> Column:
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    usable = (year >= 1) & month.isNotNull() & day.isNotNull()
    return F.when(usable, F.try_to_date(iso, "yyyy-MM-dd"))


def _normalized(text: Column) -> Column:
    """Trim, drop a trailing time, and widen a trailing two-digit year."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    no_time = F.regexp_replace(trimmed, r" [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$", "")
    yy = F.regexp_extract(no_time, r"[/\- ]([0-9]{2})$", 1).cast("int")
    widen = (~no_time.rlike("[0-9]{4}")) & no_time.rlike(r"[/\- ][0-9]{2}$")
    century_year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000).cast("string")
    return F.when(widen, F.regexp_replace(no_time, F.lit(r"[0-9]{2}$"), century_year)).otherwise(no_time)


def _read_normalized(t: Column) -> Column:
    numbers = F.regexp_extract_all(t, F.lit("[0-9]+"), 0)

    def number(i: int) -> Column:
        return F.get(numbers, i).cast("int")

    month_name = _month_number(F.regexp_extract(t, "[A-Za-z]+", 0))
    return (
        F.when(t.rlike(YEAR_FIRST), _calendar_date(number(0), number(1), number(2)))
        .when(
            t.rlike(COMPACT),
            _calendar_date(F.substring(t, 1, 4).cast("int"), F.substring(t, 5, 2).cast("int"), F.substring(t, 7, 2).cast("int")),
        )
        .when(
            t.rlike(YEAR_LAST),
            F.coalesce(_calendar_date(number(2), number(0), number(1)), _calendar_date(number(2), number(1), number(0))),
        )
        .when(t.rlike(NAME_FIRST), _calendar_date(number(1), month_name, number(0)))
        .when(t.rlike(NAME_MIDDLE), _calendar_date(number(1), month_name, number(0)))
    )


def parse_date(text: Column) -> Column:
    """The first valid calendar date among the readings above, else NULL.

    The text is trimmed, a trailing ``H:MM`` or ``H:MM:SS`` time is dropped, and
    when no four digits stand in a row a trailing two-digit year after ``/``,
    ``-`` or a space becomes 19yy for 69 to 99 and 20yy for 00 to 68. The
    normalized text is bound once (a one-element ``transform``) so the layouts
    share it instead of repeating its expression.
    """
    readable = F.get(F.transform(F.array(_normalized(text)), _read_normalized), 0)
    # every reading needs a digit, so most text skips the parser entirely
    return F.when(text.rlike("[0-9]"), readable)


def standardize_date(text: Column) -> Column:
    """Mixed date spellings to ``yyyy-MM-dd``; partial, impossible or unreadable text gives NULL."""
    return F.date_format(parse_date(text), "yyyy-MM-dd")


def phone_guard(text: Column) -> Column:
    """Some value holds four ASCII digits in a row (evaluate with ``bool_or``)."""
    return text.rlike(PHONE_GUARD)


def email_guard(text: Column) -> Column:
    """A value contains a well-formed address."""
    return text.rlike(EMAIL_GUARD)


def date_guard(text: Column) -> Column:
    """A value reads as a date."""
    return parse_date(text).isNotNull()


STANDARDIZERS = {
    PHONE_FORMAT: standardize_phone,
    EMAIL_FORMAT: standardize_email,
    DATE_FORMAT: standardize_date,
}

GUARDS = {
    PHONE_FORMAT: phone_guard,
    EMAIL_FORMAT: email_guard,
    DATE_FORMAT: date_guard,
}


def is_phone_value(text: Column) -> Column:
    """The whole value is a phone number: after removing spaces, ``.``, ``-``,
    ``(``, ``)`` and any extension, an optional ``+`` then 7 to 15 digits."""
    number = F.get(F.split(text, PHONE_CUT), 0)
    compact = F.regexp_replace(number, r"[ .()\-]", "")
    return compact.rlike(r"^\+?[0-9]{7,15}$")


def is_email_value(text: Column) -> Column:
    """The whole value is an address: no white space, one ``@`` with text before
    it, and a domain holding a ``.`` that is neither first nor last."""
    return text.rlike(r"^[^\s@]+@[^\s@]+\.[^\s@]+$")


def is_date_value(text: Column) -> Column:
    return parse_date(text).isNotNull()


DETECTORS = {
    PHONE_FORMAT: is_phone_value,
    EMAIL_FORMAT: is_email_value,
    DATE_FORMAT: is_date_value,
}
