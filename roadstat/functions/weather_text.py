"""Column expressions that parse free-text weather report lines.

A good line reads::

    Observation logged in district of <code> on <dd/MM/yyyy> at <HH:mm>
    the post reported: <condition>

Each field is found on its own, as the text between an opening anchor (its
first occurrence) and the next closing anchor after it, so a damaged field
never shifts another one.  A missing anchor or an empty capture gives null.
The expressions are plain string functions, so parsing runs inside generated
code on the executors instead of in a per-row parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Opening and closing anchors of the three delimited fields; none needs escaping in a pattern.
CODE_ANCHORS = ("of ", " on")
DATE_ANCHORS = (" on ", " at")
TIME_ANCHORS = ("at ", " the")
CONDITION_ANCHOR = "reported: "

STRICT_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
STRICT_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"
BLANK_PATTERN = r"^\s*\z"


def between(text: Column, opening: str, closing: str) -> Column:
    """Text after the first ``opening`` up to the next ``closing``.

    One regular expression per field: the look-behind finds the first
    position after ``opening`` from which a ``closing`` follows; no later
    ``opening`` can succeed where the first one failed, so this is the text
    after the first ``opening``.  ``(?s)`` lets the text span any character."""
    pattern = f"(?s)(?<={opening}).*?(?={closing})"
    return F.nullif(F.regexp_substr(text, F.lit(pattern)), F.lit(""))


def after(text: Column, opening: str) -> Column:
    """Text after the first ``opening`` to the end, less one trailing CR."""
    pattern = f"(?s)(?<={opening}).*"
    rest = F.regexp_replace(F.regexp_substr(text, F.lit(pattern)), r"\r\z", "")
    return F.nullif(rest, F.lit(""))


def authority_code(text: Column) -> Column:
    return between(text, *CODE_ANCHORS)


def date_text(text: Column) -> Column:
    return between(text, *DATE_ANCHORS)


def time_text(text: Column) -> Column:
    return between(text, *TIME_ANCHORS)


def condition(text: Column) -> Column:
    return after(text, CONDITION_ANCHOR)


def _strict_timestamp(date: Column, hour: Column, minute: Column) -> Column:
    return F.try_make_timestamp_ntz(
        date.substr(7, 4).cast("int"),
        date.substr(4, 2).cast("int"),
        date.substr(1, 2).cast("int"),
        hour,
        minute,
        F.lit(0),
    )


def valid_date(date: Column) -> Column:
    """True when the text is exactly ``dd/MM/yyyy`` and a real date."""
    real = _strict_timestamp(date, F.lit(0), F.lit(0)).isNotNull()
    return F.coalesce(date.rlike(STRICT_DATE_PATTERN) & real, F.lit(False))


def valid_time(time: Column) -> Column:
    """True when the text is exactly ``HH:mm`` with 00-23 and 00-59."""
    return F.coalesce(time.rlike(STRICT_TIME_PATTERN), F.lit(False))


def report_timestamp(date: Column, time: Column) -> Column:
    """Strict ``dd/MM/yyyy`` plus strict ``HH:mm`` as a zone-free timestamp;
    null if either is malformed or the date does not exist.

    The two texts are bound once, as the element of a one-item array, and the
    checks read the bound values.  A filter on the result that the optimizer
    pushes below the parsing projection then evaluates each field's regular
    expression once instead of once per reference."""

    def stamp(pair: Column) -> Column:
        d, t = pair["d"], pair["t"]
        return F.when(
            d.rlike(STRICT_DATE_PATTERN) & t.rlike(STRICT_TIME_PATTERN),
            _strict_timestamp(d, t.substr(1, 2).cast("int"), t.substr(4, 2).cast("int")),
        )

    bound = F.array(F.struct(date.alias("d"), time.alias("t")))
    return F.transform(bound, stamp)[0]


def is_blank(text: Column) -> Column:
    return F.coalesce(text.rlike(BLANK_PATTERN), F.lit(True))
