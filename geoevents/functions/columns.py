"""Column-level building blocks: name cleaning, casts, time parsing, keywords.

All of these return Spark ``Column`` expressions built from
``pyspark.sql.functions`` so that they run inside whole-stage code
generation on the executors.  Parsing never raises on bad input: a value
that does not read cleanly becomes NULL, whatever the session's ANSI
setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text layout of incident dates and publication times, ``MM/dd/yyyy hh:mm:ss a``: 12-hour clock with AM/PM.
EVENT_TIME_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
# Text layout of the date bounds given to the range report.
DATE_BOUND_FORMAT = "MM/dd/yyyy"
# Text layout of post timestamps (UTC).
POST_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The two arrest label texts a classifier may train on, exactly as written.
VALID_LABELS = ("true", "false")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- names


def clean_column_name(name: str) -> str:
    """Drop every space character from a header, keeping case and punctuation."""
    return name.replace(" ", "")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned name in one projection.

    Raises ``ValueError`` when two cleaned names are equal ignoring case,
    since Spark resolves column names case-insensitively by default and such
    a table could not be queried unambiguously.
    """
    cleaned = [clean_column_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, cleaned):
        key = new.lower()
        if key in seen:
            raise ValueError(
                f"column names {seen[key]!r} and {raw!r} both clean to {new!r} (ignoring case)"
            )
        seen[key] = raw
    return df.toDF(*cleaned)


# ---------------------------------------------------------------- numbers


def to_double(c: str | Column) -> Column:
    """Read decimal text as a double; unreadable text gives NULL.

    Type suffixes and hexadecimal forms (``38.2d``, ``0x1p3``) are not decimal text.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def finite(c: Column) -> Column:
    """True when a double is neither NULL, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def finite_double(c: str | Column) -> Column:
    """Decimal text as a finite double, or NULL (NaN and infinities included)."""
    d = to_double(c)
    return F.when(finite(d), d)


# ---------------------------------------------------------------- time


def parse_event_time(c: str | Column) -> Column:
    """Strictly parse a 12-hour date-time text; anything else gives NULL.

    The result is a wall-clock time without a zone, so it and the differences
    between such times are the same whatever the session's time zone.

    Unpadded parts, hours above 12, impossible days, ISO text, blanks, halves
    of the day other than AM or PM in capitals, and junk all give NULL.
    """
    text = _col(c)
    part = lambda start, length: F.substring(text, start, length)
    hour = part(12, 2).try_cast("int") % 12 + F.when(part(21, 1) == "P", 12).otherwise(0)
    day = F.concat_ws("-", part(7, 4), part(1, 2), part(4, 2))
    clock = F.concat(F.lpad(hour.cast("string"), 2, "0"), part(14, 6))
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.concat_ws(" ", day, clock).try_cast("timestamp_ntz"))


def parse_post_time(c: str | Column) -> Column:
    """Strictly parse a post's ``yyyy-MM-dd HH:mm:ss`` timestamp text, which is UTC whatever the session's time zone."""
    zoned = F.concat(_col(c), F.lit(" +00:00"))
    return F.try_to_timestamp(zoned, F.lit(f"{POST_TIME_FORMAT} xxx"))


def parse_date_bound(text: str, fmt: str = DATE_BOUND_FORMAT) -> Column:
    """A literal date bound at midnight; raises ``ValueError`` if it does not parse."""
    import datetime as _dt

    py_fmt = fmt.replace("MM", "%m").replace("dd", "%d").replace("yyyy", "%Y")
    try:
        value = _dt.datetime.strptime(text, py_fmt)
    except ValueError as exc:
        raise ValueError(f"unreadable date bound {text!r}; expected {fmt}") from exc
    if value.strftime(py_fmt) != text:
        raise ValueError(f"unreadable date bound {text!r}; expected {fmt}")
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


PERIOD_UNITS = ("year", "month", "day")


def check_period_unit(unit: str) -> str:
    """Lower-case a period unit name and reject anything but year, month or day."""
    u = unit.strip().lower()
    if u not in PERIOD_UNITS:
        raise ValueError(f"no period is called {unit!r}: {', '.join(PERIOD_UNITS)} are known")
    return u


def period_label(ts: str | Column, unit: str) -> Column:
    """The period a timestamp falls in: an int year, or unpadded ``y-m`` / ``y-m-d`` text.

    ``concat`` keeps NULL timestamps NULL, so unreadable dates form one group.
    """
    u = check_period_unit(unit)
    t = _col(ts)
    if u == "year":
        return F.year(t)
    if u == "month":
        return F.concat(F.year(t).cast("string"), F.lit("-"), F.month(t).cast("string"))
    return F.concat(
        F.year(t).cast("string"), F.lit("-"),
        F.month(t).cast("string"), F.lit("-"),
        F.dayofmonth(t).cast("string"),
    )


def month_label(ts: str | Column) -> Column:
    """Zero-padded ``yyyy-MM`` text of a timestamp, which sorts in calendar order."""
    return F.date_format(_col(ts), "yyyy-MM")


def weekday_iso(ts: str | Column) -> Column:
    """Day of the week, 1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(_col(ts)) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


# ---------------------------------------------------------------- text


def split_keywords(text: str | Column) -> Column:
    """Lower-case text and split it at every comma, untrimmed, empty pieces kept."""
    return F.split(F.lower(_col(text)), ",", -1)


def has_keyword(keywords: str | Column, keyword: str) -> Column:
    """True when an element equals the keyword exactly; NULL arrays never match."""
    return F.coalesce(F.array_contains(_col(keywords), F.lit(keyword)), F.lit(False))


def is_valid_label(c: str | Column) -> Column:
    """True for label text exactly ``true`` or ``false`` (after a cast to string)."""
    return F.coalesce(_col(c).cast("string").isin(*VALID_LABELS), F.lit(False))
