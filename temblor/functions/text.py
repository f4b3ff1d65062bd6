"""Text built from event columns: chart labels, the map label and fetch URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from temblor.functions.clocks import utc_text

# The caption style of the map label's spans.
SPAN_OPEN = '<span style="font-size: 20px;">'
SPAN_CLOSE = "</span>"

# Base address of the feed service and the floor the 5-minute fetch asks for.
FEED_SERVICE_BASE = "https://quakes.example.net/fdsnws/event/1/query"
DEFAULT_MIN_MAGNITUDE = "0"
DAILY_FEED_URL = "https://quakes.example.net/feeds/v2/day/all_events.geojson"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_label(hour: Column | str) -> Column:
    """Hour 7 becomes ``07:00 - 07:59``."""
    h = _col(hour)
    return F.format_string("%02d:00 - %02d:59", h, h)


def html_escape(text: Column | str) -> Column:
    """Escape ``&``, ``<`` and ``>`` (in that order, so nothing is escaped twice)."""
    t = _col(text)
    return F.replace(F.replace(F.replace(t, F.lit("&"), F.lit("&amp;")),
                               F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def plain_double_text(x: Column) -> Column:
    """Shortest round-trip decimal of a double, without exponent, at least one decimal.

    Spark writes doubles outside [1e-3, 1e7) in scientific notation (``1.0E-4``); those are
    expanded by moving the decimal point, so 1.0E-4 gives ``0.0001`` and 1.5E7 gives
    ``15000000.0``.
    """
    s = x.cast("string")
    pattern = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, pattern, 1)
    lead = F.regexp_extract(s, pattern, 2)
    frac = F.regexp_extract(s, pattern, 3)
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    exp = F.regexp_extract(s, pattern, 4).cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), lead, frac)
    digits = F.length(frac)
    large = F.when(
        digits <= exp,
        F.concat(sign, lead, frac, F.repeat(F.lit("0"), exp - digits), F.lit(".0")),
    ).otherwise(
        F.concat(sign, lead, F.substr(frac, F.lit(1), exp), F.lit("."),
                 F.substr(frac, exp + 1)),
    )
    return F.when(~s.contains("E"), s).when(exp < 0, small).otherwise(large)


def coordinates_text(coords: Column | str) -> Column:
    """An array of doubles as ``[a, b, c]``; null stays null."""
    arr = _col(coords)
    return F.concat(F.lit("["), F.array_join(F.transform(arr, plain_double_text), ", "),
                    F.lit("]"))


def hover_text(title: Column | str, time: Column | str, coords: Column | str,
               session_zone: bool = False) -> Column:
    """The three-line HTML map label: title, time (UTC) and coordinates.

    Each caption and value sits in a 20px span; a null part becomes empty text and the title
    is HTML-escaped. With ``session_zone`` the time is written in the session's zone instead.
    """
    def span(c: Column) -> Column:
        return F.concat(F.lit(SPAN_OPEN), F.coalesce(c, F.lit("")), F.lit(SPAN_CLOSE))

    when = F.concat(utc_text(time), F.lit("+00:00"))
    if session_zone:
        when = F.date_format(_col(time), "yyyy-MM-dd HH:mm:ssxxx")
    return F.concat(
        span(html_escape(title)), F.lit("<br>"),
        span(F.lit("Time:")), F.lit(" "), span(when), F.lit("<br>"),
        span(F.lit("Geometry coordinates:")), F.lit(" "), span(coordinates_text(coords)),
    )


def request_url(start: Column | str, end: Column | str,
                min_magnitude: Column | str | None = None,
                base: str = FEED_SERVICE_BASE) -> Column:
    """The feed service query for one window, bounds in UTC, nothing escaped.

    Keys come in the fixed order format, starttime, endtime, minmagnitude; bounds are written
    ``yyyy-MM-ddTHH:mm:ss`` without zone or fraction.
    """
    return F.concat(
        F.lit(base), F.lit("?format=geojson&starttime="), utc_text(start, "T"),
        F.lit("&endtime="), utc_text(end, "T"), F.lit("&minmagnitude="),
        F.lit(DEFAULT_MIN_MAGNITUDE) if min_magnitude is None else _col(min_magnitude),
    )
