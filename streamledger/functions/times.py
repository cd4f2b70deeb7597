"""Time expressions that do not depend on the session time zone.

Producers write local wall-clock text without an offset; the lake and the logs hold
instants. These helpers convert between the two explicitly in UTC, so results are the
same whatever `spark.sql.session.timeZone` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss with an optional fraction of 1 to 6 digits and nothing else
# (\z is the very end of the text; $ would also accept a trailing line break).
ISO_LOCAL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

_MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_local_as_utc(text: Column | str) -> Column:
    """The instant of an ISO local time read as UTC; NULL unless the text has the strict form
    yyyy-MM-ddTHH:mm:ss[.f{1,6}] and is a real calendar time."""
    t = _c(text)
    return F.when(t.rlike(ISO_LOCAL_PATTERN), utc_iso_to_instant(t))


def utc_iso(ts: Column | str) -> Column:
    """An instant as UTC wall-clock text yyyy-MM-ddTHH:mm:ss.ffffff."""
    micros = F.pmod(F.unix_micros(_c(ts)), F.lit(_MICROS_PER_DAY))
    part = lambda size, most: (F.floor(micros / F.lit(size)) % most).cast("int")
    time = F.format_string("%02d:%02d:%02d.%06d", part(3_600_000_000, 24), part(60_000_000, 60), part(1_000_000, 60), micros % 1_000_000)
    return F.concat(utc_day(ts).cast("string"), F.lit("T"), F.when(_c(ts).isNotNull(), time))


def utc_iso_to_instant(text: Column | str) -> Column:
    """Inverse of `utc_iso`: UTC wall-clock ISO text back to an instant."""
    return F.concat(_c(text), F.lit("Z")).try_cast("timestamp")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in milliseconds, fractional."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1000.0)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds, fractional."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1_000_000.0)


def time_of_day_text(text: Column | str) -> Column:
    """HH:MM:SS out of ISO text: what follows the first capital T up to the next T or '.',
    or the text unchanged when it has no T."""
    t = _c(text)
    return F.when(t.contains("T"), F.regexp_extract(t, r"^[^T]*T([^T.]*)", 1)).otherwise(t)


def hour_bucket(ts: Column | str, hours: int = 1) -> Column:
    """Integer time bucket of an instant, used to split long ordered groups into ranges."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(3_600_000_000 * hours))
