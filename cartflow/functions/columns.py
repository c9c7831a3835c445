"""Column expressions for shop events.

Every function takes and returns a ``Column`` built only from Spark's own
SQL functions, so expressions stay inside whole-stage code generation and
work the same with ANSI mode on or off.

Calendar fields are computed from the epoch second of the instant rather than
with ``hour``/``dayofweek``, which follow the session time zone: a weekday or
hour derived here is a UTC one in any session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event types, in funnel order.
EVENT_TYPES = ("view", "cart", "purchase")

# The export's time format: local date and time, a space, then a zone name.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss z"

# Zone abbreviations read as fixed offsets, whatever the season: the export
# writes Pacific clock time as 'PST' and means UTC-8 by it.
FIXED_ZONE_OFFSETS = {"PST": "GMT-08:00"}

# Daypart bounds as half-open hour ranges [start, end).
MORNING_HOURS = (6, 12)
EVENING_HOURS = (16, 22)

# The export's common form: date, time and the zone name UTC.
_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\z"

# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_SECONDS_PER_DAY = 86400
_SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Zoned text to an instant; null when the text does not match ``fmt``.

    The zone in the text is honoured, so the result does not depend on the
    session time zone. Text without a zone, ISO 'T' form and impossible dates
    give null instead of raising. Text in the export's usual UTC form takes a
    fast path, a cast of the same wall time written with an explicit 'Z',
    which gives the same instant at a fraction of the cost of zone-name
    parsing; other zones go through the zone-aware formatter.
    """
    raw = _col(text)
    if fmt != EVENT_TIME_FORMAT:
        return F.try_to_timestamp(raw, F.lit(fmt))
    t = raw
    for abbrev, offset in FIXED_ZONE_OFFSETS.items():
        t = F.regexp_replace(t, rf" {abbrev}\z", f" {offset}")
    zoned = F.try_to_timestamp(t, F.lit(fmt))
    utc_form = raw.rlike(_UTC_PATTERN)
    as_iso = F.concat(F.substring(raw, 1, 10), F.lit("T"), F.substring(raw, 12, 8), F.lit("Z"))
    return F.when(utc_form, as_iso.try_cast("timestamp")).otherwise(zoned)


def event_time_or_parse(c: Column | str, is_text: bool) -> Column:
    """Parse ``c`` when it holds text; a typed timestamp passes unchanged."""
    return parse_event_time(c) if is_text else _col(c)


def normalize_event_type(text: Column | str) -> Column:
    """Lower-cases the event type without trimming it (' view' stays invalid)."""
    return F.lower(_col(text))


def price_number(text: Column | str) -> Column:
    """Price text as a double after trimming surrounding spaces.

    Null for null, for non-numbers such as 'abc' or '12,50', and for 'NaN' or
    'Infinity'; exponent form such as '1e2' is a number.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(_NUMBER_PATTERN), t.try_cast("double"))


def is_valid_price(text: Column | str) -> Column:
    """True when the price is null or a finite number >= 0; never null."""
    t = _col(text)
    n = price_number(t)
    # A number text never yields NaN; an overflow such as '1e999' gives infinity.
    return t.isNull() | F.coalesce((n >= 0) & (n < float("inf")), F.lit(False))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC of an instant."""
    return F.unix_seconds(_col(ts))


def day_of_week(ts: Column | str) -> Column:
    """UTC weekday, 1 for Sunday to 7 for Saturday (1970-01-01 was a Thursday)."""
    days = F.floor(epoch_seconds(ts) / _SECONDS_PER_DAY)
    return (F.pmod(days + 4, F.lit(7)) + 1).cast("int")


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    hours = F.floor(epoch_seconds(ts) / _SECONDS_PER_HOUR)
    return F.pmod(hours, F.lit(24)).cast("int")


def event_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    hours = F.floor(epoch_seconds(ts) / _SECONDS_PER_HOUR)
    return F.timestamp_seconds(hours * _SECONDS_PER_HOUR)


def is_weekend(ts: Column | str) -> Column:
    """True on Saturday and Sunday in UTC; false otherwise, including null."""
    return F.coalesce(day_of_week(ts).isin(1, 7), F.lit(False))


def in_hours(hour: Column | str, bounds: tuple[int, int]) -> Column:
    """Int 1 when ``hour`` lies in [start, end), otherwise 0 (null included)."""
    start, end = bounds
    h = _col(hour)
    return F.when((h >= start) & (h < end), F.lit(1)).otherwise(F.lit(0))


def is_morning(hour: Column | str, bounds: tuple[int, int] = MORNING_HOURS) -> Column:
    """Int 1 for morning hours, 6 to 11 by default."""
    return in_hours(hour, bounds)


def is_evening(hour: Column | str, bounds: tuple[int, int] = EVENING_HOURS) -> Column:
    """Int 1 for evening hours, 16 to 21 by default."""
    return in_hours(hour, bounds)


def as_indicator(flag: Column | str) -> Column:
    """Boolean to int 0/1."""
    return _col(flag).cast("int")


def event_label(event_type: Column | str, positive: str = "purchase") -> Column:
    """Int 1 when the row's own event is ``positive``, otherwise 0, never null."""
    return _col(event_type).eqNullSafe(positive).cast("int")


def log_price(price: Column | str) -> Column:
    """ln(1 + price), and 0.0 for a null price."""
    return F.log1p(F.coalesce(_col(price), F.lit(0.0)))


def day_type(weekend: Column | str) -> Column:
    """'Weekend' when the flag is true, otherwise 'Weekday'."""
    return F.when(_col(weekend), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def safe_percent(num: Column | str, den: Column | str) -> Column:
    """num / den * 100 as a double, and 0.0 when den is not positive."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, n.cast("double") / d.cast("double") * 100.0).otherwise(F.lit(0.0))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, 0 (never null) on empty input."""
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("bigint")
