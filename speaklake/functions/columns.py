"""Column expressions shared by every job.

All expressions are built-in Spark functions, so they stay inside whole-stage code generation.
Dates and hours are derived from epoch microseconds and do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The business day is local time UTC-3 with no daylight saving.
LOCAL_OFFSET_SECONDS = -3 * 3600
_DAY_MICROS = 86_400_000_000

# Exact decimal type used before averaging or rounding measures given as doubles.
EXACT = "decimal(28,8)"

# User agents of robots and link previews, matched ignoring case.
BOT_PATTERN = "bot|crawl|spider|preview|headless|slurp|facebookexternalhit|lighthouse|pingdom|uptime"

# Word statuses that mark a word as missed, and short function words never drilled.
MISSED_STATUSES = ("wrong", "missing", "close")
STOP_WORDS = ("a", "an", "the", "of", "to", "and", "in", "on", "at", "is", "it", "for", "we", "i")

UTC = timezone.utc


def utc(dt: datetime | str) -> datetime:
    """A UTC-aware datetime from a datetime or an ISO string."""
    if isinstance(dt, str):
        dt = datetime.fromisoformat(dt.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=UTC)
    return dt.astimezone(UTC)


def to_date(d: date | str) -> date:
    return date.fromisoformat(d) if isinstance(d, str) else d


def ts_lit(dt: datetime | str) -> Column:
    """Timestamp literal for a UTC instant, independent of the session time zone."""
    dt = utc(dt)
    micros = (dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def local_date_of(dt: datetime | str) -> date:
    """Local business date of a UTC instant (driver-side constant)."""
    return (utc(dt) + timedelta(seconds=LOCAL_OFFSET_SECONDS)).date()


def utc_month_start(dt: datetime | str) -> datetime:
    dt = utc(dt)
    return datetime(dt.year, dt.month, 1, tzinfo=UTC)


def local_day_start(d: date) -> datetime:
    """UTC instant at which local day `d` begins."""
    return datetime(d.year, d.month, d.day, tzinfo=UTC) - timedelta(seconds=LOCAL_OFFSET_SECONDS)


def local_date(ts: Column | str) -> Column:
    """Local (UTC-3) calendar date of a timestamp column."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    shifted = F.unix_micros(ts) + F.lit(LOCAL_OFFSET_SECONDS * 1_000_000)
    return F.date_from_unix_date(F.floor(shifted / F.lit(_DAY_MICROS)).cast("int"))


def local_hour(ts: Column | str) -> Column:
    """Local (UTC-3) hour of day, 0-23."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(ts) + F.lit(LOCAL_OFFSET_SECONDS)
    return F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("int")


def week_start(d: Column) -> Column:
    """Monday of the week of a date."""
    return F.trunc(d, "week")


def exact(c: Column | str) -> Column:
    """Exact decimal view of a double (its shortest decimal text), for averaging and rounding."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(EXACT)


def round_half_up(c: Column, digits: int = 0) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(c, digits).cast("double")


def avg_half_up(c: Column | str, digits: int) -> Column:
    """Mean of a double column computed exactly, rounded half away from zero (null when no values)."""
    return round_half_up(F.avg(exact(c)), digits)


def ratio_pct(num: Column, den: Column) -> Column:
    """100 * num / den as an exact decimal (null when den is 0)."""
    return F.when(den != 0, F.lit(100).cast("decimal(38,0)") * num.cast("decimal(38,0)") / den.cast("decimal(38,0)"))


def half_even_int(c: Column) -> Column:
    """Round half to even to an integer (as Python's round does)."""
    return F.bround(c, 0).cast("int")


def canonical_uuid(c: Column | str) -> Column:
    """Lower-case 8-4-4-4-12 form of an id given as a UUID in any common spelling, else null.

    Accepts an optional `urn:uuid:` prefix, braces, dashes and upper case around 32 hex digits.
    """
    c = F.col(c) if isinstance(c, str) else c
    bare = F.regexp_replace(F.regexp_replace(c, r"^(?i)urn:uuid:", ""), r"[{}\-]", "")
    low = F.lower(bare)
    pretty = F.concat_ws("-", F.substring(low, 1, 8), F.substring(low, 9, 4), F.substring(low, 13, 4),
                         F.substring(low, 17, 4), F.substring(low, 21, 12))
    canonical = c.rlike(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
    return F.when(canonical, c).when(bare.rlike(r"^[0-9a-fA-F]{32}$"), pretty)


def is_bot(user_agent: Column | str) -> Column:
    ua = F.col(user_agent) if isinstance(user_agent, str) else user_agent
    # Looking at the first letter alone rules out most places of a text quickly.
    first = "".join(sorted({word[0] for word in BOT_PATTERN.split("|")}))
    return F.coalesce(F.lower(ua).rlike(f"(?=[{first}])(?:{BOT_PATTERN})"), F.lit(False))


def device_class(width: Column | str) -> Column:
    """Screen width to device class: unknown (0) counts as desktop."""
    w = F.col(width) if isinstance(width, str) else width
    return (F.when((w > 0) & (w < 768), "mobile")
            .when((w > 0) & (w < 1100), "tablet")
            .otherwise("desktop"))


def utm_clean(c: Column | str, length: int = 80) -> Column:
    """Trim, lower-case, cut to `length` characters; empty becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    v = F.substring(F.lower(F.trim(c)), 1, length)
    return F.when(v != "", v)


# Referrer host patterns naming a source, first match wins.
REFERRER_SOURCES = (
    (r"(^|\.)(linkedin\.com|lnkd\.in)$", "linkedin"),
    (r"(^|\.)google\.", "google"),
    (r"(^|\.)(t\.co|twitter\.com|x\.com)$", "x"),
    (r"(^|\.)(facebook\.com|fb\.com|instagram\.com)$", "meta"),
    (r"whatsapp|wa\.me", "whatsapp"),
)


def source_of(utm_source: Column, inapp: Column, ref_host: Column) -> Column:
    """Acquisition source of a page view: campaign tag, else in-app browser, else referrer host."""
    by_ref = F.when(ref_host.isNull() | (ref_host == ""), F.lit("direto"))
    for pattern, name in REFERRER_SOURCES:
        by_ref = by_ref.when(ref_host.rlike(pattern), F.lit(name))
    by_ref = by_ref.otherwise(ref_host)
    return (F.when(utm_source.isNotNull() & (utm_source != ""), F.lower(utm_source))
            .when(inapp.isNotNull() & (inapp != ""), inapp)
            .otherwise(by_ref))


def paying_now(plan: Column, paid_until: Column, as_of: datetime) -> Column:
    return plan.isin("active", "canceled") & F.coalesce(paid_until > ts_lit(as_of), F.lit(False))


def account_segment(plan: Column, trial_ends_at: Column, paid_until: Column, as_of: datetime) -> Column:
    """Sales segment of an account: paying, churned, trial or expired."""
    return (F.when(paying_now(plan, paid_until, as_of), "paying")
            .when(plan.isin("active", "canceled"), "churned")
            .when((plan == "trial") & (trial_ends_at.isNull() | (trial_ends_at > ts_lit(as_of))), "trial")
            .otherwise("expired"))


def converted(plan: Column, paid_until: Column) -> Column:
    """Paid at some point: active or canceled plan, or a paid-until date."""
    return plan.isin("active", "canceled") | paid_until.isNotNull()


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def dec_div(num: Column, den: int) -> Column:
    """Exact decimal num / den for integer-valued num (keeps 13 fractional digits)."""
    return num.cast("decimal(20,0)") / F.lit(den).cast("decimal(12,0)")


def minutes_of(ms_sum: Column) -> Column:
    """Milliseconds sum to exact decimal minutes."""
    return dec_div(ms_sum, 60000)
