"""Scalar column expressions: NaN handling, calendar fields, logs, page names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """A floating NaN becomes SQL NULL; other values pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str, floating: bool = True) -> Column:
    """True when the cell is NULL, or NaN for floating columns."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def weekday_flag(d: Column | str) -> Column:
    """1 on Monday to Friday, 0 on Saturday and Sunday."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.weekday(d) < 5).cast("int")


def day_type(d: Column | str) -> Column:
    return F.when(weekday_flag(d) == 1, F.lit("Weekday")).otherwise(F.lit("Weekend"))


def date_to_int(d: Column | str) -> Column:
    """yyyymmdd as an integer."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def days_to_event(ts: Column | str, anchor: str) -> Column:
    """Signed fractional days from ``anchor`` (negative before it)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", F.to_timestamp(F.lit(anchor)), ts.cast("timestamp")) / 86400.0


def log10_pos(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c > 0, F.log10(c))


def ln_pos(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c > 0, F.log(c))


def momentum_rescaled(c: Column | str) -> Column:
    """The indicator as the feature table defines it: y / 100 - 1."""
    c = F.col(c) if isinstance(c, str) else c
    return c / 100.0 - 1.0


# Page names are topic_host_access_agent; the topic may itself contain
# underscores, so the three trailing tokens are taken from the end.
PAGE_PATTERN = r"^(.*)_([^_]*)_([^_]*)_([^_]*)$"
LANGUAGE_HOST_SUFFIX = ".encyclo.example"
# Forecast keys are a page name followed by '_' and an ISO date.
PAGE_KEY_PATTERN = r"^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})$"


def page_parts(page: Column | str) -> dict[str, Column]:
    """topic, host, access, agent and language of a page name."""
    page = F.col(page) if isinstance(page, str) else page
    topic = F.regexp_extract(page, PAGE_PATTERN, 1)
    host = F.regexp_extract(page, PAGE_PATTERN, 2)
    access = F.regexp_extract(page, PAGE_PATTERN, 3)
    agent = F.regexp_extract(page, PAGE_PATTERN, 4)
    matched = page.rlike(PAGE_PATTERN)
    language = F.when(matched & host.endswith(LANGUAGE_HOST_SUFFIX),
                      F.substring_index(host, ".", 1))
    return {
        "topic": F.when(matched, topic),
        "host": F.when(matched, host),
        "language": language,
        "access": F.when(matched, access),
        "agent": F.when(matched, agent),
    }


def agent_class(access: Column, agent: Column) -> Column:
    """spider, desktop, mobile_web or all_access, by the first matching rule."""
    return (F.when(agent.contains("spider"), F.lit("spider"))
            .when(access.contains("desktop"), F.lit("desktop"))
            .when(access.contains("mobile"), F.lit("mobile_web"))
            .otherwise(F.lit("all_access")))


def momentum_difference(c: Column | str, lagged: Column) -> Column:
    """Momentum as a difference, y[t] - y[t-k]; ``lagged`` is y[t-k] (a ``lag`` column)."""
    c = F.col(c) if isinstance(c, str) else c
    return c - lagged


def coerce(c: Column | str, type_name: str, date_format: str | None = None) -> Column:
    """Parse text into a number or date; values that do not parse become null.

    NaN in floating results also becomes null.
    """
    c = F.col(c) if isinstance(c, str) else c
    if type_name == "date":
        return F.try_to_date(c, F.lit(date_format)) if date_format else c.try_cast("date")
    if type_name == "timestamp":
        return F.try_to_timestamp(c, F.lit(date_format)) if date_format else c.try_cast("timestamp")
    out = c.try_cast(type_name)
    return nan_to_null(out) if type_name in ("double", "float") else out
