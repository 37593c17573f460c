"""Time helpers. Jobs run with the session time zone set to UTC (see ``plans.common``)."""

from pyspark.sql import Column, functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def floor_epoch(epoch_s, step_s: int) -> Column:
    """Epoch seconds floored to a multiple of step_s (works for negative times)."""
    e = _c(epoch_s)
    return e - F.pmod(e, F.lit(step_s))


def floor_ts(epoch_s, step_s: int) -> Column:
    return F.timestamp_seconds(floor_epoch(epoch_s, step_s))


def iso_utc_text(ts) -> Column:
    """'yyyy-MM-ddTHH:mm:ssZ' text of a timestamp."""
    return F.date_format(F.to_utc_timestamp(_c(ts), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def temporal_columns(epoch_s) -> list[Column]:
    """Calendar fields of a UTC time given in epoch seconds: hour, weekday (Mon 0), day,
    ISO week, month, quarter, year, weekend and night flags."""
    e = _c(epoch_s)
    hour = F.floor(F.pmod(e, F.lit(86400)) / 3600).cast("int")
    d = utc_date_of(e)
    dow = F.weekday(d)
    return [
        hour.alias("hour_of_day"),
        dow.cast("int").alias("day_of_week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        F.when(dow.isin(5, 6), 1).otherwise(0).cast("int").alias("is_weekend"),
        F.when((hour < 6) | (hour >= 18), 1).otherwise(0).cast("int").alias("is_night"),
    ]


def utc_date_of(epoch_s) -> Column:
    """UTC calendar date of epoch seconds, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(_c(epoch_s) / 86400).cast("int"))
