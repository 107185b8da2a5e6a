"""Time text and instant formatting as Spark column expressions.

Watermarks travel as ISO-8601 text, are compared as epoch milliseconds and
name runs as compact ``yyyyMMdd_HHmmss`` ids.  Everything here is plain
arithmetic on built-in expressions, so it stays inside whole-stage codegen
and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extended ISO-8601 accepted for watermark text: date, 'T', time, an optional
# fraction of 1 to 6 digits and an optional 'Z' or +HH:MM / -HH:MM offset.
ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?\z"
)
# Compact run id: UTC date and time of the run's clock.
RUN_ID_PATTERN = r"^\d{8}_\d{6}\z"

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_to_epoch_ms(text) -> Column:
    """Epoch milliseconds of ISO-8601 text, or null when it is not accepted.

    No offset means UTC. The fraction is truncated to milliseconds, which is a
    floor because the fraction and the whole-minute offset are exact.
    """
    t = _col(text)

    def part(i):
        return F.regexp_extract(t, ISO_PATTERN, i)

    day = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    hh, mi, ss = (part(i).cast("int") for i in (4, 5, 6))
    frac_ms = F.rpad(part(8), 3, "0").substr(1, 3)
    frac_ms = F.when(part(8) == "", F.lit(0)).otherwise(frac_ms.cast("long"))
    off = part(9)
    off_ms = F.when((off == "") | (off == "Z"), F.lit(0)).otherwise(
        F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(off, 2, 2).cast("long") * 3_600_000 + F.substring(off, 5, 2).cast("long") * 60_000)
    )
    ok = (
        t.rlike(ISO_PATTERN)
        & day.isNotNull()
        & (hh <= 23)
        & (mi <= 59)
        & (ss <= 59)
        & (F.when(off.isin("", "Z"), F.lit(0)).otherwise(F.substring(off, 5, 2).cast("int")) <= 59)
    )
    ms = (
        F.unix_date(day).cast("long") * MS_PER_DAY
        + hh.cast("long") * 3_600_000
        + mi.cast("long") * 60_000
        + ss.cast("long") * 1_000
        + frac_ms
        - off_ms
    )
    return F.when(ok, ms)


def iso_status(text) -> Column:
    """'empty' for '', 'malformed' for unaccepted text, 'ok' otherwise; null stays null."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t == "", F.lit("empty"))
        .when(iso_to_epoch_ms(t).isNull(), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )


def _utc_fields(us: Column):
    """Date and time-of-day parts of epoch microseconds, computed in UTC."""
    days = F.floor(us / F.lit(US_PER_DAY)).cast("int")
    tod = us - days.cast("long") * US_PER_DAY
    secs = F.floor(tod / F.lit(1_000_000)).cast("long")
    frac = tod - secs * 1_000_000
    date = F.date_from_unix_date(days)
    hh = F.lpad(F.floor(secs / 3600).cast("string"), 2, "0")
    mi = F.lpad(F.floor((secs % 3600) / 60).cast("string"), 2, "0")
    ss = F.lpad((secs % 60).cast("string"), 2, "0")
    return date, hh, mi, ss, frac


def format_run_id(ts) -> Column:
    """UTC instant -> 'yyyyMMdd_HHmmss'; the fraction of a second is dropped."""
    date, hh, mi, ss, _ = _utc_fields(F.unix_micros(_col(ts)))
    return F.concat(F.date_format(date, "yyyyMMdd"), F.lit("_"), hh, mi, ss)


def format_iso_utc(ts) -> Column:
    """UTC instant -> 'YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00', fraction only when non-zero."""
    date, hh, mi, ss, frac = _utc_fields(F.unix_micros(_col(ts)))
    fraction = F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit("T"), hh, F.lit(":"), mi, F.lit(":"), ss, fraction, F.lit("+00:00"))


def run_id_instant(run_id) -> Column:
    """The UTC instant a run id names, or null when it is not a valid compact id."""
    r = _col(run_id)
    ts = F.try_make_timestamp(
        F.substring(r, 1, 4).cast("int"),
        F.substring(r, 5, 2).cast("int"),
        F.substring(r, 7, 2).cast("int"),
        F.substring(r, 10, 2).cast("int"),
        F.substring(r, 12, 2).cast("int"),
        F.substring(r, 14, 2).cast("int"),
        F.lit("UTC"),
    )
    return F.when(r.rlike(RUN_ID_PATTERN) & (F.substring(r, 10, 2).cast("int") <= 23)
                  & (F.substring(r, 12, 2).cast("int") <= 59) & (F.substring(r, 14, 2).cast("int") <= 59), ts)


def run_id_ms(run_id) -> Column:
    return F.unix_millis(run_id_instant(run_id))


def utc_date_text(ts) -> Column:
    """'YYYY-MM-DD' of an instant in UTC."""
    date, *_ = _utc_fields(F.unix_micros(_col(ts)))
    return F.date_format(date, "yyyy-MM-dd")


def utc_date_of_ms(ms) -> Column:
    """DATE (UTC) of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_date_of_ts(ts) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(US_PER_DAY)).cast("int"))


def landing_key(run_id, prefix: str = "raw/crmhub", obj: str = "contacts") -> Column:
    """'<prefix>/year=YYYY/month=MM/day=DD/<obj>_<run_id>.json' from the run id's own date."""
    r = _col(run_id)
    return F.when(
        run_id_instant(r).isNotNull(),
        F.concat(
            F.lit(f"{prefix}/year="), F.substring(r, 1, 4),
            F.lit("/month="), F.substring(r, 5, 2),
            F.lit("/day="), F.substring(r, 7, 2),
            F.lit(f"/{obj}_"), r, F.lit(".json"),
        ),
    )
