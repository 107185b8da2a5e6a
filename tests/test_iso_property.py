"""ISO-8601 watermark text to epoch ms, checked against an independent computation on generated texts."""

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedline.functions.timefmt import iso_to_epoch_ms

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@st.composite
def iso_texts(draw):
    instant = draw(st.datetimes(min_value=datetime(1900, 1, 1), max_value=datetime(2200, 12, 31)))
    digits = draw(st.integers(min_value=0, max_value=6))
    fraction = "" if digits == 0 else "." + f"{instant.microsecond:06d}"[:digits]
    offset_min = draw(st.integers(min_value=-23 * 60 - 59, max_value=23 * 60 + 59))
    form = draw(st.sampled_from(["Z", "offset", "none"]))
    sign = "-" if offset_min < 0 else "+"
    zone = {"Z": "Z", "none": "", "offset": f"{sign}{abs(offset_min) // 60:02d}:{abs(offset_min) % 60:02d}"}[form]
    text = instant.strftime("%Y-%m-%dT%H:%M:%S") + fraction + zone
    micros = int(f"{instant.microsecond:06d}"[:digits].ljust(6, "0")) if digits else 0
    base = instant.replace(microsecond=micros, tzinfo=timezone.utc)
    shift = timedelta(minutes=offset_min) if form == "offset" else timedelta(0)
    delta = base - shift - EPOCH
    want = (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000
    return text, want


MALFORMED = ["junk", "2024", "20240115T000000Z", "15/01/2024", " 2024-01-15T00:00:00Z", "2024-01-15T00:00:00Z\n",
             "2024-01-15t00:00:00Z", "2024-01-15T00:00:00z", "2024-02-30T00:00:00Z", "2024-01-15T24:00:00Z",
             "2024-01-15T00:00:00.1234567Z", "2024-01-15T00:00:00+0545", ""]


@settings(max_examples=5, deadline=None)
@given(st.lists(iso_texts(), min_size=50, max_size=200))
def test_iso_to_epoch_ms_matches_an_independent_computation(spark, cases):
    rows = [(t,) for t, _ in cases] + [(t,) for t in MALFORMED]
    got = spark.createDataFrame(rows, "t STRING").select("t", iso_to_epoch_ms(F.col("t")).alias("ms")).collect()
    by_text = {r["t"]: r["ms"] for r in got}
    for text, want in cases:
        assert by_text[text] == want, text
    for text in MALFORMED:
        assert by_text[text] is None, repr(text)
