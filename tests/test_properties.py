"""Typing and parsing expressions agree with plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadstat.functions import counts as C
from roadstat.functions import weather_text as WT

SPACE = "[ \t\n\x0b\f\r]"


def python_measure(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def python_hour(text):
    if text is None or not re.fullmatch(f"{SPACE}*[0-9]{{1,2}}{SPACE}*", text):
        return None
    value = int(re.sub(SPACE, "", text))
    return value if value <= 23 else None


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


def python_between(text, opening, closing):
    start = text.find(opening)
    if start < 0:
        return None
    rest = text[start + len(opening):]
    end = rest.find(closing)
    return rest[:end] if end > 0 else None


measures = st.one_of(
    st.none(),
    st.integers(-(2**64), 2**64).map(str),
    st.sampled_from(["", "n/a", "12.5", " 7", "7 ", "-", "--1", "+3", "2000000000", "٣"]),
    st.text(alphabet="-0123456789. a", max_size=6),
)
hours = st.one_of(
    st.none(),
    st.integers(-3, 120).map(str),
    st.sampled_from(["07", " 9", "9 ", "\t7\n", "24", "007", "", "noon", "7.0"]),
    st.text(alphabet=" 0123456789\t", max_size=4),
)
dates = st.one_of(
    st.none(),
    st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)).map(str),
    st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)).map(lambda d: f"{d} 00:00:00"),
    st.sampled_from(["2011-02-30", "31/12/2009", "2011-2-3", "2011-02-03 01:00:00", "2011-02-03T00:00:00", ""]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(measures, hours, dates), min_size=1, max_size=40))
def test_count_typing_matches_the_rules(spark, rows):
    df = spark.createDataFrame(rows, "m string, h string, d string")
    got = df.select(
        C.measure(F.col("m")).alias("m"), C.count_hour(F.col("h")).alias("h"), C.count_date(F.col("d")).alias("d")
    ).collect()
    for (m, h, d), row in zip(rows, got):
        assert row.m == python_measure(m), m
        assert row.h == python_hour(h), h
        assert row.d == python_date(d), d


words = st.sampled_from(["of ", " on ", " on", "at ", " at", " the", "the ", "reported: ", "Rain", "x", " ", "\r", "☁", "on", "of"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(words, max_size=12).map("".join), min_size=1, max_size=30))
def test_report_fields_match_first_anchor_rule(spark, lines):
    # Made up for the test: lines assembled from anchor words and fillers.
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = df.select(
        WT.authority_code(F.col("value")).alias("code"),
        WT.date_text(F.col("value")).alias("date"),
        WT.time_text(F.col("value")).alias("time"),
        WT.condition(F.col("value")).alias("condition"),
    ).collect()
    for line, row in zip(lines, got):
        assert row.code == python_between(line, "of ", " on"), line
        assert row.date == python_between(line, " on ", " at"), line
        assert row.time == python_between(line, "at ", " the"), line
        start = line.find("reported: ")
        expected = None
        if start >= 0:
            rest = line[start + len("reported: "):]
            rest = rest[:-1] if rest.endswith("\r") else rest
            expected = rest or None
        assert row.condition == expected, line
