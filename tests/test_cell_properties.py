"""Random dirty trip lines: the Spark line parser against a plain-Python statement of the cell rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripclock.operators.landing_checks import malformed_trip_lines
from tripclock.schema import TRIP_COLUMN_TYPES, TRIP_COLUMNS
from tripclock.sources import landing

INT_RE = re.compile(r"[+-]?[0-9]+")
DOUBLE_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TS_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?)?")


def expected_cell(text, kind):
    """The typed value of one cell by the file format's rules, or None."""
    if text is None:
        return None
    if len(text) >= 2 and text.startswith('"') and text.endswith('"'):
        text = text[1:-1]
    if text == "":
        return None
    if kind == "string":
        return text
    if kind == "int":
        return int(text) if INT_RE.fullmatch(text) and -(2**31) <= int(text) < 2**31 else None
    if kind == "double":
        return float(text) if DOUBLE_RE.fullmatch(text) else None
    m = TS_RE.fullmatch(text)
    if not m:
        return None
    year, month, day, hour, minute, second, fraction = m.groups()
    try:
        return dt.datetime(
            int(year), int(month), int(day), int(hour or 0), int(minute or 0), int(second or 0),
            int((fraction or "0")[:6].ljust(6, "0")),
        )
    except ValueError:
        return None


cell_text = {
    "int": st.one_of(st.integers(-(2**33), 2**33).map(str), st.sampled_from(["+7", "007", "1.0", " 1", "x", ""])),
    "double": st.one_of(
        st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
        st.sampled_from(["1e5", "5.", ".5", "-0.0", "NaN", "Infinity", "1d", " 2.5", "", "abc"]),
    ),
    "timestamp": st.one_of(
        st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
            lambda d: d.strftime(d.microsecond and "%Y-%m-%d %H:%M:%S.%f" or "%Y-%m-%d %H:%M:%S")
        ),
        st.sampled_from([
            "2015-01-15T23:00:00", "2015-01-15", "2015-02-30 10:00:00", "2015-01-15 24:00:00",
            "2015-01-15T19:05:39-05:00", "2015-01-08T04:19:37+00:00", "01/15/2015 07:05:39 PM",
            "0000-00-00 00:00:00", "junk", "N/A", "", "2015-1-8 13:39:20", "2015-01-15 05:00:00.1234567",
        ]),
    ),
    "string": st.sampled_from(["N", "Y", "y", " N", '"N"', "", "N "]),
}
# A line made up for the test: the 19 cells, sometimes cut short or extended.
lines_strategy = st.tuples(
    st.tuples(*[cell_text[kind] for _, kind in TRIP_COLUMN_TYPES]),
    st.sampled_from([19, 19, 19, 1, 2, 8, 20, 22]),
).map(lambda t: ",".join((list(t[0]) + ["9"] * 3)[: t[1]]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture], phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(lines_strategy, min_size=1, max_size=80))
def test_line_parser_matches_the_cell_rules(spark, trip_texts):
    header = ",".join(TRIP_COLUMNS)
    rows = [("f.csv", 1, header)] + [("f.csv", i + 2, text) for i, text in enumerate(trip_texts)]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    files = spark.createDataFrame([("f.csv",)], "file_path string").withColumn(
        "arrived_at", F.lit("2015-01-01 00:00:00").cast("timestamp_ntz")
    )
    parsed = {r.line_no: r for r in landing.parse_trip_lines(landing.trip_lines(lines, files)).collect()}
    malformed = {r.line_no: r.bad_columns for r in malformed_trip_lines(lines, files).collect()}
    trips = [(i, text) for i, text in enumerate(trip_texts) if text.strip() != ""]
    assert sorted(parsed) == [i + 2 for i, _ in trips]
    for i, text in trips:
        cells = text.split(",")
        want = [expected_cell(cells[j] if j < len(cells) else None, kind) for j, (_, kind) in enumerate(TRIP_COLUMN_TYPES)]
        got = [parsed[i + 2][name] for name in TRIP_COLUMNS]
        assert got == want, text
        bad = [name for (name, _), value, j in zip(TRIP_COLUMN_TYPES, want, range(19))
               if j < len(cells) and expected_cell(cells[j], "string") is not None and value is None]
        if len(cells) != 19 or bad:
            assert malformed.get(i + 2) == bad, text
        else:
            assert i + 2 not in malformed, text
