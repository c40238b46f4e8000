"""New York hours of written instants against Python's zone rules."""

import datetime as dt
import random
from zoneinfo import ZoneInfo

from tripclock.functions.timestamps import new_york_hour

NEW_YORK = ZoneInfo("America/New_York")
OFFSETS = [None, None, "Z", "+00:00", "-05:00", "-04:00", "+05:30", "-09:30", "+14:00"]


def expected_hour(local: dt.datetime, offset: str | None) -> int:
    if offset is None:
        instant = local.replace(tzinfo=NEW_YORK).astimezone(dt.timezone.utc)
    elif offset == "Z":
        instant = local.replace(tzinfo=dt.timezone.utc)
    else:
        sign = -1 if offset[0] == "-" else 1
        delta = dt.timedelta(hours=int(offset[1:3]), minutes=int(offset[4:6]))
        instant = local.replace(tzinfo=dt.timezone(sign * delta))
    return instant.astimezone(NEW_YORK).hour


def test_new_york_hours_match_zone_rules(spark):
    rng = random.Random(5)
    cases = []
    # Daylight-saving edges: the spring gap and the autumn overlap of 2015.
    edges = [dt.datetime(2015, 3, 8, 1, 59, 59), dt.datetime(2015, 3, 8, 2, 30), dt.datetime(2015, 3, 8, 3, 0),
             dt.datetime(2015, 11, 1, 0, 59), dt.datetime(2015, 11, 1, 1, 30), dt.datetime(2015, 11, 1, 2, 0)]
    locals_ = edges + [
        dt.datetime(2014, 1, 1) + dt.timedelta(seconds=rng.randrange(3 * 365 * 86400), microseconds=rng.choice([0, 250000]))
        for _ in range(400)
    ]
    for local in locals_:
        offset = rng.choice(OFFSETS)
        text = local.strftime("%Y-%m-%d") + rng.choice([" ", "T"]) + local.strftime("%H:%M:%S")
        if local.microsecond:
            text += f".{local.microsecond:06d}".rstrip("0")
        if offset:
            text += offset
        cases.append((text, expected_hour(local, offset)))
    cases.append(("2015-07-04", expected_hour(dt.datetime(2015, 7, 4), None)))
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r.h for r in df.select(new_york_hour("t").alias("h")).collect()]
    assert got == [h for _, h in cases]
