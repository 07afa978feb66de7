"""Connections are counted from cells of legs; here against every pair. All legs are made up."""

from __future__ import annotations

import random

from contrail.operators.connections import airport_minutes, missed_connections
from contrail.tables import FLIGHT_COLUMNS


def _flights(spark, legs):
    numbers = ("Year", "Month", "DayofMonth", "CRSDepTime", "CRSArrTime", "FlightNum")
    rows = []
    for i, (origin, dest, day, dep, arr, dep_delay, arr_delay) in enumerate(legs):
        v = dict.fromkeys(FLIGHT_COLUMNS) | {
            "Year": 2014, "Month": 12, "DayofMonth": day, "CRSDepTime": dep, "CRSArrTime": arr,
            "FlightNum": i, "Origin": origin, "Dest": dest, "DepDelay": dep_delay, "ArrDelay": arr_delay}
        rows.append(tuple(v[c] for c in FLIGHT_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(
        f"{c} {'int' if c in numbers else 'string'}" for c in FLIGHT_COLUMNS))


def _brute_force(legs):
    def number(text):
        return int(text) if text and text.lstrip("-").isdigit() else None

    minute = lambda day, t: day * 1440 + t // 100 * 60 + t % 100
    found = {}
    for origin, hub, day, dep, arr, _, late_in in legs:
        lands = minute(day + (arr < dep), arr)
        for start, dest, day2, dep2, _, late_out, _ in legs:
            gap = minute(day2, dep2) - lands
            if start == hub and dest != origin and 30 <= gap <= 120:
                a, b = number(late_in), number(late_out)
                total = found.setdefault(hub, [0, 0])
                total[0] += 1
                total[1] += a is None or b is None or gap + b - a < 30
    return {k: tuple(v) for k, v in found.items()}


def test_counts_equal_those_of_all_pairs(spark):
    rng = random.Random(11)
    clock = lambda: rng.randrange(24) * 100 + rng.choice([0, 5, 30, 59])
    delay = lambda: rng.choice(["0", "-5", "31", "90", "NA", None, "5x"])
    legs = [(*rng.sample(["HUB", "HUB", "A", "B", "C"], 2), rng.randrange(29, 32), clock(), clock(),
             delay(), delay()) for _ in range(700)]
    got = {r["airport"]: (r["connections"], r["missed"])
           for r in missed_connections(_flights(spark, legs)).collect()}
    assert got == _brute_force(legs) and got["HUB"][0] > 1000


def test_equal_legs_of_a_hub_meet_as_one_cell(spark):
    legs = [("A", "HUB", 1, 800, 900, "0", "0")] * 300 + [("HUB", "B", 1, 1000, 1100, "0", "0")] * 200
    flights = _flights(spark, legs)
    assert airport_minutes(flights).filter("airport = 'HUB'").count() == 2
    row = missed_connections(flights).first()
    assert tuple(row) == ("HUB", 60_000, 0, 0.0)


def test_odd_legs_take_no_part(spark):
    legs = [("A", "H", 1, 800, 900, "0", "0"), ("H", "B", 1, 960, 1100, "0", "0"),
            ("H", "B", 1, 2400, 1100, "0", "0"), (None, "H", 1, 800, 900, "0", "0"),
            ("H", None, 1, 1000, 1100, "0", "0"), ("H", "B", 77, 1000, 1100, "0", "0")]
    assert missed_connections(_flights(spark, legs)).count() == 0
