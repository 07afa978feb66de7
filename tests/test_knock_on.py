"""Chains of late departures against every pair of an aircraft's legs. All legs are made up."""

from __future__ import annotations

import random

from contrail.operators.knock_on import knock_on_delays
from contrail.tables import FLIGHT_COLUMNS


def _flights(spark, legs):
    """Flights of (tail, origin, dest, day, departure, arrival, departure delay, arrival delay)."""
    numbers = ("Year", "Month", "DayofMonth", "CRSDepTime", "CRSArrTime", "FlightNum")
    named = ("TailNum", "Origin", "Dest", "DayofMonth", "CRSDepTime", "CRSArrTime", "DepDelay", "ArrDelay")
    rows = []
    for i, leg in enumerate(legs):
        v = dict.fromkeys(FLIGHT_COLUMNS) | {"Year": 2014, "Month": 12, "FlightNum": i} | dict(zip(named, leg))
        rows.append(tuple(v[c] for c in FLIGHT_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(
        f"{c} {'int' if c in numbers else 'string'}" for c in FLIGHT_COLUMNS))


def _brute_force(legs):
    def number(text):
        return int(text) if text and text.lstrip("-").isdigit() else 0

    minute = lambda day, t: day * 1440 + t // 100 * 60 + t % 100
    timed = sorted((minute(day, dep), minute(day + (arr < dep), arr), tail, origin, dest,
                    number(out), number(back)) for tail, origin, dest, day, dep, arr, out, back in legs
                   if tail is not None)
    depth, found = [], {}
    for dep, _, tail, origin, _, late_out, _ in timed:
        before = [d for d, (_, arr, other, _, to, _, late_in) in zip(depth, timed)
                  if (other, to) == (tail, origin) and dep - arr >= 30 > dep - arr - late_in]
        depth.append(1 + max(before) if before and late_out >= 15 else 0)
        if late_out >= 15:
            found.setdefault(origin, []).append(depth[-1])
    return {k: (len(v), sum(d > 0 for d in v), max(v)) for k, v in found.items()}


def test_chains_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    clock = lambda: rng.randrange(24) * 100 + rng.choice([0, 5, 30, 59])
    delay = lambda: rng.choice(["0", "-5", "14", "15", "90", "400", "99999", "NA", None, "5x"])
    legs = [(rng.choice(["0", "0", "N1", "N2", None]), *rng.sample(["HUB", "HUB", "A", "B"], 2),
             rng.randrange(1, 12), clock(), clock(), delay(), delay()) for _ in range(900)]
    got = {r["airport"]: (r["late_legs"], r["knocked_on"], r["longest_chain"])
           for r in knock_on_delays(_flights(spark, legs)).collect()}
    assert got == _brute_force(legs) and got["HUB"][2] > 5


def test_a_delay_travels_until_the_aircraft_catches_up(spark):
    legs = [("N1", "A", "B", 1, 800, 900, "60", "60"), ("N1", "B", "C", 1, 1000, 1100, "30", "31"),
            ("N1", "C", "D", 1, 1130, 1200, "31", "0"), ("N1", "D", "A", 1, 1300, 1400, "20", "0"),
            ("N2", "B", "C", 1, 1000, 1100, "10", "200")]
    got = {r["airport"]: tuple(r)[1:] for r in knock_on_delays(_flights(spark, legs)).collect()}
    assert got == {"A": (1, 0, 0.0, 0), "B": (1, 1, 1.0, 1), "C": (1, 1, 1.0, 2), "D": (1, 0, 0.0, 0)}


def test_no_flights_give_no_rows(spark):
    assert knock_on_delays(_flights(spark, [("N1", "A", "B", 1, 800, 900, "0", "0")]).limit(0)).count() == 0
