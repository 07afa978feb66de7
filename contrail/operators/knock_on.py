"""Late departures that a late aircraft brought along, and how far such delays travel.

A late leg's depth follows from the legs that its aircraft flew before it, so each aircraft's legs
are walked through once, in order of departure. Spark parts and sorts them; a task holds only the
flights in the air and, per airport, until when an aircraft that came in with each depth is late.
Legs that differ in nothing that matters here travel as one row with their number, so an aircraft
code that many rows share (a junk value) costs no more than its distinct schedule.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.connections import SCHEDULED_LEGS_SQL, scheduled_legs


def _depths(turn: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(airport, legs, depth) of late legs, from rows (tail, origin, dest, out, back, late_in, legs)
    sorted by tail and out, where ``legs`` counts late legs only."""
    tail = None
    for batch in batches:
        found = []
        for now, origin, dest, out, back, late_in, legs in zip(*(c.to_pylist() for c in batch.columns)):
            if now != tail:
                # Per airport: flights under way to it, and the last minute of each depth there.
                tail, coming, until = now, defaultdict(list), defaultdict(list)
            for airport in (origin, dest):
                ends = until[airport]
                while coming[airport] and coming[airport][0][0] <= out - turn:
                    _, end, depth = heappop(coming[airport])
                    ends += [end] * (depth + 1 - len(ends))
                    ends[depth] = max(ends[depth], end)
                while ends and ends[-1] <= out - turn:
                    ends.pop()
            depth = len(until[origin]) if legs else 0
            if legs:
                found.append((origin, legs, depth))
            if late_in > 0:
                heappush(coming[dest], (back, back + late_in, depth))
        airports, legs, depths = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(airports, pa.string()), pa.array(legs, pa.int64()), pa.array(depths, pa.int32())],
            ["airport", "legs", "depth"])


def knock_on_delays(flights: DataFrame, late: int = 15, turn: int = 30) -> DataFrame:
    """Late departures per airport: (airport, late_legs, knocked_on, knocked_on_share, longest_chain).

    A leg is late if it departs ``late`` minutes or more behind schedule. It is knocked on if its
    aircraft was scheduled to come in at least ``turn`` minutes before, but came in too late to
    leave it that long. Its chain is one longer than the longest of the legs that knock it on.
    Exact copies of a leg count once. Legs without an aircraft, a real date, time or airport take no
    part, and a delay that is no number counts as none.
    """
    is_late = F.coalesce(F.col("late_out") >= late, F.lit(False))
    legs = (scheduled_legs(flights).filter("TailNum IS NOT NULL")
            .groupBy("TailNum", "Origin", "Dest", "out", "back", is_late.alias("late"))
            .agg(F.coalesce(F.max("late_in"), F.lit(0)).alias("late_in"),
                 F.count(F.lit(1)).alias("legs"))
            .filter("late OR late_in > 0"))
    found = (legs.select("TailNum", "Origin", "Dest", "out", "back", "late_in",
                         F.when(F.col("late"), F.col("legs")).otherwise(0).alias("legs"))
             .repartition("TailNum").sortWithinPartitions("TailNum", "out")
             .mapInArrow(partial(_depths, turn), "airport string, legs bigint, depth int"))
    knocked_on = F.sum(F.when(F.col("depth") > 0, F.col("legs")).otherwise(0))
    return (found.groupBy("airport")
            .agg(F.sum("legs").alias("late_legs"), knocked_on.alias("knocked_on"),
                 F.max("depth").alias("longest_chain"))
            .select("airport", "late_legs", "knocked_on",
                    (F.col("knocked_on") / F.col("late_legs")).alias("knocked_on_share"),
                    "longest_chain"))


# --- cross-check SQL (DuckDB) over the view ``flight_legs``: every chain of legs ---

KNOCK_ON_DELAYS_BY_AIRPORT_SQL = f"""
WITH RECURSIVE {SCHEDULED_LEGS_SQL},
l AS (SELECT row_number() OVER () AS id, * FROM t WHERE TailNum IS NOT NULL),
e AS (SELECT a.id AS a, b.id AS b
      FROM l a JOIN l b ON a.TailNum = b.TailNum AND a.Dest = b.Origin AND b.late_out >= 15
           AND b.dep - a.arr >= 30 AND b.dep - (a.arr + a.late_in) < 30),
c(id, depth) AS (SELECT id, 0 FROM l UNION SELECT e.b, c.depth + 1 FROM c JOIN e ON c.id = e.a),
longest AS (SELECT id, max(depth) AS depth FROM c GROUP BY id)
SELECT Origin AS airport, count(*)::BIGINT AS late_legs, count_if(depth > 0)::BIGINT AS knocked_on,
       count_if(depth > 0) / count(*)::DOUBLE AS knocked_on_share, max(depth)::INT AS longest_chain
FROM l JOIN longest USING (id) WHERE late_out >= 15 GROUP BY Origin
"""
