"""Publishing keeps every flight, and a failed audit leaves the published table as it was."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from contrail.plans import publish


def test_failed_audit_keeps_the_old_table(spark, monkeypatch):
    # Made-up flights and carriers.
    flights = spark.createDataFrame([(1, " aa\t"), (2, "AA"), (2, "AA"), (3, "ZZ"), (4, None), (5, " ")],
                                    "n int, UniqueCarrier string")
    carriers = spark.createDataFrame([("Aa", " Beta "), ("AA", "Alpha"), ("ZZ", " "), (" ", "Blank"),
                                      (None, "None")], "Code string, Description string")
    table = tempfile.mkdtemp(prefix="contrail-live-") + "/flights"
    with pytest.raises(FileNotFoundError):
        publish.published_flights(spark, table)
    assert publish.publish_flights(flights, carriers, table) == 1
    live = [(1, "AA", "Alpha"), (2, "AA", "Alpha"), (2, "AA", "Alpha")]
    assert sorted(map(tuple, publish.published_flights(spark, table).collect())) == live
    assert {tuple(r) for r in publish.quarantined_flights(spark, table).collect()} == \
        {(3, "ZZ"), (4, None), (5, " ")}

    named = publish.named_flights
    monkeypatch.setattr(publish, "named_flights", lambda *a: named(*a).filter(F.col("n") != 3))
    with pytest.raises(publish.AuditFailed):
        publish.publish_flights(flights, carriers, table)
    assert sorted(map(tuple, publish.published_flights(spark, table).collect())) == live
    monkeypatch.undo()
    assert publish.publish_flights(flights.filter("n = 2"), carriers, table) == 3
    assert publish.published_flights(spark, table).count() == 2
