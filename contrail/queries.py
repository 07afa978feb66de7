"""Named queries over a folder of tables, one function of ``(spark, folder)`` each.

``folder`` holds the tables as ``<name>.parquet`` (see ``contrail.tables``). Queries that must
write (enrichment, conversion, cleaning) write under a fresh folder of the session's work root
(``contrail.workspace``) and return the table read back from what they wrote.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import approx, flights as fl, graph, lookups, profile
from contrail.operators import quality as q
from contrail.operators import connections, daily_figures, knock_on, models
from contrail.operators.enrich import enrich
from contrail.operators.report import (
    distinct_values, label_counts, numbered_preview, top_k_of_counts,
)
from contrail.plans import jobs, publish
from contrail.sources.eventlog import parse_events
from contrail.sources.parquet import read_parquet, sql_on_path, write_overwrite
from contrail.streaming import runs as stream_runs, upserts
from contrail.tables import (
    AIRPORTS, CARRIERS, EVENT_LOG, FACT_KEY, FLIGHT_COLUMNS, FLIGHTS, LABEL, LEG_REPORTS,
    LOOKUP_KEY, LOOKUP_LABEL, read_table, table_path,
)
from contrail.functions.text import BLANK_SQL, TRUNCATE_SQL
from contrail.workspace import fresh_dir


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    """The flight legs."""
    return read_parquet(spark, table_path(folder, FLIGHTS))


def _flights_in_place(spark: SparkSession, folder: str) -> DataFrame:
    """The flights exactly as scanned, for broadcast joins that must not move the facts."""
    return read_table(spark, folder, FLIGHTS)


def _carriers(spark: SparkSession, folder: str) -> DataFrame:
    """The carrier lookup."""
    return read_table(spark, folder, CARRIERS)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    """Event-log lines parsed with the declared schema."""
    return parse_events(read_table(spark, folder, EVENT_LOG))


def enriched_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Flights inner-joined to carrier names with the lookup broadcast (not written)."""
    return enrich(_flights_in_place(spark, folder), _carriers(spark, folder), FACT_KEY, LOOKUP_KEY,
                  how="inner", strategy="broadcast", rename={LOOKUP_LABEL: LABEL})


def enriched_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    """Flights left-joined to carrier names with both sides shuffled by code (not written)."""
    return enrich(_flights(spark, folder), _carriers(spark, folder), FACT_KEY,
                  LOOKUP_KEY, how="left", strategy="shuffle", rename={LOOKUP_LABEL: LABEL})


# --- enrichment jobs -------------------------------------------------------------------------

def _enrich_job(spark: SparkSession, folder: str, how: str, strategy: str) -> DataFrame:
    """Run the enrichment job into a fresh folder and read its output back."""
    out = fresh_dir(spark, f"enriched-{strategy}")
    jobs.enrich_to_parquet(spark, table_path(folder, FLIGHTS), table_path(folder, CARRIERS), out,
                           how=how, strategy=strategy)
    return spark.read.parquet(out)


def enrich_flights_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join with the carrier lookup shipped to every task; written and read back."""
    return _enrich_job(spark, folder, "inner", "broadcast")


def enrich_flights_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    """Left join with both sides partitioned by code and sort-merged; written and read back."""
    return _enrich_job(spark, folder, "left", "shuffle")


def enrich_flights_with_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier name plus origin and destination airport names and states, by broadcast joins."""
    airports = read_table(spark, folder, AIRPORTS)
    out = enrich(_flights_in_place(spark, folder), _carriers(spark, folder), FACT_KEY, LOOKUP_KEY,
                 how="left", strategy="broadcast", rename={LOOKUP_LABEL: LABEL})
    for side, key in (("origin", "Origin"), ("dest", "Dest")):
        names = airports.select(F.col("iata").alias(f"__{side}_iata"),
                                F.col("airport").alias(f"{side}_airport"),
                                F.col("state").alias(f"{side}_state"))
        out = enrich(out, names, key, f"__{side}_iata", how="left", strategy="broadcast")
    path = fresh_dir(spark, "enriched-airports")
    write_overwrite(out, path)
    return spark.read.parquet(path)


def enrich_flights_partitioned_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier-enriched flights stored in one folder per (Year, Month); read back whole."""
    target = fresh_dir(spark, "enriched-by-month")
    jobs.enrich_by_month(spark, _flights(spark, folder), _carriers(spark, folder), target,
                         inputs=(folder,))
    return jobs.read_by_month(spark, target, FLIGHT_COLUMNS + [LABEL])


# --- reports on the enriched output ----------------------------------------------------------

def _name_counts(spark: SparkSession, folder: str, how: str) -> DataFrame:
    """Enriched flights per airline name, from per-code counts (see ``report.label_counts``)."""
    return label_counts(_flights_in_place(spark, folder), _carriers(spark, folder), FACT_KEY,
                        LOOKUP_KEY, LOOKUP_LABEL, how=how, out_label=LABEL)


def top_carriers_report(spark: SparkSession, folder: str) -> DataFrame:
    """Five airline names with most flights in the inner-joined output, long names shortened."""
    return top_k_of_counts(_name_counts(spark, folder, "inner"), LABEL, 5)


def flights_per_airline_name(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched (left-joined) flights per airline name; unmatched flights form the null group."""
    return _name_counts(spark, folder, "left")


def distinct_airline_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct airline names of the left-joined flights, null included."""
    return distinct_values(_name_counts(spark, folder, "left"), LABEL)


def airline_name_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First five distinct airline names of the inner join, ascending with null first."""
    return numbered_preview(_name_counts(spark, folder, "inner"), LABEL, 5)


def unmatched_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Left-joined flights that found no airline name."""
    joined = enrich(_flights(spark, folder), _carriers(spark, folder), FACT_KEY, LOOKUP_KEY,
                    how="left", strategy="broadcast", rename={LOOKUP_LABEL: LABEL})
    return joined.filter(F.col(LABEL).isNull())


# --- lookup health ---------------------------------------------------------------------------

def duplicate_carrier_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup codes listed more than once: each extra row multiplies matching flights in a join."""
    return lookups.duplicate_codes(_carriers(spark, folder))


def unmatched_carrier_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per carrier code that matches no lookup code, to find codes missing from the list."""
    return lookups.unmatched_codes(_flights(spark, folder), _carriers(spark, folder))


def join_fanout_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Extra enriched rows each duplicated lookup code creates."""
    return lookups.join_fanout(_flights(spark, folder), _carriers(spark, folder))


def unused_carrier_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup rows whose code no flight uses."""
    return lookups.unused_codes(_flights(spark, folder), _carriers(spark, folder))


def flag_blank_carrier_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every lookup row, flagged when its description is missing or blank."""
    return lookups.flag_blank_labels(_carriers(spark, folder))


def truncate_carrier_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every lookup row with its description shortened to 28 characters for display."""
    return lookups.truncate_labels(_carriers(spark, folder))


# --- quality checks on the enriched output ---------------------------------------------------

def check_enrich_preserves_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the broadcast enrichment has as many rows as the flights."""
    return q.check_join_preserves_rows(_flights(spark, folder), enriched_broadcast(spark, folder))


def check_enriched_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the enriched output has the key and label columns and lacks the lookup key."""
    return q.check_schema_contract(spark, enriched_broadcast(spark, folder), [FACT_KEY, LABEL],
                                   [LOOKUP_KEY])


def check_enriched_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the left-joined enrichment has no nulls in its key and label columns."""
    keys = _flights(spark, folder).select(FACT_KEY)
    joined = enrich(keys, _carriers(spark, folder), FACT_KEY, LOOKUP_KEY, how="left",
                    strategy="broadcast", rename={LOOKUP_LABEL: LABEL})
    return q.check_not_null(joined, [FACT_KEY, LABEL])


def check_airline_names_not_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Check the first five distinct airline names: at least one, none blank."""
    return q.check_labels_not_blank(enriched_broadcast(spark, folder), LABEL, 5)


def check_row_count_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the enriched row count lies strictly between the default bounds."""
    return q.check_row_count_bounds(enriched_broadcast(spark, folder))


# --- sources and sinks -----------------------------------------------------------------------

FLIGHTS_PER_CARRIER_SQL = """
SELECT UniqueCarrier, count(*) AS flights
FROM {table}
GROUP BY UniqueCarrier
"""


def sql_flights_per_carrier_on_path(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per carrier code by SQL that names the Parquet location directly."""
    return sql_on_path(spark, FLIGHTS_PER_CARRIER_SQL, table_path(folder, FLIGHTS))


def rewrite_flights_into_files(spark: SparkSession, folder: str, files: int = 8) -> DataFrame:
    """The flights table rewritten as exactly ``files`` evenly filled Parquet files."""
    target = fresh_dir(spark, "flights-files")
    write_overwrite(_flights(spark, folder), target, files=files,
                    inputs=(table_path(folder, FLIGHTS),), as_read=True)
    return spark.read.parquet(target)


def deduplicate_flight_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flights without exact repeated rows, written as a cleaned table and read back."""
    target = fresh_dir(spark, "flights-dedup")
    jobs.deduplicate_to_parquet(spark, table_path(folder, FLIGHTS), target)
    return spark.read.parquet(target)


def validate_and_quarantine_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each basic field rule; valid and quarantined rows are written apart."""
    target = fresh_dir(spark, "flights-validated")
    return jobs.validate_and_quarantine(spark, _flights(spark, folder),
                                        _carriers(spark, folder),
                                        target).rule_counts


def flight_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, 'NA' texts, non-numeric texts and distinct values of every flight column."""
    return profile.column_profile(_flights(spark, folder))


# --- flight analytics ------------------------------------------------------------------------

def flights_per_carrier_month(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and cancellations per carrier code and calendar month."""
    return fl.flights_per_carrier_month(_flights(spark, folder))


def carrier_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each carrier's operated flights arriving less than 15 minutes late."""
    return fl.carrier_on_time_rate(_flights(spark, folder))


def cancellations_by_carrier_and_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per carrier and cause, with their share of the carrier."""
    return fl.cancellations_by_carrier_and_cause(_flights(spark, folder))


def delay_cause_minutes_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Reported arrival-delay minutes per cause for each carrier."""
    return fl.delay_cause_minutes_by_carrier(_flights(spark, folder))


def departure_hour_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Departure delay and cancellations by scheduled departure hour."""
    return fl.departure_hour_delay_profile(_flights(spark, folder))


def delay_by_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay per carrier and day of week."""
    return fl.delay_by_day_of_week(_flights(spark, folder))


def airport_daily_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled departures and cancellations per origin airport and day."""
    return fl.airport_daily_departures(_flights(spark, folder))


def tail_daily_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Legs flown, airborne minutes and carriers per aircraft and day."""
    return fl.tail_daily_utilisation(_flights(spark, folder))


def aircraft_turnaround_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled ground time between consecutive legs of each aircraft and day."""
    return fl.aircraft_turnaround_gaps(_flights(spark, folder))


def carrier_monthly_delay_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Carriers ranked within each month by mean arrival delay, worst first."""
    return fl.carrier_monthly_delay_rank(_flights(spark, folder))


def carrier_on_time_rolling_7day(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier's on-time rate over a trailing seven-day window, day by day."""
    return fl.carrier_on_time_rolling_7day(_flights(spark, folder))


def carrier_delay_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days when a carrier's mean arrival delay is three deviations above its usual level."""
    return fl.carrier_delay_anomaly_days(_flights(spark, folder))


def flights_rollup_by_year_month_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Flight counts at year, month and carrier levels with subtotals and total."""
    return fl.flights_rollup_by_year_month_carrier(_flights(spark, folder))


def carrier_year_over_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier's flights in 2015 against 2014."""
    return fl.carrier_year_over_year_growth(_flights(spark, folder))


# --- graphs and estimates --------------------------------------------------------------------

def route_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected networks of the undirected route graph."""
    return graph.connected_components(_flights(spark, folder))


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Airport importance by PageRank over the flight-weighted route graph."""
    return graph.pagerank(_flights(spark, folder))


def min_hops_from_busiest_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest legs from the busiest origin airport to every reachable airport."""
    return graph.min_hops(_flights(spark, folder))


def approx_distinct_tails_per_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct aircraft per carrier within a few percent."""
    return approx.approx_distinct_tails_per_carrier(_flights(spark, folder))


def approx_delay_percentiles_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile departure delay per airport."""
    return approx.approx_delay_percentiles_by_airport(_flights(spark, folder))


def sampled_flights_per_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per carrier estimated from a one-percent sample of rows."""
    return approx.sampled_flights_per_carrier(_flights(spark, folder))


def heavy_hitter_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Directed routes carrying at least half a percent of all flights."""
    return approx.heavy_hitter_routes(_flights(spark, folder))


# --- job-run logs ----------------------------------------------------------------------------

def task_events_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed TaskEnd rows written as a Parquet table; unparseable lines are counted and skipped."""
    target = fresh_dir(spark, "task-events")
    jobs.write_task_events(read_table(spark, folder, EVENT_LOG), target)
    return spark.read.parquet(target)


# --- cross-check SQL (DuckDB) over views named like the tables, used to test the queries above ---

ENRICH_INNER_SQL = """
SELECT f.*, c.Description AS AirlineName
FROM flight_legs f JOIN carrier_codes c ON f.UniqueCarrier = c.Code
"""

ENRICH_LEFT_SQL = """
SELECT f.*, c.Description AS AirlineName
FROM flight_legs f LEFT JOIN carrier_codes c ON f.UniqueCarrier = c.Code
"""

ENRICH_WITH_AIRPORTS_SQL = """
SELECT f.*, c.Description AS AirlineName, o.airport AS origin_airport, o.state AS origin_state,
       d.airport AS dest_airport, d.state AS dest_state
FROM flight_legs f
LEFT JOIN carrier_codes c ON f.UniqueCarrier = c.Code
LEFT JOIN airports o ON f.Origin = o.iata
LEFT JOIN airports d ON f.Dest = d.iata
"""

ENRICH_OUTPUT_EQUIVALENCE_SQL = f"""
WITH a AS ({ENRICH_INNER_SQL}), b AS ({ENRICH_LEFT_SQL}),
oa AS (SELECT count(*) AS n FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)),
ob AS (SELECT count(*) AS n FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a))
SELECT (SELECT count(*) FROM a)::BIGINT AS rows_a, (SELECT count(*) FROM b)::BIGINT AS rows_b,
       oa.n::BIGINT AS only_a, ob.n::BIGINT AS only_b, oa.n = 0 AND ob.n = 0 AS identical
FROM oa, ob
"""

TOP_CARRIERS_REPORT_SQL = f"""
WITH g AS (SELECT AirlineName, count(*) AS flights FROM ({ENRICH_INNER_SQL})
           GROUP BY AirlineName ORDER BY flights DESC, AirlineName ASC NULLS LAST LIMIT 5)
SELECT (row_number() OVER (ORDER BY flights DESC, AirlineName ASC NULLS LAST))::INTEGER AS rank,
       {TRUNCATE_SQL.format(c="AirlineName")} AS airline_name, flights::BIGINT AS flights
FROM g
"""

FLIGHTS_PER_AIRLINE_NAME_SQL = f"""
SELECT AirlineName, count(*)::BIGINT AS flights FROM ({ENRICH_LEFT_SQL}) GROUP BY AirlineName
"""

DISTINCT_AIRLINE_NAMES_SQL = f"SELECT DISTINCT AirlineName FROM ({ENRICH_LEFT_SQL})"

AIRLINE_NAME_PREVIEW_SQL = f"""
WITH d AS (SELECT DISTINCT AirlineName FROM ({ENRICH_INNER_SQL})
           ORDER BY AirlineName ASC NULLS FIRST LIMIT 5)
SELECT (row_number() OVER (ORDER BY AirlineName ASC NULLS FIRST))::INTEGER AS position, AirlineName
FROM d
"""

UNMATCHED_FLIGHTS_SQL = f"SELECT * FROM ({ENRICH_LEFT_SQL}) WHERE AirlineName IS NULL"

CHECK_ENRICH_PRESERVES_ROWS_SQL = f"""
WITH e AS (SELECT count(*) AS n FROM ({ENRICH_INNER_SQL})),
f AS (SELECT count(*) AS n FROM flight_legs)
SELECT 'join_preserves_rows' AS check_name, 'enriched' AS subject, e.n::BIGINT AS observed,
       '= ' || f.n AS expected, e.n = f.n AS passed
FROM e, f
"""

CHECK_ENRICHED_SCHEMA_SQL = f"""
WITH cols AS (SELECT column_name FROM (DESCRIBE {ENRICH_INNER_SQL})),
rules AS (SELECT * FROM (VALUES ('has_column', 'UniqueCarrier', 1),
                                ('has_column', 'AirlineName', 1),
                                ('lacks_column', 'Code', 2)) AS r(check_name, subject, kind))
SELECT check_name, subject,
       (SELECT count(*) FROM cols WHERE column_name = subject)::BIGINT AS observed,
       CASE WHEN kind = 1 THEN 'present' ELSE 'absent' END AS expected,
       CASE WHEN kind = 1 THEN (SELECT count(*) FROM cols WHERE column_name = subject) = 1
            ELSE (SELECT count(*) FROM cols WHERE column_name = subject) = 0 END AS passed
FROM rules
"""

CHECK_ENRICHED_NOT_NULL_SQL = f"""
WITH e AS ({ENRICH_LEFT_SQL}),
n AS (SELECT count_if(UniqueCarrier IS NULL) AS k, count_if(AirlineName IS NULL) AS l FROM e)
SELECT 'not_null' AS check_name, 'UniqueCarrier' AS subject, k::BIGINT AS observed,
       '= 0' AS expected, k = 0 AS passed FROM n
UNION ALL
SELECT 'not_null', 'AirlineName', l::BIGINT, '= 0', l = 0 FROM n
"""

CHECK_AIRLINE_NAMES_NOT_BLANK_SQL = f"""
WITH s AS (SELECT DISTINCT AirlineName FROM ({ENRICH_INNER_SQL})
           ORDER BY AirlineName ASC NULLS FIRST LIMIT 5),
c AS (SELECT count(*) AS n, count_if({BLANK_SQL.format(c="AirlineName")}) AS b FROM s)
SELECT 'sample_not_empty' AS check_name, 'AirlineName' AS subject, n::BIGINT AS observed,
       '> 0' AS expected, n > 0 AS passed FROM c
UNION ALL
SELECT 'no_blank_names', 'AirlineName', b::BIGINT, '= 0', b = 0 FROM c
"""

CHECK_ROW_COUNT_BOUNDS_SQL = f"""
WITH c AS (SELECT count(*) AS n FROM ({ENRICH_INNER_SQL}))
SELECT 'row_count_bounds' AS check_name, 'enriched' AS subject, n::BIGINT AS observed,
       '> 1000000 and < 200000000' AS expected, n > 1000000 AND n < 200000000 AS passed
FROM c
"""

SQL_FLIGHTS_PER_CARRIER_SQL = """
SELECT UniqueCarrier, count(*)::BIGINT AS flights FROM flight_legs GROUP BY UniqueCarrier
"""

ALL_FLIGHTS_SQL = "SELECT * FROM flight_legs"

DISTINCT_FLIGHTS_SQL = "SELECT DISTINCT * FROM flight_legs"


def carrier_figures_for_dates(spark: SparkSession, folder: str,
                              first: datetime.date = datetime.date(2015, 6, 1),
                              last: datetime.date = datetime.date(2015, 8, 31)) -> DataFrame:
    """Aircraft and delay percentiles per carrier for a range of dates, from daily summaries."""
    stored = fresh_dir(spark, "daily-figures")
    daily_figures.store_daily_figures(_flights(spark, folder), stored)
    return daily_figures.carrier_figures(spark, stored, first, last)


def publish_audited_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights with one airline name each, published after an audit; the rest are quarantined."""
    table = fresh_dir(spark, "published-flights")
    publish.publish_flights(_flights_in_place(spark, folder), _carriers(spark, folder), table)
    return publish.published_flights(spark, table)


def missed_connections_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled connections per airport and how many of them delays and cancellations broke."""
    return connections.missed_connections(_flights(spark, folder))


def knock_on_delays_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Late departures per airport, those that a late aircraft brought along, and their chains."""
    return knock_on.knock_on_delays(_flights(spark, folder))


# --- streaming ---------------------------------------------------------------------------------


def compare_join_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Both enrichment joins run and measured: speedup, seconds and peak memory saved."""
    return jobs.compare_join_runs(spark, table_path(folder, FLIGHTS), table_path(folder, CARRIERS),
                                  fresh_dir(spark, "join-runs"))


# --- models and planning -----------------------------------------------------------------------

def arrival_delay_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 2014, score 2015: exact example counts and the test AUC; the model is saved."""
    path = fresh_dir(spark, "delay-classifier")
    r = models.train_delay_classifier(_flights(spark, folder), model_path=path)
    return spark.createDataFrame([(r.n_train, r.n_test, r.auc)],
                                 "n_train bigint, n_test bigint, auc double")


def arrival_delay_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 2014, test on 2015: example counts, MAE and the constant-median MAE."""
    path = fresh_dir(spark, "delay-regressor")
    r = models.train_delay_regressor(_flights(spark, folder), model_path=path)
    return spark.createDataFrame([(r.n_train, r.n_test, r.mae, r.baseline_mae)],
                                 "n_train bigint, n_test bigint, mae double, baseline_mae double")


def join_key_skew(spark: SparkSession, folder: str, partitions: int = 200) -> DataFrame:
    """Rows per carrier code and how many hash partitions' worth each would fill."""
    return lookups.join_key_skew(_flights(spark, folder), _carriers(spark, folder), partitions)


def enrichment_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's flights whose carrier code matches a lookup code."""
    return lookups.coverage_by_month(_flights(spark, folder), _carriers(spark, folder))


def near_miss_carrier_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched carrier codes that match a lookup code after trimming and upper-casing."""
    return lookups.near_miss_codes(_flights(spark, folder), _carriers(spark, folder))
