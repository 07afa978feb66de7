"""Names and column lists of the tables the queries read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHTS = "flight_legs"
CARRIERS = "carrier_codes"
AIRPORTS = "airports"
EVENT_LOG = "job_event_log"
LEG_REPORTS = "leg_reports"

# The 29 columns of a flight leg, in the order of the monthly on-time export.
FLIGHT_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# Text columns that carry whole numbers or the token 'NA'.
MEASURE_COLUMNS = [
    "DepTime", "ArrTime", "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay",
    "DepDelay", "Distance", "TaxiIn", "TaxiOut", "CarrierDelay", "WeatherDelay",
    "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

FACT_KEY = "UniqueCarrier"
LOOKUP_KEY = "Code"
LOOKUP_LABEL = "Description"
LABEL = "AirlineName"


def table_path(folder: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder with the schema stored in its Parquet footers."""
    return spark.read.parquet(table_path(folder, name))
