"""CSV in and out, with standard (RFC 4180) quoting.

Raw exports quote fields that hold commas, quotes or line breaks and double embedded quotes.
Reading such files needs ``escape='"'``. Where values span lines, ``multi_line=True`` reads each file
in one task, which suits small lookups. ``multi_line=None`` is for large files: one pass looks for such
values, and if there are any, ``csv_records`` finds the records with many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.sources.csv_records import csv_records, has_broken_records

_QUOTING = {"quote": '"', "escape": '"'}


def _parse(spark: SparkSession, reader: DataFrameReader, records: DataFrame) -> DataFrame:
    """Let Spark's CSV reader parse texts of one record each."""
    text = spark.sparkContext._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(reader._jreader.csv(getattr(records.select("value")._jdf, "as")(text)), spark)


def _read(spark: SparkSession, path: str, multi_line: bool | None, options: dict,
          schema: StructType | None = None) -> DataFrame:
    found = multi_line is None and has_broken_records(spark, path)
    reader = spark.read.options(**_QUOTING).options(multiLine=bool(multi_line or found), **options)
    if not found:
        reader = reader.option("header", True)
        return (reader.schema(schema) if schema is not None else reader).csv(path)
    records = csv_records(spark, path)
    header = records.filter(F.col("number") == 1).orderBy("file").limit(1)
    names = _parse(spark, spark.read.options(header=True, **_QUOTING), header).columns
    if schema is not None:
        reader = reader.schema(schema)
    rows = _parse(spark, reader.option("header", False), records.filter(F.col("number") > 1))
    return rows if schema is not None or not rows.columns else rows.toDF(*names)


def read_csv_inferred(spark: SparkSession, path: str, *, multi_line: bool | None = False,
                      schema: StructType | None = None, **options: str) -> DataFrame:
    """Read a CSV with a header; column types come from inference unless a schema is given.

    Inference costs one extra pass over the file; pass ``schema`` to skip it. Empty fields,
    quoted or not, read as null; the text 'NA' stays text unless ``nullValue='NA'`` is passed.
    """
    return _read(spark, path, multi_line, {"inferSchema": schema is None, **options}, schema)


def read_csv_text(spark: SparkSession, path: str, *, multi_line: bool | None = False,
                  **options: str) -> DataFrame:
    """Read a CSV with a header, every column as a string, values unchanged."""
    return _read(spark, path, multi_line, options)


def write_csv(df: DataFrame, path: str, *, files: int | None = None) -> None:
    """Write a CSV folder with a header, replacing the target.

    Null becomes an empty field, an empty string a quoted empty field, and leading or trailing
    spaces are kept (Spark's writer trims them unless told otherwise).
    """
    from contrail.sources.parquet import check_replaceable

    check_replaceable(path)
    if files is not None:
        df = df.repartition(files)
    (df.write.mode("overwrite")
     .options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
              **_QUOTING)
     .csv(path))


def inferred_types(spark: SparkSession, path: str, *, multi_line: bool | None = False) -> DataFrame:
    """The type header-based inference gives each column of a CSV, in header order.

    Reported as 'int' (32-bit integers), 'bigint' (64-bit), 'double' (other numbers) or
    'string' (anything else, including one 'NA' among numbers). Only the schema is returned;
    inference itself reads the file once.
    """
    names = {"int": "int", "bigint": "bigint", "double": "double", "float": "double"}
    schema = read_csv_inferred(spark, path, multi_line=multi_line).schema
    rows = []
    for i, f in enumerate(schema.fields, start=1):
        simple = f.dataType.simpleString()
        kind = "double" if simple.startswith("decimal") else names.get(simple, "string")
        rows.append((i, f.name, kind))
    return spark.createDataFrame(rows, "position int, column_name string, inferred_type string")
