"""Reading trip files and the zone lookup.

Trip files are Parquet and carry their schema in the footer.  Two export
generations exist whose stored types differ; ``conform_trips`` brings any of
them into one requested layout and fails, naming the file and column, when a
value would change on conversion.  The zone lookup is a CSV file read with its
header and no type inference, so every column is text.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.functions.keys import zone_id

# The trip table layout: column names and types as the current monthly files
# store them, in file order.
TRIP_COLUMNS = [
    ("trip_id", "bigint"),
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("cbd_congestion_fee", "double"),
    ("source_file", "string"),
    ("loaded_at", "timestamp"),
]

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from (name, type name) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


TRIP_SCHEMA = struct_of(TRIP_COLUMNS)

ZONE_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]

# Columns the four standard reports read; a trip table lacking one cannot be loaded.
REPORT_COLUMNS = [
    "passenger_count",
    "trip_distance",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "fare_amount",
    "tip_amount",
    "total_amount",
]


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files or folders with the schema stored in their footers."""
    return spark.read.parquet(*paths)


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with names from the header line; every value stays text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """The trip table as stored."""
    return scan_parquet(spark, path)


def read_zones(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The zone lookup: a CSV file with a header, or a Parquet copy of it, as text.

    ``fmt`` is ``"csv"`` or ``"parquet"``; by default a path ending in
    ``.csv`` is read as CSV and anything else as Parquet.
    """
    if fmt is None:
        fmt = "csv" if path.lower().rstrip("/").endswith(".csv") else "parquet"
    if fmt == "csv":
        return scan_csv_header(spark, path)
    if fmt == "parquet":
        return scan_parquet(spark, path)
    raise ValueError(f"unknown zone lookup format {fmt!r}")


def keyed_zones(zones: DataFrame) -> DataFrame:
    """Every lookup row unchanged, plus ``location_id``: the numeric join key (NULL if unusable)."""
    return zones.withColumn("location_id", zone_id("LocationID"))


def _lossy(value: Column, source: T.DataType, target: T.DataType) -> Column | None:
    """A condition that is true when converting ``value`` would lose information."""
    if source == target:
        return None
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    if isinstance(source, numeric) and isinstance(target, numeric):
        converted = value.try_cast(target)
        return value.isNotNull() & (
            converted.isNull() | (converted.cast("double") != value.cast("double"))
        )
    converted = value.try_cast(target)
    return value.isNotNull() & converted.isNull()


def conform_trips(
    df: DataFrame, label: str | None = None, schema: T.StructType = TRIP_SCHEMA
) -> DataFrame:
    """Bring a trip table into ``schema``: names match regardless of case,
    missing columns become NULL, extra columns are dropped, and each value is
    converted to the requested type.

    A value that cannot be converted without loss (a fractional passenger
    count, an id beyond INT) fails the job with an error naming the source file
    and the column.  The check runs inside the same scan as the conversion.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    where = F.col("source_file") if "source_file" in stored else F.lit(label or "?")
    out = []
    for field in schema.fields:
        src = stored.get(field.name.lower())
        if src is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(f"`{src.name}`")
        lossy = _lossy(value, src.dataType, field.dataType)
        if lossy is None:
            out.append(value.alias(field.name))
            continue
        message = F.concat(
            F.lit(f"cannot convert column {src.name} ({src.dataType.simpleString()} -> "
                  f"{field.dataType.simpleString()}) without loss in file "),
            F.coalesce(where.cast("string"), F.lit("?")),
            F.lit(": value "),
            value.cast("string"),
        )
        out.append(
            F.when(lossy, F.raise_error(message).cast(field.dataType))
            .otherwise(value.try_cast(field.dataType))
            .alias(field.name)
        )
    return df.select(*out)


def read_layouts(spark: SparkSession, path: str, file_pattern: str = "*") -> list[DataFrame]:
    """A Parquet file or folder as one DataFrame per stored schema.

    One Parquet read cannot combine, say, BIGINT and DOUBLE versions of a
    column, and fills a column that one file lacks with NULL.  So the footers
    are compared first: one for each file, or one for all part files of the same
    Spark write, which share their schema.
    """
    whole = spark.read.option("pathGlobFilter", file_pattern).parquet(path)
    files = whole.inputFiles()
    layouts = group_layouts(spark, files, path) if len(files) > 1 else []
    return layouts if len(layouts) > 1 else [whole]


def group_layouts(spark: SparkSession, urls: list[str], base_path: str) -> list[DataFrame]:
    """Parquet files as one DataFrame per stored schema."""
    writes: dict[str, list[str]] = {}
    for url in urls:
        file = re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(url))
        part = re.search(r"/part-\d+-([0-9a-f-]{36})[^/]*$", file)
        writes.setdefault(part[1] if part else file, []).append(file)

    def read(files: list[str]) -> DataFrame:
        return spark.read.option("basePath", base_path).parquet(*files)

    with ThreadPoolExecutor(8) as pool:
        schemas = list(pool.map(lambda files: read(files[:1]).schema, writes.values()))
    layouts: dict[str, list[str]] = {}
    for schema, files in zip(schemas, writes.values()):
        layouts.setdefault(schema.json(), []).extend(files)
    return [read(files) for files in layouts.values()]


def conform_landed_trips(df: DataFrame, label: str, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """``conform_trips`` for landed files: fails, before reading data, if a report column is missing."""
    missing = [
        name for _, name, _, _, status in schema_check_rows(df.schema, schema, label)
        if status == "missing" and name in REPORT_COLUMNS
    ]
    if missing:
        files = df.inputFiles()
        raise ValueError(f"{label}: missing columns {missing} in {files[0] if files else label} ({len(files)} files)")
    return conform_trips(df, label, schema)


def load_trip_files(
    spark: SparkSession, paths: list[str], schema: T.StructType = TRIP_SCHEMA
) -> DataFrame:
    """Read every generation of trip files into one table in ``schema``.

    Each path is a file or a folder of files, whose stored schemas may differ.
    Every schema is checked against the requested one, its files are converted
    and all are combined by name.  Fails before reading data if a column the
    reports need is missing from any file.
    """
    parts = [conform_landed_trips(df, path, schema) for path in paths for df in read_layouts(spark, path)]
    return reduce(DataFrame.unionByName, parts)


def _type_name(dt: T.DataType | None) -> str | None:
    if dt is None:
        return None
    names = {
        T.IntegerType: "INT", T.LongType: "BIGINT", T.DoubleType: "DOUBLE",
        T.StringType: "STRING", T.TimestampNTZType: "TIMESTAMP_NTZ",
        T.TimestampType: "TIMESTAMP", T.FloatType: "FLOAT", T.ShortType: "SMALLINT",
        T.ByteType: "TINYINT", T.BooleanType: "BOOLEAN", T.DateType: "DATE",
    }
    for cls, name in names.items():
        if isinstance(dt, cls):
            return name
    return dt.simpleString().upper()


def schema_check_rows(
    stored: T.StructType, requested: T.StructType, table_name: str
) -> list[tuple]:
    """Compare a stored schema with a requested one, column by column.

    Returns ``(table_name, column_name, stored_type, requested_type, status)``
    with status ``same``, ``rename`` (case differs only), ``convert`` (types
    differ), ``missing`` (not stored) or ``extra`` (not requested).
    """
    by_lower = {f.name.lower(): f for f in stored.fields}
    requested_lower = {f.name.lower() for f in requested.fields}
    rows = []
    for field in requested.fields:
        src = by_lower.get(field.name.lower())
        want = _type_name(field.dataType)
        if src is None:
            rows.append((table_name, field.name, None, want, "missing"))
            continue
        have = _type_name(src.dataType)
        if have != want:
            status = "convert"
        elif src.name != field.name:
            status = "rename"
        else:
            status = "same"
        rows.append((table_name, field.name, have, want, status))
    for src in stored.fields:
        if src.name.lower() not in requested_lower:
            rows.append((table_name, src.name, _type_name(src.dataType), None, "extra"))
    return rows


SCHEMA_CHECK_SCHEMA = struct_of(
    [("table_name", "string"), ("column_name", "string"), ("stored_type", "string"),
     ("requested_type", "string"), ("status", "string")]
)


def check_trip_schema(
    spark: SparkSession, tables: dict[str, DataFrame], requested: T.StructType = TRIP_SCHEMA
) -> DataFrame:
    """One row per table and column comparing stored and requested types.

    Reads only the schemas (file footers), never the data.
    """
    rows = []
    for name, df in tables.items():
        rows.extend(schema_check_rows(df.schema, requested, name))
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


# Both generations in the trips layout, as plain SQL over ``trips`` and ``trips_archive``.
LOAD_TRIP_FILES_SQL = """
SELECT * FROM trips
UNION ALL
SELECT trip_id, CAST(VendorID AS INT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
       CAST(RatecodeID AS BIGINT) AS RatecodeID, store_and_fwd_flag,
       CAST(PULocationID AS INT) AS PULocationID, CAST(DOLocationID AS INT) AS DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, Airport_fee AS airport_fee,
       CAST(NULL AS DOUBLE) AS cbd_congestion_fee, source_file, loaded_at
FROM trips_archive
"""

# The trip table exactly as stored; a lossless copy must give back these rows.
TRIPS_AS_STORED_SQL = "SELECT * FROM trips"


def _check_schema_sql() -> str:
    """SQL comparing the stored schemas of ``trips`` and ``trips_archive`` with the trips layout."""
    sql_types = {
        "bigint": "BIGINT", "int": "INT", "double": "DOUBLE", "string": "STRING",
        "timestamp_ntz": "TIMESTAMP_NTZ", "timestamp": "TIMESTAMP",
    }
    requested = ",\n    ".join(f"('{n}', '{sql_types[t]}')" for n, t in TRIP_COLUMNS)
    stored = "\n  UNION ALL\n  ".join(
        f"""SELECT '{t}' AS table_name, column_name,
         CASE column_type WHEN 'INTEGER' THEN 'INT' WHEN 'VARCHAR' THEN 'STRING'
              WHEN 'TIMESTAMP' THEN 'TIMESTAMP_NTZ' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'TIMESTAMP'
              ELSE column_type END AS stored_type
  FROM (DESCRIBE {t})"""
        for t in ("trips", "trips_archive")
    )
    return f"""
WITH requested(column_name, requested_type) AS (VALUES
    {requested}
),
stored AS (
  {stored}
),
tables(table_name) AS (VALUES ('trips'), ('trips_archive')),
wanted AS (SELECT table_name, column_name, requested_type FROM tables, requested)
SELECT coalesce(w.table_name, s.table_name) AS table_name,
       coalesce(w.column_name, s.column_name) AS column_name,
       s.stored_type, w.requested_type,
       CASE WHEN s.column_name IS NULL THEN 'missing'
            WHEN w.column_name IS NULL THEN 'extra'
            WHEN s.stored_type <> w.requested_type THEN 'convert'
            WHEN s.column_name <> w.column_name THEN 'rename'
            ELSE 'same' END AS status
FROM wanted w FULL JOIN stored s
  ON w.table_name = s.table_name AND lower(w.column_name) = lower(s.column_name)
"""


# Stored against requested schema, column by column, for both trip tables.
CHECK_TRIP_SCHEMA_SQL = _check_schema_sql()
