"""Declared schemas of the landed tables and a reader that enforces them.

Tables are read with their declared schema, never an inferred one, so that
ids stay text and a malformed landing fails the job instead of silently
changing types. Every file is held to that schema by the scan itself: a file that
lacks a column stops the first job or stream that reads the column, by name.
Parquet is the landing format; JSON Lines pages are read in FAILFAST mode.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_PROPS = T.MapType(T.StringType(), T.StringType())

SCHEMAS: dict[str, T.StructType] = {
    "deals": T.StructType([
        T.StructField("deal_id", _S),
        T.StructField("properties", _PROPS),
        T.StructField("page_id", T.LongType()),
        T.StructField("page_pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "deal_history": T.StructType([
        T.StructField("deal_id", _S),
        T.StructField("property", _S),
        T.StructField("value", _S),
        T.StructField("changed_at", _S),
        T.StructField("source", _S),
    ]),
    "contacts": T.StructType([
        T.StructField("contact_id", _S),
        T.StructField("properties", _PROPS),
        T.StructField("page_id", T.LongType()),
        T.StructField("page_pos", T.IntegerType()),
    ]),
    "invoiced_deals": T.StructType([
        T.StructField(name, _S) for name in (
            "deal_id", "intake_datum", "mag_gedeclareerd_worden_datum", "factuurdatum",
            "hoeveelheid_begeleiding_set_op", "hoeveelheid_begeleiding", "declarabel_status",
            "verzekeraar", "status_bucket", "geboortejaar",
        )
    ]),
    "owners": T.StructType([
        T.StructField("owner_id", _S),
        T.StructField("first_name", _S),
        T.StructField("last_name", _S),
        T.StructField("archived", T.BooleanType()),
    ]),
    "pipelines": T.StructType([
        T.StructField("pipeline_id", _S),
        T.StructField("label", _S),
        T.StructField("display_order", T.IntegerType()),
        T.StructField("stages", T.ArrayType(T.StructType([
            T.StructField("id", _S),
            T.StructField("label", _S),
            T.StructField("display_order", T.IntegerType()),
            T.StructField("probability", _S),
        ]))),
    ]),
    "property_catalog": T.StructType([
        T.StructField("name", _S),
        T.StructField("label", _S),
        T.StructField("type", _S),
        T.StructField("field_type", _S),
        T.StructField("group_name", _S),
        T.StructField("page_no", T.IntegerType()),
    ]),
    "postcode_areas": T.StructType([
        T.StructField(name, _S) for name in (
            "postcodevlak", "woonplaats", "lat", "long", "coach", "bonus_coach",
            "resterende_coach", "overnemende_coach", "resterend_pakket",
        )
    ]),
    "package_names": T.StructType([
        T.StructField("pakketnaam", _S),
        T.StructField("omschrijving", _S),
    ]),
}


#: What a text column holds in all rows of a file that lacks the column.
ABSENT = "<absent column>"


def marking_schema(name: str) -> T.StructType:
    """The declared schema, with a default for text columns that a file lacks (as
    ``ALTER TABLE ... ADD COLUMN ... DEFAULT`` gives older files)."""
    return T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": f"'{ABSENT}'"} if f.dataType == _S else None)
                         for f in SCHEMAS[name].fields])


def stop_at_absent_columns(table: DataFrame) -> DataFrame:
    """``table``, read with ``marking_schema``; reading a column that a file lacks fails.

    Columns that are not text are never null in a well-formed landing, so a null
    means that the file lacks them. Nothing more is scanned than the job needs.
    """
    def failure(field: T.StructField) -> Column:
        return F.raise_error(F.concat(F.lit(f"no column {field.name} in "), F.col("_metadata.file_path")))

    columns = []
    for field in table.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.MapType, T.ArrayType)):
            # Looked into many times by each job, so checked once, before.
            table = table.filter(F.when(c.isNull(), failure(field)).otherwise(True))
            columns.append(c)
        else:
            absent = c == ABSENT if field.dataType == _S else c.isNull()
            columns.append(F.when(absent, failure(field)).otherwise(c).alias(field.name))
    return table.select(*columns, "_metadata")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed table with its declared schema.

    A table without one of its declared columns is malformed and stops the job;
    so does a single file without one that the job reads.
    Pipelines also get ``pipeline_pos``, their place by file name and row number.
    ``fmt`` is ``parquet`` (the landing format) or ``json`` (JSON Lines pages,
    read in FAILFAST mode so a malformed page stops the job).
    """
    schema = SCHEMAS[name]
    if fmt == "json":
        path = os.path.join(base_dir, name)
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    path = table_path(base_dir, name)
    missing = set(schema.names) - set(spark.read.option("mergeSchema", "false").parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    table = stop_at_absent_columns(spark.read.schema(marking_schema(name)).parquet(path))
    if name == "pipelines":
        table = table.withColumn("pipeline_pos", F.struct("_metadata.file_name", "_metadata.row_index"))
    return table.drop("_metadata")


def read_landing_stream(spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of one table as a stream, held to the same schema as ``read_table``."""
    reader = spark.readStream.schema(marking_schema(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return stop_at_absent_columns(reader.parquet(landing_dir)).drop("_metadata")


class Tables:
    """Lazy access to the landed tables of one folder, each read once per job."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name, self.fmt)
        return self._cache[name]
