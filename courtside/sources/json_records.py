"""JSON records: the hand-off form between ingest steps.

One JSON object per row and line. Nulls are written out (never omitted), and
records are read back with a declared schema in fail-fast mode, so a
malformed record stops the job instead of turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from courtside.functions.expressions import date_epoch_millis


def record_column(df: DataFrame, dates_as_epoch_millis: bool = True) -> Column:
    """A JSON object text per row, one member per column in column order.

    Dates become milliseconds since the epoch at midnight UTC, as the source's
    own serializer writes them.
    """
    members = [date_epoch_millis(f.name).alias(f.name)
               if dates_as_epoch_millis and isinstance(f.dataType, DateType) else F.col(f.name)
               for f in df.schema.fields]
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def write_json_records(df: DataFrame, path: str) -> None:
    """Write ``df`` as compressed JSON lines to a fresh folder, nulls written out.

    Every record repeats the column names, which compression makes cheap.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path, compression="gzip")


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON lines with a declared schema; a malformed record fails the job."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def parse_json_records(text: Column, schema: str) -> Column:
    """Rows of a JSON array of objects held in one text column (explode the result)."""
    fields = ", ".join(f"{part.strip().split(' ', 1)[0]}: {part.strip().split(' ', 1)[1]}"
                       for part in schema.split(","))
    return F.from_json(text, f"array<struct<{fields}>>", {"mode": "FAILFAST"})
