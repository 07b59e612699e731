"""Export query results as CSV that round-trips losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Use RFC 4180 quoting, and preserve whitespace and microsecond timestamp precision.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_result(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory, with a header row in each file.

    Nulls are written as empty fields, and empty strings as a pair of quotes.
    """
    df.write.options(**_CSV_OPTIONS).csv(path, nullValue="", emptyValue='""')


def read_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``export_result``."""
    # Spark substitutes this sentinel for unquoted empty fields and then reads any field equal to
    # it as null, so it must not occur in the data.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue=null_sentinel, emptyValue="")
