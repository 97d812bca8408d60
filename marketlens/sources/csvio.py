"""Headed UTF-8 CSV export and the typed CSV loader that reads it back.

Quotes are doubled inside quoted fields, embedded newlines are kept, and no white space
is trimmed on either side. The loader applies the declared schema (no inference) and,
like a spreadsheet-style reader, treats empty text and a short list of null tokens as
missing. Integer columns are parsed through double, so '3.0' loads as 3.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import SCHEMAS

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Text tokens a spreadsheet-style reader treats as missing values.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

_WRITE_OPTS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": TS_FORMAT, "encoding": "UTF-8"}
_READ_OPTS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              "encoding": "UTF-8", "mode": "PERMISSIVE"}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**_WRITE_OPTS).csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType,
                   null_tokens: Sequence[str] = NULL_TOKENS, ordered: bool = False) -> DataFrame:
    """Read every column as text, then cast by name with the declared types.

    With ``ordered``, rows come in the order of file names and of rows within a file.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(text).options(**_READ_OPTS).csv(path)
    if ordered:  # A file with quoted new lines is never split, so ids grow along each file.
        raw = (raw.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.monotonically_increasing_id())
               .orderBy("_file", "_row"))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        missing = c.isNull() | c.isin(*null_tokens)
        if isinstance(f.dataType, T.StringType):
            v = F.when(missing, F.lit(None)).otherwise(c)
        elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
            v = F.when(missing, F.lit(None)).otherwise(c.try_cast("double").cast(f.dataType))
        elif isinstance(f.dataType, T.TimestampNTZType):
            v = F.when(missing, F.lit(None)).otherwise(F.try_to_timestamp(c).cast("timestamp_ntz"))
        else:
            v = F.when(missing, F.lit(None)).otherwise(c.try_cast(f.dataType))
        cols.append(v.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_table_csv(spark: SparkSession, path: str, name: str,
                   null_tokens: Sequence[str] = NULL_TOKENS, ordered: bool = False) -> DataFrame:
    return read_typed_csv(spark, path, SCHEMAS[name], null_tokens, ordered)
