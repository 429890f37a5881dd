"""CSV reading and writing that round-trips any text losslessly.

Files follow RFC 4180, in UTF-8 with a header: quotes are doubled and backslashes are literal.
Null is written as an empty field, and the empty string as `""`.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new folder of CSV files. Fails if the path exists."""
    df.write.mode("errorifexists").options(**_CSV_OPTIONS).partitionBy(
        *partition_by
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_csv`, failing on any row that does not match the schema."""
    # The parser replaces empty fields with `nullValue`, then converts every `nullValue` to null.
    # Use a random sentinel, since the default (the empty string) would also turn `""` into null.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(path).select(schema.names)
