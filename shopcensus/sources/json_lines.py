"""Strict parsing of the scraper's JSON lines.

`from_json` would coerce numbers to strings, accept loosely formatted dates and ignore trailing
content. Parsing to a variant preserves each value's JSON type, which is validated before casting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from shopcensus.functions.logic import all_of, first_matching_label

_ISO_INSTANT_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def _with_json_object(lines_df: DataFrame) -> DataFrame:
    """Add `_object`: the line as a variant if it is exactly one JSON object, otherwise null.

    The parser stops after the first value. To detect trailing content, the line is wrapped in an
    array with its own hash as a sentinel. The line cannot contain that hash, and the hash must be
    parsed as the second element.
    """
    line = col("raw_line")
    sentinel = xxhash64("raw_line")
    wrapped = try_parse_json(concat(lit("["), line, lit(","), sentinel, lit("]")))
    is_object = line.rlike(r"\A\s*\{") & (
        try_variant_get("_sealed", "$[1]", "long") == sentinel
    )
    return lines_df.withColumn("_sealed", wrapped).withColumn(
        "_object", when(is_object, try_variant_get("_sealed", "$[0]", "variant"))
    )


def _cast_variant(value: Column, target_type: DataType) -> Column:
    """Cast a variant to `target_type`, returning null if its JSON type does not match."""
    json_type = schema_of_variant(value)
    text = when(json_type == "STRING", value.try_cast("string"))
    match target_type:
        case StringType():
            return text
        case LongType():
            return when(json_type == "BIGINT", value.try_cast("long"))
        case DoubleType():
            number = value.try_cast("double")
            is_number = json_type.isin("BIGINT", "DOUBLE") | json_type.startswith(
                "DECIMAL"
            )
            return when(is_number & (F.abs(number) < float("inf")), number)
        case TimestampType():
            return when(text.rlike(_ISO_INSTANT_PATTERN), text.try_cast(target_type))
    raise TypeError(f"no JSON form is defined for {target_type.simpleString()}")


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse `raw_line` into the schema's fields and add a `status` column.

    The status is 'malformed' if the line is not exactly one JSON object, 'bad_value' if a field has
    the wrong type, and 'ok' otherwise. Missing fields are null and unknown fields are ignored.
    Fields are populated only for 'ok' lines.
    """
    raw_cols = {name: col(f"_raw_{name}") for name in schema.names}
    parsed_df = (
        _with_json_object(lines_df)
        .withColumns(
            {
                f"_raw_{name}": try_variant_get("_object", f"$.{name}", "variant")
                for name in raw_cols
            }
        )
        .withColumns(
            {
                field.name: _cast_variant(raw_cols[field.name], field.dataType)
                for field in schema
            }
        )
    )
    has_valid_types = all_of(
        isnotnull(name) | value.isNull() | is_variant_null(value)
        for name, value in raw_cols.items()
    )
    status = first_matching_label(
        {"malformed": isnull("_object"), "bad_value": ~has_valid_types}, "ok"
    )
    return parsed_df.withColumn("status", status).select(
        *lines_df.columns,
        "status",
        *(when(col("status") == "ok", col(name)).alias(name) for name in raw_cols),
    )
