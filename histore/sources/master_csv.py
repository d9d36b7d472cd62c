"""Parser for manually maintained customer master CSV files.

Spark's CSV reader tolerates malformed quoting and cannot report which line or field is invalid.
These files are corrected by hand, so each line is validated strictly and invalid lines get an error reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.sources.text_lines import read_numbered_lines

# CSV fields in file order, with their declared types.
FIELD_TYPES = {
    "customer_id": "bigint",
    "segment": "string",
    "vip_flag": "boolean",
    "manager_id": "bigint",
}

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(FIELD_TYPES)) + r"\z"
_TYPE_PATTERNS = {
    "bigint": r"\A(-?[0-9]++)(?:\.0)?\z",
    "boolean": r"(?i)\A(true|false)\z",
}


def parse_master_lines(lines: DataFrame) -> DataFrame:
    """Add typed fields and a ``problem`` column to numbered lines, skipping headers and empty lines.

    For an invalid line, ``problem`` is ``shape`` or the name of the first invalid field, and all fields are null.
    """
    data_lines = lines.filter("line_no <> 1 AND line_text <> ''")
    raw_df = data_lines.withColumns(
        {
            f"_{name}": F.regexp_extract("line_text", _LINE_PATTERN, index)
            for index, name in enumerate(FIELD_TYPES, start=1)
        }
    )
    cleaned_df = raw_df.withColumns(
        {
            f"_{name}": _extract_field_text(F.col(f"_{name}"), data_type)
            for name, data_type in FIELD_TYPES.items()
        }
    )
    typed_df = cleaned_df.withColumns(
        {
            name: _parse_field_value(F.col(f"_{name}"), data_type)
            for name, data_type in FIELD_TYPES.items()
        }
    )
    error_reason = (
        F.when(~F.col("line_text").rlike(_LINE_PATTERN), "shape")
        .when(F.expr("customer_id IS NULL"), "customer_id")
        .when(F.expr("vip_flag IS NULL AND _vip_flag IS NOT NULL"), "vip_flag")
        .when(F.expr("manager_id IS NULL AND _manager_id IS NOT NULL"), "manager_id")
    )
    return typed_df.withColumn("problem", error_reason).selectExpr(
        *lines.columns,
        *(f"IF(problem IS NULL, {name}, NULL) AS {name}" for name in FIELD_TYPES),
        "problem",
    )


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of them, and parse it with `parse_master_lines`."""
    return parse_master_lines(read_numbered_lines(spark, path))


def _extract_field_text(raw_field: Column, data_type: str) -> Column:
    unquoted = F.replace(
        raw_field.substr(F.lit(2), F.length(raw_field) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(raw_field.startswith('"'), unquoted).otherwise(raw_field)
    return F.nullif(text if data_type == "string" else F.trim(text), F.lit(""))


def _parse_field_value(text: Column, data_type: str) -> Column:
    return (
        text
        if data_type == "string"
        else F.regexp_extract(text, _TYPE_PATTERNS[data_type], 1).try_cast(data_type)
    )
