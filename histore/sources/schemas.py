"""Source table schemas and readers that enforce them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(12,2)"

SCHEMAS: dict[str, dict[str, str]] = {
    "src_customer": {
        "c_custkey": "bigint",
        "c_name": "string",
        "c_address": "string",
        "c_nationkey": "int",
        "c_phone": "string",
        "c_acctbal": MONEY,
        "c_mktsegment": "string",
        "c_comment": "string",
        "run_ts": "timestamp_ntz",
    },
    "src_orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": MONEY,
        "o_orderdate": "date",
        "o_orderpriority": "string",
        "o_clerk": "string",
        "o_shippriority": "int",
        "o_comment": "string",
        "run_ts": "timestamp_ntz",
    },
    "src_lineitem": {
        "l_orderkey": "bigint",
        "l_linenumber": "int",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_quantity": MONEY,
        "l_extendedprice": MONEY,
        "l_discount": MONEY,
        "l_tax": MONEY,
        "l_returnflag": "string",
        "l_linestatus": "string",
        "l_shipdate": "date",
        "l_commitdate": "date",
        "l_receiptdate": "date",
        "l_shipinstruct": "string",
        "l_shipmode": "string",
        "l_comment": "string",
        "run_ts": "timestamp_ntz",
    },
    "customer_master": {
        "customer_id": "string",
        "segment": "string",
        "vip_flag": "boolean",
        "manager_id": "bigint",
        "run_ts": "timestamp_ntz",
    },
    "master_csv_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "line_text": "string",
    },
    "contact_feed": {
        "change_id": "bigint",
        "c_custkey": "bigint",
        "c_phone": "string",
        "c_acctbal": MONEY,
        "c_address": "string",
        "changed_at": "timestamp_ntz",
        "sent_at": "timestamp_ntz",
    },
    "asof_requests": {
        "request_id": "bigint",
        "customer_id": "bigint",
        "order_id": "bigint",
        "as_of_ts": "timestamp_ntz",
    },
}

# Columns that identify a row within a snapshot.
BUSINESS_KEYS = {
    "src_customer": ("c_custkey",),
    "src_orders": ("o_orderkey",),
    "src_lineitem": ("l_orderkey", "l_linenumber", "l_partkey"),
}


def get_value_columns(table_name: str) -> list[str]:
    """Return a snapshot table's columns, excluding the business key and ``run_ts``."""
    return [
        column
        for column in SCHEMAS[table_name]
        if column not in (*BUSINESS_KEYS[table_name], "run_ts")
    ]


class SourceSchemaError(ValueError):
    """Raised when a source table is missing required columns."""


def conform_to_schema(
    df: DataFrame, table_name: str, schema: Mapping[str, str]
) -> DataFrame:
    """Select and cast the columns in ``schema``, raising `SourceSchemaError` if any are missing.

    Hashes depend on a value's string representation, so a price that arrives as a double must be cast to decimal.
    """
    actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
    missing_columns = [column for column in schema if column not in actual_types]
    if missing_columns:
        raise SourceSchemaError(
            f"Source {table_name} lacks the column(s) {', '.join(missing_columns)}"
        )
    if df.dtypes == list(schema.items()):
        return df
    return df.selectExpr(
        *(
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in schema.items()
        )
    )


def source_path(source_dir: str, table_name: str) -> str:
    """Return the path of a source table, which may be a Parquet file or a directory."""
    return f"{source_dir}/{table_name}.parquet"


def read_source(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a source table and conform it to its declared schema.

    The file schema is validated after reading: passing the declared schema to the reader would fill a missing
    column with nulls and silently change every hashdiff.
    """
    return conform_to_schema(
        spark.read.parquet(source_path(source_dir, table_name)),
        table_name,
        SCHEMAS[table_name],
    )


def get_schema_ddl(table_name: str) -> str:
    """Return a source table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table_name].items()
    )
