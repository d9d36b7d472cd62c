"""Small inline tables built from driver-side values, such as one row per run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def create_literal_table(
    spark: SparkSession, schema: Mapping[str, str], rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame with the given schema, inlined in the query plan as a VALUES clause.

    Unlike ``createDataFrame`` on a list, this starts no Python worker, and Spark knows the table's size
    when it plans a join.
    """
    values_sql = ", ".join(
        f"({', '.join(map(_to_sql_literal, row))})"
        for row in rows or [[None] * len(schema)]
    )
    select_sql = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.sql(
        f"SELECT {select_sql} FROM VALUES {values_sql} AS given({', '.join(schema)}) WHERE {bool(rows)}"
    )


def _to_sql_literal(value: object) -> str:
    return (
        "NULL"
        if value is None
        else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
