"""Reading source tables and master CSV files."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest

from histore.models.staging import stage_lines
from histore.plans.jobs import publish_staging_views
from histore.plans.seed import load_seed
from histore.plans.warehouse import Warehouse
from histore.session import ensure_checkpoint_dir, create_work_dir
from histore.sources.master_csv import read_master_csv
from histore.sources.schemas import SCHEMAS, SourceSchemaError, conform_to_schema
from histore.sources.snapshots import LINES, MASTER, ORDERS, Archive, CurrentTables
from histore.sources.text_lines import (
    read_numbered_lines,
    read_submitted_files,
    write_submitted_files,
)
from tests.archives import (
    T1,
    T2,
    T3,
    T4,
    make_master_entry,
    line,
    make_order,
    write_archive,
)
from tests.compare import to_sorted_tuples


def test_schema_error_lists_missing_columns(spark, tmp_path):
    spark.range(1).selectExpr("id AS c_custkey").write.parquet(
        str(tmp_path / "src_customer.parquet")
    )
    with pytest.raises(
        SourceSchemaError, match="src_customer lacks the column.* c_name, c_address"
    ):
        publish_staging_views(Archive(spark, str(tmp_path)))


def test_conformed_source_types_hash_like_declared_types(spark, tmp_path):
    rows = [line(T1, 1, extendedprice=10**7, discount=0, shipdate=date(2024, 1, 2))]
    declared_df = Archive(spark, write_archive(tmp_path, src_lineitem=rows)).table(
        LINES
    )
    loosely_typed_df = declared_df.drop(
        "l_extendedprice", "l_discount", "l_shipdate"
    ).selectExpr(
        "*",
        "1e7 AS L_EXTENDEDPRICE",
        "-0.0D AS l_discount",
        "TIMESTAMP_NTZ '2024-01-02' AS l_shipdate",
    )
    assert (
        stage_lines(
            conform_to_schema(loosely_typed_df, LINES, SCHEMAS[LINES])
        ).collect()
        == stage_lines(declared_df).collect()
    )


def test_reads_archive_partitioned_by_run(spark, sample_archive, tmp_path):
    unpartitioned = Archive(spark, sample_archive)
    unpartitioned.table(ORDERS).write.partitionBy("run_ts").parquet(
        str(tmp_path / "src_orders.parquet")
    )
    partitioned = Archive(spark, str(tmp_path))
    assert partitioned.runs(ORDERS) == unpartitioned.runs(ORDERS)
    assert to_sorted_tuples(partitioned.newest(ORDERS)) == to_sorted_tuples(
        unpartitioned.newest(ORDERS)
    )


def test_master_versions_carry_forward_but_snapshots_do_not(spark, tmp_path):
    master_versions = [
        make_master_entry(T2, "1", "old"),
        make_master_entry(T4, "1", "new"),
    ]
    archive = Archive(
        spark,
        write_archive(
            tmp_path,
            src_orders=[make_order(T1, 1), make_order(T2, 2)],
            customer_master=master_versions,
        ),
    )
    assert (
        to_sorted_tuples(archive.delivery(MASTER, [T1]))
        == to_sorted_tuples(archive.delivery(ORDERS, [T3]))
        == []
    )
    assert to_sorted_tuples(archive.delivery(MASTER, [T3]), "segment") == [("old",)]
    assert to_sorted_tuples(
        archive.current_tables().delivery(ORDERS, [T4]), "o_orderkey", "run_ts"
    ) == [(2, T4)]


def test_current_tables_reject_multiple_runs(spark):
    with pytest.raises(ValueError, match="one run at a time"):
        CurrentTables(spark.table).delivery(ORDERS, [T1, T2])


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 400)]
    (tmp_path / "long.txt").write_text("\r\n".join(lines) + "\r\n", newline="")
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    assert to_sorted_tuples(
        read_numbered_lines(spark, str(tmp_path)), "line_no", "line_text"
    ) == list(enumerate(lines, start=1))


def test_submitted_files_round_trip_through_chunks(spark, tmp_path):
    lines = [
        (file_id, line_no, f"{file_id}\r{line_no}")
        for file_id in (1, 2)
        for line_no in range(2, 40)
        if line_no % 6
    ]
    df = spark.createDataFrame(
        lines, "file_id bigint, line_no bigint, line_text string"
    )
    write_submitted_files(df, str(tmp_path / "csv"), lines_per_piece=10)
    assert len(list(tmp_path.glob("csv/file_id=1/*/*.txt"))) == 4
    assert (
        to_sorted_tuples(
            read_submitted_files(spark, str(tmp_path / "csv")).filter("line_text <> ''")
        )
        == lines
    )


def test_seed_loads_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    long_field = 'x"' * 20_000
    # Synthetic CSV lines; the last four are deliberately malformed.
    lines = [
        "customer_id,segment,vip_flag,manager_id",
        ' 007.0 ," a, ""b"" ", TRUE ,""',
        "",
        '8,"' + long_field.replace('"', '""') + '",,-4',
        '1,"open,true,2',
        ",A,maybe,x",
        "1,A,maybe,x",
        "1,A,true,9223372036854775808",
    ]
    (tmp_path / "master.csv").write_text("\n".join(lines))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for _ in range(2):
        accepted, rejected = load_seed(
            read_master_csv(spark, str(tmp_path / "master.csv")), warehouse
        )
    assert to_sorted_tuples(accepted.read().drop("file")) == [
        (2, 7, ' a, "b" ', True, None),
        (4, 8, long_field, None, -4),
    ]
    rejection_reasons = ["shape", "customer_id", "vip_flag", "manager_id"]
    assert to_sorted_tuples(rejected.read().drop("file")) == list(
        zip(range(5, 9), lines[4:], rejection_reasons)
    )


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_work_dir(spark, "test")
    second_dir = create_work_dir(spark, "test")
    assert first_dir != second_dir
    assert first_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir())
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster_session)
