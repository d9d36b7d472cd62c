"""End-to-end CLI tests that load source tables and a master data CSV, then validate the warehouse."""

from __future__ import annotations

from histore.cli import main
from histore.plans.warehouse import Warehouse
from histore.sources.snapshots import CUSTOMERS, LINES, ORDERS, Archive
from tests.archives import T1, T2, T3, make_customer, line, make_order, write_archive
from tests.compare import assert_matches_sql, to_sorted_tuples


def test_load_from_tables_without_history(spark, tmp_path, capsys):
    rows = {
        CUSTOMERS: [make_customer(T1, 1, name="Ada")],
        ORDERS: [make_order(T1, 10)],
        LINES: [line(T1, 10), line(T1, 11)],
    }
    archive = Archive(spark, write_archive(tmp_path / "archive", **rows))
    for table_name in rows:
        archive.table(table_name).drop("run_ts").write.parquet(
            f"{tmp_path}/source/{table_name}.parquet"
        )
    (tmp_path / "master.csv").write_text(
        "customer_id,segment,vip_flag,manager_id\n1,KIOSK,true,5\nx,KIOSK,,\n"
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")

    def run_cli(command):
        return main([*command.split(), "--warehouse", warehouse.location], spark)

    assert run_cli(f"seed --master-csv {tmp_path}/master.csv") == 0
    assert "1 lines accepted, 1 set aside" in capsys.readouterr().out

    assert (
        run_cli(f"load --source {tmp_path}/source --load-ts 2024-03-08T03:30+01:00")
        == 0
    )
    sales_df = warehouse.current_sales()
    assert to_sorted_tuples(
        sales_df, "valid_from", "customer_name", "business_segment"
    ) == [(T1, "Ada", "KIOSK")]
    failed_tests_df = warehouse.table("key_tests", "audit").read().filter("NOT passed")
    assert to_sorted_tuples(
        failed_tests_df, "load_ts", "table_name", "parent_table"
    ) == [(T1, "lnk_order_lineitem", "hub_order")]

    assert run_cli("load --mode full --only dim_date --iso-weeks") == 0
    assert warehouse.loaded_through("dim_date") == T1
    assert (
        run_cli(
            f"load --source {tmp_path}/source --only hub_order --skip-tests --load-ts {T2.isoformat()}"
        )
        == 0
    )
    assert warehouse.loaded_through("hub_order") == T2

    assert run_cli("compact") == 0
    assert "/mart/dim_date/data/" in capsys.readouterr().out

    assert run_cli("test --only mart") == 0
    assert run_cli("test --only lnk_order_lineitem") == 1
    assert "relationship on h_order_pk FAILED for 1 keys" in capsys.readouterr().out

    fact_df = warehouse.read("fct_sales")
    warehouse.table("fct_sales").replace(
        fact_df.withColumn("valid_to", fact_df.valid_from)
    )
    assert run_cli("test --only mart") == 1
    assert (
        "fct_sales: intervals FAILED with empty_intervals 1, bad_open_keys 1"
        in capsys.readouterr().out
    )

    (tmp_path / "edited.csv").write_text(
        "customer_id,segment,vip_flag,manager_id\n1,CHAIN,true,5\n"
    )
    assert (
        run_cli(
            f"load --master-csv {tmp_path}/edited.csv --only seed --load-ts {T2.isoformat()}"
        )
        == 0
    )
    assert to_sorted_tuples(
        warehouse.read("customer_master"), "load_ts", "segment"
    ) == [(T1, "KIOSK"), (T2, "CHAIN")]


def test_catch_up_loads_missing_runs_idempotently(spark, messy_archive, tmp_path):
    table_name = "sat_order_lineitem_measures"
    command = f"catch-up --source {messy_archive} --warehouse {tmp_path} --only {table_name} --no-date-marks"
    for _ in range(2):
        assert main(command.split(), spark) == 0
    assert_matches_sql(
        Warehouse(spark, str(tmp_path)).read(table_name),
        "sat_lineitem_full_history",
        messy_archive,
    )


def test_catch_up_skips_withdrawn_runs(spark, tmp_path):
    orders = [make_order(T1, 1), make_order(T1, 2), make_order(T2, 2)]
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    path_args = f"--source {write_archive(tmp_path / 'archive', src_orders=orders)} --warehouse {warehouse.location}"
    assert main(f"catch-up {path_args} --only hub_order".split(), spark) == 0
    assert main(f"withdraw {path_args} --run {T1.isoformat()}".split(), spark) == 0
    write_archive(tmp_path / "archive", src_orders=[*orders, make_order(T3, 3)])
    assert (
        main(f"catch-up {path_args} --only hub_order sat_order_core".split(), spark)
        == 0
    )
    assert to_sorted_tuples(warehouse.read("hub_order"), "bk_order_id", "load_ts") == [
        (2, T2),
        (3, T3),
    ]
    assert to_sorted_tuples(warehouse.read("sat_order_core"), "load_ts") == [
        (T2,),
        (T3,),
    ]
