"""End-to-end CLI tests, from warehouse initialization through loading and repair."""

from __future__ import annotations

from starmill.cli import main
from starmill.plans.warehouse import FACT_SALES, Warehouse
from starmill.sources.database import DatabaseConfig
from tests.shop import DAY_1, DAY_2, DAY_3, build_batch_files, build_shop_files
from tests.support import write_files, create_zip


def test_warehouse_lifecycle_end_to_end(spark, tmp_path, capsys):
    location = str(tmp_path / "warehouse")
    input_root = write_files(tmp_path / "in", build_shop_files(DAY_1, DAY_2))
    warehouse = Warehouse(spark, location)
    assert main(["load-next", location, input_root]) == 1
    assert main(["init", location]) == 0
    assert main(["pending", location, input_root]) == 0
    assert "|2018-05-09|employee " in capsys.readouterr().out
    assert main(["validate", location, input_root]) == 0
    assert main(["load-next", location, input_root, "--after", str(DAY_1)]) == 0
    assert main(["load-next", location, input_root]) == 1
    assert main(["backfill", location, input_root, str(DAY_1)]) == 0

    # Add a synthetic sale with a missing ID so that validation fails.
    write_files(
        tmp_path / "in", build_batch_files(DAY_3, sales=[";1;1;1;1;0;0;20180512;T"])
    )
    assert main(["validate", location, input_root]) == 1
    assert main(["catch-up", location, input_root]) == 1
    assert main(["catch-up", location, input_root, "--quarantine"]) == 0
    for command in ("repair", "refresh", "check", "history", "unused"):
        assert main([command, location]) == 0
    assert main(["export", location, DatabaseConfig.of_session(spark).url]) == 0
    assert main(["sync", location, DatabaseConfig.of_session(spark).url]) == 0
    assert main(["late-files", location, input_root]) == 0
    assert main(["calendar", location, "2000-01-01", "2101-01-10"]) == 0
    assert (
        main(["sql", location, "table dm.dim_time", "--output", str(tmp_path / "days")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "days")).count() == 36_900

    capsys.readouterr()
    assert main(["sql", location, "select sum(total_price) from sales_star"]) == 0
    assert "2407.45" in capsys.readouterr().out
    assert main(["roll-back", location, str(DAY_1)]) == 0
    assert warehouse.snapshot().mark == DAY_1
    assert main(["init", location, "--reset"]) == 0
    assert warehouse.read(FACT_SALES).isEmpty()


def test_loads_archives_with_custom_subtree_and_registry(tmp_path, warehouse):
    archive = create_zip(
        ("export/csv/20180508/20180508.tills.csv", "salesid,quantity\n1,2\n2,2")
    )
    write_files(
        tmp_path,
        {
            "zips/a.zip": archive,
            "r.json": '{"tills": {"table": "sales", "delimiter": ","}}',
        },
    )
    paths = [warehouse.location, str(tmp_path / "zips"), str(tmp_path / "out")]
    options = ["--subtree", "export/csv/", "--registry", str(tmp_path / "r.json")]
    assert main(["load-archives", *paths, *options]) == 0
    assert warehouse.read(FACT_SALES).count() == 2


def test_loads_raw_tables(warehouse, awkward_dir):
    assert main(["load-tables", warehouse.location, awkward_dir]) == 0
    assert not warehouse.read(FACT_SALES).isEmpty()
