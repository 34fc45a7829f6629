"""Tests for warehouse setup, snapshot publishing, and loading from raw tables."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmill.model.calendar import Calendar
from starmill.model.star import DASHBOARD_COLUMNS, DerivedStar
from starmill.operators.constraints import ConstraintViolation
from starmill.plans.calendar import UNCOVERED_DATES, rebuild_calendar
from starmill.plans.offers import try_append_facts
from starmill.plans.restate import backfill, roll_back
from starmill.plans.staging import stage_raw_table
from starmill.plans.star_steps import (
    DIMENSIONS,
    validate_and_publish,
    stored_facts_among,
)
from starmill.plans.summaries import (
    DAILY_PRODUCT_SALES,
    publish_table,
    refresh_daily_product_sales,
    unmerged_sales,
)
from starmill.plans.table_load import (
    load_dimensions,
    load_facts,
    load_raw_tables,
    load_star,
    seed_dimension,
)
from starmill.plans.warehouse import (
    DIM_CUSTOMER,
    DIM_TIME,
    FACT_SALES,
    LATE_CHANGES,
    PUBLIC_TABLES,
    QUARANTINE,
    ConcurrentUpdate,
    set_up_warehouse,
)
from starmill.queries.inputs import staged_tables
from starmill.queries.table_loads import check_warehouse_constraints, init_warehouse
from starmill.schemas import (
    CATEGORIES,
    CITIES,
    COUNTRIES,
    CUSTOMERS,
    OPEN_END_DATE,
    SALES,
    SOURCES,
)
from starmill.scratch import materialize, scratch_folder, scratch_scope
from starmill.sources.tables import read_raw_tables
from tests.awkward import RAW_BATCHES
from tests.support import (
    LARGE_DATA_CONF,
    create_df,
    collect_sorted_rows,
    override_spark_conf,
)


def read_star_tables(warehouse):
    return {
        name: collect_sorted_rows(warehouse.read(name))
        for name in (*DIMENSIONS, FACT_SALES)
    }


@pytest.fixture(scope="module")
def staged(spark, awkward_dir):
    return staged_tables(spark, awkward_dir)


@pytest.fixture(scope="module")
def loaded_at_once(spark, tmp_path_factory, staged):
    warehouse = set_up_warehouse(spark, str(tmp_path_factory.mktemp("at_once")))
    load_star(warehouse, staged)
    return warehouse


def test_setup_preserves_data_and_reset_keeps_only_calendar(spark, awkward_dir):
    raw = read_raw_tables(spark, awkward_dir)
    staging_counts = {
        f"stg.{source.table}": raw[source].count()
        for source in (CATEGORIES, CITIES, COUNTRIES)
    }
    calendar_counts = {DIM_TIME: 36_890}
    assert len(PUBLIC_TABLES) == 12
    assert collect_sorted_rows(init_warehouse(spark, awkward_dir)) == sorted(
        (
            *name.split("."),
            list(schema),
            (staging_counts | calendar_counts).get(name, 0),
            calendar_counts.get(name, 0),
        )
        for name, schema in PUBLIC_TABLES.items()
    )


def test_empty_and_loaded_tables_match_declared_schemas(warehouse, loaded_at_once):
    for name, schema in PUBLIC_TABLES.items():
        assert warehouse.read(name).dtypes == list(schema.items())
        assert loaded_at_once.read(name).dtypes == list(schema.items())


def test_fact_date_keys_reference_configured_calendar(spark, tmp_path, staged):
    warehouse = set_up_warehouse(
        spark, str(tmp_path), calendar=Calendar(date(1999, 12, 30), date(2000, 1, 9))
    )
    load_star(warehouse, staged)
    sale_dates_df = warehouse.star().sales("sk_date", "sale_date").distinct()
    assert collect_sorted_rows(sale_dates_df) == [(2, date(1999, 12, 31)), (None, None)]


def test_publishing_stale_snapshot_raises_concurrent_update(warehouse):
    shared_snapshot = warehouse.snapshot()
    warehouse.publish(shared_snapshot)
    with pytest.raises(ConcurrentUpdate):
        warehouse.publish(shared_snapshot)


def test_previous_snapshots_stay_readable_and_their_folders_are_listed_as_unused(
    spark, warehouse
):
    publish_table(warehouse, "mart.report", spark.range(1))
    old_snapshot = warehouse.snapshot()
    assert warehouse.unused_folders() == []
    publish_table(warehouse, "mart.report", spark.range(2))
    assert (
        warehouse.read(warehouse.snapshot(old_snapshot.version)["mart.report"]).count()
        == 1
    )
    assert warehouse.unused_folders() == [
        f"{warehouse.location}/{old_snapshot['mart.report'].folders[0]}"
    ]


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    unscoped_dir = Path(scratch_folder(spark, "test"))
    with scratch_scope():
        scoped_dir = Path(scratch_folder(spark, "test"))
        assert scoped_dir.is_dir()
    assert unscoped_dir.is_dir() and not scoped_dir.exists()


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_staged_and_quarantined_counts_reconcile_after_restaging(
    spark, warehouse, awkward_dir
):
    raw_df = read_raw_tables(spark, awkward_dir)[SALES]
    stage_raw_table(warehouse, SALES, raw_df)
    valid_df = stage_raw_table(warehouse, SALES, raw_df)
    quarantine_reasons = [
        reasons
        for (reasons,) in collect_sorted_rows(warehouse.read(QUARANTINE), "faults")
    ]
    assert valid_df.count() + len(quarantine_reasons) == raw_df.count()
    assert {reason for reasons in quarantine_reasons for reason in reasons} == {
        "salesid:missing_id",
        "salesdate:bad_value",
    }


def test_incremental_load_with_replays_matches_full_load(
    warehouse, staged, loaded_at_once
):
    for batch in [*RAW_BATCHES, RAW_BATCHES[-1], RAW_BATCHES[1]]:
        load_dimensions(warehouse, staged, batch=batch)
        load_facts(warehouse, staged[SALES], batch)
    assert read_star_tables(warehouse) == read_star_tables(loaded_at_once)
    assert warehouse.snapshot().tables.keys().isdisjoint(LATE_CHANGES.values())


def test_raw_tables_load_incrementally_with_many_partitions(
    spark, warehouse, awkward_dir, loaded_at_once
):
    raw = read_raw_tables(spark, awkward_dir)
    with override_spark_conf(spark, LARGE_DATA_CONF):
        load_raw_tables(warehouse, raw.where(F.col("batchid") <= F.lit(RAW_BATCHES[2])))
        snapshot = load_raw_tables(warehouse, raw)
    assert read_star_tables(warehouse) == read_star_tables(loaded_at_once)
    assert [load.batchid for load in snapshot.loads] == [
        str(batch) for batch in RAW_BATCHES
    ]
    n_records = sum(load.n_staged + load.n_quarantined for load in snapshot.loads)
    assert n_records == sum(raw[source].count() for source in SOURCES)
    assert load_raw_tables(warehouse, raw).version == snapshot.version


def test_load_skips_publish_when_no_batches_are_pending(loaded_at_once, staged):
    assert (
        load_star(loaded_at_once, staged).version
        == loaded_at_once.latest_version()
        == 2
    )


def test_backfill_matches_chronological_load(warehouse, staged, loaded_at_once):
    late_batch = RAW_BATCHES[2]
    load_star(warehouse, staged.where(F.col("batchid") != F.lit(late_batch)))
    changes_df = backfill(warehouse, staged, late_batch)
    assert read_star_tables(warehouse) == read_star_tables(loaded_at_once)
    assert collect_sorted_rows(changes_df.select("change").distinct()) == [
        ("added",),
        ("restated",),
    ]


def test_stored_star_matches_derived_star(loaded_at_once, staged):
    stored = loaded_at_once.star()
    derived = DerivedStar(staged)
    columns = (
        *DASHBOARD_COLUMNS,
        "days",
        "customer_start",
        "employee_start",
        "customer_zipcode",
    )
    assert collect_sorted_rows(stored.sales(*columns)) == collect_sorted_rows(
        derived.sales(*columns)
    )
    for table in ("products", "product_states", "customers", "employees"):
        shared_columns = getattr(derived, table).columns
        assert collect_sorted_rows(
            getattr(stored, table), *shared_columns
        ) == collect_sorted_rows(getattr(derived, table))


def test_constraint_violation_blocks_publish(spark, warehouse, empty_dir):
    customers_df = create_df(spark, {"customer_id": "bigint"}, [(1,)])
    before = seed_dimension(warehouse, DIM_CUSTOMER, customers_df)
    duplicates = warehouse.write(
        DIM_CUSTOMER, warehouse.read(DIM_CUSTOMER), ["is_current"]
    )
    invalid_snapshot = before.with_tables(
        {DIM_CUSTOMER: before[DIM_CUSTOMER] + duplicates}
    )
    with pytest.raises(ConstraintViolation, match="current_customer 1 is repeated"):
        validate_and_publish(warehouse, before, invalid_snapshot)
    assert warehouse.latest_version() == before.version

    warehouse.publish(invalid_snapshot)
    failed_df = check_warehouse_constraints(spark, empty_dir, warehouse.location).where(
        "not passed"
    )
    assert collect_sorted_rows(failed_df, "constraint_name") == [
        ("current_customer",),
        ("sk_customer",),
    ]


def test_seed_dimension_defaults_to_today_and_skips_existing_customers(
    spark, warehouse
):
    schema = {"customer_id": "bigint", "customer_last_name": "string"}
    seed_dimension(
        warehouse, DIM_CUSTOMER, create_df(spark, schema, [(5, "a")]), date(2020, 1, 1)
    )
    seed_dimension(
        warehouse, DIM_CUSTOMER, create_df(spark, schema, [(5, "b"), (2, None)])
    )
    columns = ("sk_customer", *schema, "start_date", "end_date", "is_current")
    assert collect_sorted_rows(warehouse.read(DIM_CUSTOMER), *columns) == [
        (1, 5, "a", date(2020, 1, 1), OPEN_END_DATE, True),
        (2, 2, None, date.today(), OPEN_END_DATE, True),
    ]


def test_daily_summary_refresh_reflects_loads_and_rollbacks(warehouse, staged):
    def refresh_and_count_sales():
        return refresh_daily_product_sales(warehouse).agg(F.sum("n_sales")).first()[0]

    load_star(warehouse, staged)
    refresh_daily_product_sales(warehouse, through=RAW_BATCHES[3])
    files = " ".join(
        unmerged_sales(warehouse, warehouse.snapshot(), date.max).inputFiles()
    )
    assert min(re.findall("insert_date=([0-9-]+)", files)) > RAW_BATCHES[3].isoformat()
    assert refresh_and_count_sales() == warehouse.read(FACT_SALES).count()
    stored_summary = warehouse.snapshot()[DAILY_PRODUCT_SALES.name]
    refresh_daily_product_sales(warehouse)
    assert warehouse.snapshot()[DAILY_PRODUCT_SALES.name] == stored_summary
    roll_back(warehouse, RAW_BATCHES[1])
    assert refresh_and_count_sales() == warehouse.read(FACT_SALES).count()


def facts(spark, day, *ids):
    schema = {"sales_id": "bigint", "insert_date": "date"}
    return create_df(
        spark, schema, [(sales_id, date(2020, 1, day)) for sales_id in ids]
    )


def test_duplicate_lookup_prunes_folders_by_id_range(spark, warehouse):
    for day, ids in enumerate(
        [(-(2**63), 19), (20, 29), (25, 39), (50, 2**63 - 1)], start=1
    ):
        try_append_facts(warehouse, facts(spark, day, *ids))

    def look_up_ids(*ids):
        lookup_df = facts(spark, 9, *ids).select("sales_id")
        matched_df = stored_facts_among(
            warehouse, warehouse.snapshot()[FACT_SALES], lookup_df
        )
        scanned_days = set(
            re.findall("insert_date=2020-01-0(.)", " ".join(matched_df.inputFiles()))
        )
        return [
            sales_id for (sales_id,) in collect_sorted_rows(matched_df, "sales_id")
        ], sorted(map(int, scanned_days))

    assert look_up_ids(20, 40, 49, None) == ([20], [2])
    assert look_up_ids(29, 2**63 - 1) == ([29, 2**63 - 1], [2, 3, 4])
    assert look_up_ids(45) == look_up_ids() == ([], [])


def test_duplicate_lookup_buckets_ids_from_parallel_sequences(spark, warehouse):
    low_start_id, high_start_id = -5000, 10**12
    try_append_facts(
        warehouse, facts(spark, 1, low_start_id, low_start_id + 1, high_start_id)
    )
    lookup_df = spark.range(low_start_id + 1, low_start_id + 6401).toDF("sales_id")
    matched_df = stored_facts_among(
        warehouse, warehouse.snapshot()[FACT_SALES], lookup_df
    )
    assert collect_sorted_rows(matched_df, "sales_id") == [(low_start_id + 1,)]
    lookup_files = [
        path for path in matched_df.inputFiles() if "/dm/fact_sales/" not in path
    ]
    assert spark.read.parquet(*lookup_files).count() == 101


def test_append_with_duplicate_id_or_other_violation_is_rejected_atomically(
    spark, warehouse
):
    first_day = date(2020, 1, 1)
    second_day = date(2020, 1, 2)
    assert try_append_facts(warehouse, facts(spark, 1, 1, 5)).violations is None
    before = warehouse.snapshot()
    schema = {
        "sales_id": "bigint",
        "sk_date": "int",
        "sk_product": "bigint",
        "insert_date": "date",
    }
    rows = [(sales_id, 1, None, second_day) for sales_id in (2, 5, 6, 6, None)] + [
        (7, 0, 3, None)
    ]
    result = try_append_facts(warehouse, create_df(spark, schema, rows))
    assert collect_sorted_rows(
        result.violations, "sales_id", "problems", "stored_on"
    ) == [
        (5, ["sales_id:repeated"], first_day),
        *[(6, ["sales_id:repeated"], None)] * 2,
        (7, ["sk_date:undefined", "sk_product:undefined", "insert_date:null"], None),
        (None, ["sales_id:null"], None),
    ]
    assert (result.n_offered, warehouse.snapshot()) == (6, before)

    duplicates = warehouse.write(FACT_SALES, facts(spark, 2, 5), ["insert_date"])
    invalid_snapshot = before.with_tables({FACT_SALES: before[FACT_SALES] + duplicates})
    with pytest.raises(ConstraintViolation, match="sales_id 5 is repeated"):
        validate_and_publish(warehouse, before, invalid_snapshot)


def test_change_on_seed_date_is_reported_as_late_arriving(
    spark, warehouse, empty_dir, caplog
):
    day = date(2020, 1, 1)
    schema = {"customer_id": "bigint", "customer_last_name": "string"}
    customers_df = create_df(spark, schema, [(1, "a"), (2, "b")])
    seeded = seed_dimension(warehouse, DIM_CUSTOMER, customers_df, day)[DIM_CUSTOMER]
    rows = [
        (1, None, None, "a", None, None, day),
        (2, None, None, "changed", None, None, day),
    ]
    incoming_df = create_df(spark, CUSTOMERS.schema, rows)
    for _ in range(2):
        staged = staged_tables(spark, empty_dir).with_table(CUSTOMERS, incoming_df)
        assert (
            load_dimensions(warehouse, staged, [DIM_CUSTOMER])[DIM_CUSTOMER] == seeded
        )
        assert collect_sorted_rows(
            warehouse.read(LATE_CHANGES[DIM_CUSTOMER]), *schema
        ) == [(2, "changed")]
    assert "too late" in caplog.text


def test_calendar_reports_uncovered_dates_and_is_append_only_once_facts_exist(
    spark, warehouse
):
    sale_dates = [
        date(2019, 12, 31),
        date(2020, 1, 2),
        date(2020, 1, 4),
        date(2020, 1, 4),
        None,
    ]
    sales_df = create_df(spark, {"salesdate": "date"}, [(day,) for day in sale_dates])
    calendar_df = rebuild_calendar(
        warehouse, Calendar(date(2020, 1, 1), date(2020, 1, 2)), sales_df
    )
    assert collect_sorted_rows(calendar_df, "sk_date", "days") == [
        (1, "January 01, 2020"),
        (2, "January 02, 2020"),
    ]
    assert collect_sorted_rows(warehouse.read(UNCOVERED_DATES)) == [
        (sale_dates[0], 1),
        (sale_dates[2], 2),
    ]
    try_append_facts(warehouse, facts(spark, 1, 1))
    assert (
        rebuild_calendar(
            warehouse, Calendar(date(2020, 1, 1), sale_dates[2]), sales_df
        ).count()
        == 4
    )
    with pytest.raises(ConstraintViolation):
        rebuild_calendar(warehouse, Calendar(sale_dates[0], sale_dates[2]), sales_df)
