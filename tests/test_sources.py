from __future__ import annotations

import csv
import math
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreloom.errors import MissingDataError
from scoreloom.operators.usage import category_features
from scoreloom.plans import intake, usage
from scoreloom.queries.intake import file_inventory
from scoreloom.sources import csv_files, synthetic
from scoreloom.sources.csv_files import read_csv, write_csv
from scoreloom.sources.dated import DatePartitionedTable, date_range
from scoreloom.sources.files import build_folder_inventory
from scoreloom.sources.tables import read_table
from scoreloom.sources.upsert import UpsertTable
from tests.brute_force import read_rows
from tests.helpers import (
    get_file_mtimes,
    create_df,
    get_query_plan,
    setting,
    collect_sorted_rows,
)

DAYS = date_range(date(2025, 3, 7), date(2025, 3, 10))


@pytest.fixture
def split_files(spark, small_shares, monkeypatch):
    """Lower the size thresholds so that a file of a few kilobytes is split across tasks."""
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", 0)
    conf = {
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with setting(spark, conf):
        yield


def create_dated_table(spark, tmp_path, **layout) -> DatePartitionedTable:
    """Create a date-partitioned table with one row each for the first, second and fourth dates in DAYS."""
    table = DatePartitionedTable(
        spark, str(tmp_path / "a table"), "ds", "name string", **layout
    )
    table.write(
        create_df(
            spark,
            "ds date, name string",
            [(DAYS[0], "a"), (DAYS[1], "b"), (DAYS[3], "d")],
        )
    )
    return table


@pytest.mark.parametrize(
    "layout",
    [{}, {"flat": True}, {"format": "json"}, {"format": "csv"}, {"format": "text"}],
)
def test_rerun_overwrites_or_clears_only_target_partitions(spark, tmp_path, layout):
    table = create_dated_table(spark, tmp_path, **layout)
    original_mtimes = get_file_mtimes(table.folder(DAYS[3]))
    table.write(create_df(spark, "ds date, name string", [(DAYS[0], "new")]), DAYS[:3])
    assert collect_sorted_rows(table.read()) == [(DAYS[0], "new"), (DAYS[3], "d")]
    assert get_file_mtimes(table.folder(DAYS[3])) == original_mtimes


def test_write_raises_on_null_partition_date(spark, tmp_path):
    table = create_dated_table(spark, tmp_path)
    with pytest.raises(Exception, match="a row without ds"):
        table.write(
            create_df(
                spark, "ds date, name string", [(DAYS[0], "new"), (None, "undated")]
            )
        )
    assert table.read([DAYS[0]]).first().name == "a"


def test_read_scans_only_requested_partition(spark, tmp_path):
    (path,) = create_dated_table(spark, tmp_path).read([DAYS[0]]).inputFiles()
    assert "/year=2025/month=03/day=07/" in path and path.endswith(".snappy.parquet")


def test_missing_partition_raises_but_date_range_allows_gaps(spark, tmp_path):
    table = create_dated_table(spark, tmp_path)
    assert table.run_dates(DAYS[1], DAYS[3]) == [DAYS[1], DAYS[3]]
    loaders = [
        lambda: table.read(DAYS),
        lambda: table.run_dates(DAYS[2]),
        lambda: intake.load_run_dates(table, DAYS),
    ]
    for load in loaders:
        with pytest.raises(MissingDataError, match="2025-03-09"):
            load()
    with pytest.raises(MissingDataError, match="on or before"):
        intake.load_run_dates(table, [date(2025, 1, 1)], intake.previous_day)


def test_corrupt_partition_raises_instead_of_falling_back(spark, tmp_path):
    table = create_dated_table(spark, tmp_path)
    # Simulate a corrupt Parquet file.
    Path(table.folder(DAYS[1]), "part-damaged.parquet").write_text(
        "this is not a Parquet file"
    )
    with pytest.raises(Exception, match="part-damaged"):
        intake.load_run_dates(table, DAYS, intake.previous_day).collect()


def test_validation_either_accepts_or_quarantines_each_record(spark, lake, odd_dir):
    intake.validate_and_store_customers(
        lake,
        read_table(spark, odd_dir, "customer_days"),
        {"age": (18, 100), "income": (0, 1e6)},
    )
    violations_by_id = {
        row.record_id: row.broken_rules for row in lake.quarantine.read().collect()
    }
    accepted_ids = {row.record_id for row in lake.accepted_customers.read().collect()}
    for row in read_rows(odd_dir, "customer_days"):
        rules = [] if row["age"] is not None and 18 <= row["age"] <= 100 else ["age"]
        rules += (
            []
            if row["income"] is not None and 0 <= row["income"] <= 1e6
            else ["income"]
        )
        assert (
            violations_by_id.get(row["record_id"], []),
            row["record_id"] in accepted_ids,
        ) == (rules, not rules)


def test_inventory_reports_file_counts_and_sizes_without_reading_contents(
    spark, tmp_path
):
    table = create_dated_table(spark, tmp_path)
    inventory = build_folder_inventory(spark, str(tmp_path))
    expected = []
    for day in table.stored_days():
        sizes = [
            Path(path).stat().st_size for path in get_file_mtimes(table.folder(day))
        ]
        expected.append(
            (
                f"a table/year=2025/month=03/day={day:%d}",
                "a table",
                len(sizes),
                sum(sizes),
            )
        )
    assert collect_sorted_rows(inventory) == expected
    assert "ReadSchema: struct<path:string,length:bigint>" in get_query_plan(inventory)


def test_inventory_lists_one_folder_per_table_and_date(spark, odd_dir):
    raw = {
        f"raw_data/{row['ds']:year=%Y/month=%m/day=%d}"
        for row in read_rows(odd_dir, "customer_days")
    }
    served = {
        f"predictions/prediction_date={row['prediction_date']}"
        for row in read_rows(odd_dir, "prediction_log")
    }
    assert [
        row.folder for row in collect_sorted_rows(file_inventory(spark, odd_dir))
    ] == sorted(raw | served)


TEXT_STRATEGY = st.none() | st.text(
    st.sampled_from(' ,"\\\r\n\t#\0﻿aé') | st.characters(codec="utf-8"), max_size=6
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(TEXT_STRATEGY, st.none() | st.floats(allow_nan=False), TEXT_STRATEGY),
        min_size=60,
        max_size=60,
    )
)
def test_csv_round_trips_arbitrary_strings_and_numbers(spark, tmp_path, values):
    schema = "first string, id int, number double, last string"
    path = str(tmp_path / "export")
    write_csv(
        create_df(
            spark, schema, [(a, index, x, b) for index, (a, x, b) in enumerate(values)]
        ),
        path,
    )
    expected = [
        (a or None, index, x, b or None) for index, (a, x, b) in enumerate(values)
    ]
    assert (
        sorted(read_csv(spark, path, schema).collect(), key=lambda row: row.id)
        == expected
    )


def test_read_csv_parses_external_files_and_rejects_mismatched_header(spark, tmp_path):
    path = tmp_path / "file.csv"
    path.write_bytes(b"x,flag,at\r\ninf,True,2025-03-09 02:30:00\r\n,false,\r\n")
    rows = read_csv(
        spark, str(path), "x double, flag boolean, at timestamp_ntz"
    ).collect()
    assert rows == [(math.inf, True, datetime(2025, 3, 9, 2, 30)), (None, False, None)]
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(path), "y double, flag boolean, at timestamp_ntz").collect()


@pytest.mark.parametrize("line_breaks", [True, False])
def test_large_csv_is_split_across_tasks_without_data_loss(
    spark, tmp_path, split_files, line_breaks
):
    texts = ["plain", 'a,"b"', '"', " x ", "é"]
    texts += ["two\nlines", 'a"\r\n"\n\n,1,x\n', "a\rb", "\n"] if line_breaks else []
    rows = [
        (row_id, texts[row_id % len(texts)], texts[row_id // 7 % len(texts)])
        for row_id in range(3_000)
    ]
    with open(tmp_path / "large.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "one", "other"), *rows])
    df = read_csv(
        spark, str(tmp_path / "large.csv"), "id int, one string, other string"
    )
    actual = sorted(df.withColumn("task", F.spark_partition_id()).collect())
    assert [row[:3] for row in actual] == rows and max(
        Counter(row.task for row in actual).values()
    ) < 1_000
    with pytest.raises(Exception, match="header"):
        read_csv(
            spark, str(tmp_path / "large.csv"), "id int, two string, other string"
        ).collect()


def test_large_csv_raises_on_quotes_in_unquoted_fields(spark, tmp_path, split_files):
    # Simulate a malformed CSV file.
    (tmp_path / "stray.csv").write_text('id,size\n1,5" disk\n2,none\n3,3" disk\n')
    with pytest.raises(Exception, match="isn't quoted"):
        read_csv(spark, str(tmp_path / "stray.csv"), "id int, size string").collect()


def test_land_writes_one_file_per_small_partition_and_splits_large_partitions(
    spark, tmp_path
):
    offset = F.when(F.col("id") < 2_000, F.col("id") % 5 + 1).otherwise(0).cast("int")
    day = F.date_add(F.lit(date(2025, 3, 1)), offset).alias("ds")
    df = spark.range(60_000).repartition(8).select(F.xxhash64("id").alias("id"), day)
    table = DatePartitionedTable(spark, str(tmp_path), "ds", "id bigint")
    with setting(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        table.land(df)
    large_day_file_count, *small_day_file_counts = (
        len(get_file_mtimes(table.folder(day))) for day in table.stored_days()
    )
    assert (
        large_day_file_count > 2
        and sorted(small_day_file_counts)[:4] == [1] * 4
        and table.read().count() == 60_000
    )


def test_upsert_results_are_consistent_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, value int", ["key"], snapshot_every=3
    )
    expected = {}
    assert table.read().isEmpty() and table.superseded() == []
    for batch_id in range(7):
        batch = {0: batch_id, batch_id + 1: None}
        table.upsert(create_df(spark, "key int, value int", list(batch.items())))
        expected |= batch
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert table.snapshots.numbers() == [2, 5] and len(table.superseded()) == 6
    assert not any(
        f"{folder}/" in path
        for folder in table.superseded()
        for path in table.read().inputFiles()
    )


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key int, value int", ["key"])
    create_df(spark, "key int, value int", [(1, 1)]).write.parquet(
        table.changes.folder(0)
    )
    assert table.read().isEmpty()
    table.upsert(create_df(spark, "key int, value int", [(2, 2)]))
    assert table.read().collect() == [(2, 2)]


def test_usage_job_writes_totals_and_quarantines_malformed_lines(spark, lake):
    lines = ["timestamp,user_id,value,category", ",1,2,a", ",1,4,a", "cut,line", ""]
    lake.usage_files.write(
        create_df(
            spark,
            "file_date date, line_text string",
            [(d, x) for d in DAYS for x in lines],
        )
    )
    usage.publish_category_features(lake, DAYS[0], DAYS[1])
    (totals_path,) = get_file_mtimes(lake.usage_totals.folder(DAYS[0]))
    header = "category,avg_value,total_value,value_count,avg_value_squared"
    assert Path(totals_path).read_text().splitlines() == [header, "a,3.0,6.0,2,10.0"]
    assert collect_sorted_rows(lake.malformed_usage.read()) == [
        (DAYS[0], "cut,line"),
        (DAYS[1], "cut,line"),
    ]

    lake.usage_files.write(
        create_df(spark, "file_date date, line_text string", [(DAYS[0], ",1,5,b")])
    )
    usage.publish_category_features(lake, DAYS[0])
    assert [row[:3] for row in collect_sorted_rows(lake.category_features.read())] == [
        (DAYS[0], "b", 5),
        (DAYS[1], "a", 3),
    ]
    assert lake.malformed_usage.read().collect() == [(DAYS[1], "cut,line")]


def test_category_features_aggregate_hourly_usage(spark):
    usage_df = synthetic.generate_hourly_usage(spark, 100, datetime(2024, 1, 1))
    assert usage_df.agg(F.max("timestamp")).first()[0] == datetime(2024, 1, 5, 3)
    assert collect_sorted_rows(
        category_features(usage_df.withColumn("value_squared", F.pow("value", 2)))
    ) == [
        ("A", 120.0, 3000.0, 25, 19600.0),
        ("B", 122.5, 3062.5, 25, 20206.25),
        ("C", 125.0, 3125.0, 25, 20825.0),
        ("D", 127.5, 3187.5, 25, 21456.25),
    ]


def test_synthetic_customers_are_plausible_and_deterministic_per_date(spark):
    pdf = synthetic.generate_labelled_customers(spark, DAYS[:2], 1001).toPandas()
    second_day_pdf = pdf[pdf.ds == DAYS[1]].reset_index(drop=True)
    assert second_day_pdf.equals(
        synthetic.generate_labelled_customers(spark, DAYS[1:2], 1001).toPandas()
    )
    assert (
        pdf.record_id.is_unique
        and second_day_pdf.email_opens_last_30d.isna().sum() == 50
    )
    assert (pdf.ts.dt.date == pdf.ds).all() and pdf.churn_probability.between(
        0, 1
    ).all()
    assert (
        pdf.age.min(),
        pdf.age.max(),
        pdf.credit_score.max(),
        pdf.num_products.min(),
    ) == (18, 80, 850, 1)
    assert pdf.has_mobile_app.mean() == pytest.approx(0.7, abs=0.04)
