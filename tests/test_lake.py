"""Tests for the lake layout, manifests and date partition overwrites."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from orecart.errors import ConfigError, ConflictingTypes, MissingColumn, MissingSnapshot
from orecart.plans.ingest import adopt_folders
from orecart.schemas import ORDERS
from orecart.sources.files import FileSystem
from orecart.sources.lake import MANIFEST_FILE, Lake
from orecart.sources.scratch import materialize
from tests.support import (
    EXPORT_SCHEMAS,
    MONDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    files_in,
    loaded,
    make_order,
    make_orders_df,
    recorded_scans,
    collect_sorted_rows,
    write_parquet,
)


def test_environment_and_layer_names_are_trimmed_and_lowercased(spark):
    assert Lake(spark, "/lake/", " Prod ").layer_root(" GOLD ") == "/lake/prod/gold"
    assert (
        Lake(spark, "s3a://{environment}-shop-{layer}").layer_root("bronze")
        == "s3a://dev-shop-bronze"
    )


@pytest.mark.parametrize(
    "misuse",
    [
        lambda spark: Lake(spark, "/lake").layer_root("platinum"),
        lambda spark: Lake(spark, "/lake", " "),
        lambda spark: Lake(spark, "/lake", "../prod"),
        lambda spark: Lake(spark, "/lake/{layer}"),
        lambda spark: Lake(spark, "/lake").bronze("../orders"),
    ],
)
def test_invalid_path_components_are_rejected(spark, misuse):
    with pytest.raises(ConfigError):
        misuse(spark)


def test_partition_is_written_as_snappy_parquet_to_zero_padded_path(spark, lake):
    lake.bronze("orders").write(MONDAY, make_orders_df(spark, [make_order(1)]))
    partition_dir = Path(
        lake.root, "dev/bronze/postgres_ecommerce_db/orders/year=2026/month=08/day=03"
    )
    nonempty_file_metadata = [
        meta
        for meta in map(pq.read_metadata, partition_dir.glob("*.parquet"))
        if meta.num_rows
    ]
    assert [
        meta.row_group(0).column(0).compression for meta in nonempty_file_metadata
    ] == ["SNAPPY"]


def test_overwrite_replaces_only_target_partition(spark, lake):
    table = lake.bronze("orders")
    table.write_dates(
        [MONDAY, TUESDAY],
        make_orders_df(
            spark, loaded(MONDAY, make_order(1)) + loaded(TUESDAY, make_order(2))
        ),
    )
    monday_files = files_in(table.path(MONDAY))
    table.write(TUESDAY, make_orders_df(spark, [make_order(3)]))
    assert collect_sorted_rows(
        table.read_dates(table.dates()), "order_id", "snapshot_date"
    ) == [(1, MONDAY), (3, TUESDAY)]
    assert files_in(table.path(MONDAY)) == monday_files


def test_empty_partition_preserves_schema(spark, lake):
    table = lake.bronze("orders")
    table.write(MONDAY, make_orders_df(spark, [make_order(1)]))
    table.write(MONDAY, make_orders_df(spark, []))
    assert table.read(MONDAY).count() == 0
    assert table.file_schema(MONDAY) == ORDERS


def test_bulk_write_truncates_target_partitions_without_rows_and_ignores_other_dates(
    spark, lake
):
    table = lake.bronze("orders")
    table.write(MONDAY, make_orders_df(spark, [make_order(1)]))
    table.write_unmarked(TUESDAY, make_orders_df(spark, [make_order(2)]))
    days = [MONDAY, TUESDAY, WEDNESDAY, THURSDAY]
    table.write_dates(
        days,
        make_orders_df(
            spark,
            loaded(THURSDAY, make_order(4)) + loaded(date(2027, 1, 1), make_order(5)),
        ),
    )
    assert table.dates() == table.folder_dates() == days
    assert collect_sorted_rows(table.read_dates(days), "order_id", "snapshot_date") == [
        (4, THURSDAY)
    ]


def make_failing_df(spark):
    return spark.range(2).filter(raise_error("broken source").isNull())


def test_failed_overwrite_preserves_existing_partition(spark, lake):
    table = lake.bronze("orders")
    table.write(MONDAY, make_orders_df(spark, [make_order(1)]))
    files_before = files_in(table.root)
    with pytest.raises(Exception, match="broken source"):
        table.write(MONDAY, make_failing_df(spark))
    assert files_in(table.root) == files_before
    assert collect_sorted_rows(table.read(MONDAY)) == [make_order(1)]


def test_partitions_without_valid_manifest_cannot_be_read(spark, lake):
    table = lake.bronze("orders")
    orders_df = make_orders_df(spark, [make_order(1)])
    for day in (WEDNESDAY, THURSDAY):
        table.write(day, orders_df)
    with pytest.raises(Exception, match="broken source"):
        table.write(TUESDAY, make_failing_df(spark))
    table.write_unmarked(THURSDAY, orders_df)
    # Truncate the manifest to simulate a writer killed mid-write.
    manifest_path = Path(table.path(WEDNESDAY), MANIFEST_FILE)
    manifest_path.write_text(manifest_path.read_text()[:20])
    manifest_path.with_name(f".{MANIFEST_FILE}.crc").unlink(missing_ok=True)

    assert table.dates() == []
    for day in (MONDAY, TUESDAY, WEDNESDAY, THURSDAY):
        with pytest.raises(MissingSnapshot):
            table.read(day)


def test_date_range_read_prunes_other_partitions(spark, lake):
    table = lake.bronze("orders")
    days = [MONDAY, TUESDAY, WEDNESDAY, THURSDAY]
    table.write_dates(
        days, make_orders_df(spark, [(*make_order(day.day), day) for day in days])
    )
    input_files = table.read_dates(table.dates(TUESDAY, WEDNESDAY)).inputFiles()
    assert {Path(path).parent.name for path in input_files} == {"day=04", "day=05"}


def test_column_missing_from_one_partition_is_null_or_raises_if_required(spark, lake):
    table = lake.bronze("orders")
    table.write(MONDAY, make_orders_df(spark, [make_order(1)]).drop("order_status"))
    table.write(TUESDAY, make_orders_df(spark, [make_order(2)]))
    assert collect_sorted_rows(
        table.read_dates(table.dates()), "order_id", "order_status"
    ) == [(1, None), (2, "completed")]
    with pytest.raises(MissingColumn):
        table.read_dates(table.dates(), ORDERS.names)


def test_reading_partitions_with_conflicting_types_requires_explicit_cast(spark, lake):
    table = lake.bronze("orders")
    high_precision_order = make_order(2**53 + 1, amount="1234567890123456.78")
    double_columns = {
        name: col(name).cast("double") for name in ("order_id", "order_amount")
    }
    table.write(
        MONDAY, make_orders_df(spark, [make_order(1)]).withColumns(double_columns)
    )
    table.write(TUESDAY, make_orders_df(spark, [high_precision_order]))
    with pytest.raises(ConflictingTypes, match="order_amount, order_id"):
        table.read_dates(table.dates())
    assert collect_sorted_rows(table.read_dates(table.dates(), types=ORDERS)) == [
        (*make_order(1), MONDAY),
        (*high_precision_order, TUESDAY),
    ]


def test_only_directories_created_by_current_run_can_be_removed(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    external_dir = tmp_path / "foreign"
    owned_dir = tmp_path / "own"
    external_dir.mkdir()
    for directory in (external_dir, owned_dir):
        fs.claim(str(directory))
        fs.write_json(f"{directory}/note", 1)
    assert [
        fs.remove_own(str(directory)) for directory in (external_dir, owned_dir)
    ] == [False, True]
    assert list(tmp_path.iterdir()) == [external_dir]


def test_data_column_named_like_partition_column_is_not_overwritten(spark, lake):
    table = lake.bronze("budgets")
    for day in (MONDAY, TUESDAY):
        table.write(day, spark.range(1).withColumn("year", lit(1999)))
    assert collect_sorted_rows(table.read(MONDAY)) == [(0, 1999)]
    with pytest.raises(ConfigError, match="year"):
        table.read_dates(table.dates())


def test_externally_written_partitions_can_be_registered(lake):
    table = lake.bronze("orders")
    Path(table.path(MONDAY)).mkdir(parents=True)
    write_parquet(
        Path(table.path(MONDAY), "orders.parquet"),
        EXPORT_SCHEMAS["shop_orders"],
        [make_order(1)],
    )
    assert table.dates() == []
    assert adopt_folders(table) == [MONDAY]
    assert adopt_folders(table) == []
    assert table.require(MONDAY).rows == 1
    assert collect_sorted_rows(table.read(MONDAY)) == [make_order(1)]


def write_external_file(table, day, relative_path, rows):
    path = Path(table.path(day), relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    write_parquet(path, EXPORT_SCHEMAS["shop_orders"], rows)


def get_recorded_row_counts(table):
    return {day: manifest.rows for day, manifest in table.receipts().items()}


def test_registration_counts_rows_in_one_footer_scan_regardless_of_schema(spark, lake):
    table = lake.bronze("orders")
    write_external_file(table, MONDAY, "a.parquet", [make_order(1), make_order(1)])
    write_external_file(
        table, MONDAY, "b.parquet", [make_order(None, None, None, None, None)]
    )
    spark.range(5).select(col("id").cast("double").alias("order_id")).write.parquet(
        table.path(TUESDAY)
    )
    spark.range(2).withColumn("year", lit("last")).write.parquet(table.path(WEDNESDAY))
    with recorded_scans(spark) as scans:
        adopt_folders(table)
    assert get_recorded_row_counts(table) == {MONDAY: 3, TUESDAY: 5, WEDNESDAY: 2}
    assert len(scans) == 1 and "PushedAggregation: [COUNT(*)]" in scans[0]
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


def test_registration_records_row_counts_for_empty_and_nested_partitions(lake):
    table = lake.bronze("orders")
    write_external_file(table, MONDAY, "a.parquet", [])
    for relative_path in ("a.parquet", "late/a.parquet", "hour=09/a.parquet"):
        write_external_file(table, TUESDAY, relative_path, [make_order(1)])
    write_external_file(table, WEDNESDAY, "a.parquet", [make_order(1)])
    adopt_folders(table)
    assert get_recorded_row_counts(table) == {MONDAY: 0, TUESDAY: 3, WEDNESDAY: 1}


def test_corrupt_file_blocks_registration_of_only_its_own_partition(lake):
    table = lake.bronze("orders")
    for day in (MONDAY, TUESDAY):
        write_external_file(table, day, "a.parquet", [make_order(1)])
    # Simulate a corrupt Parquet file.
    Path(table.path(MONDAY), "b.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="b.parquet"):
        adopt_folders(table)
    assert get_recorded_row_counts(table) == {TUESDAY: 1}


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    input_files = materialize(spark.range(3)).inputFiles()
    assert input_files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in input_files
    )
