from datetime import date, datetime, timedelta, timezone

from tests.support import (
    DEFAULT_SALE,
    configured,
    make_csv_line,
    get_executed_plan,
    make_df,
    march_timestamp,
    make_products,
    values,
    write_edge_case_till_files,
    write_till_file,
)
from tillhouse import schemas
from tillhouse.plans.bronze import (
    IngestReport,
    from_till_lines,
    ingest,
    load_products,
    ingest_drop_folder,
)
from tillhouse.sources.extract import read_product_file, write_product_file
from tillhouse.sources.till_files import DropFolder


def test_adds_source_file_and_utc_ingestion_date(any_lake, tmp_path):
    drop_folder = write_till_file(tmp_path, "north.csv", make_csv_line())
    run_at = datetime(2024, 3, 5, 1, tzinfo=timezone(timedelta(hours=9)))

    assert ingest(any_lake, drop_folder, run_at) == IngestReport(
        rows_written=1, csv_rows=1
    )

    bronze_df = any_lake.bronze.read()
    assert bronze_df.schema.toNullable() == schemas.BRONZE_SCHEMA
    assert values(bronze_df.drop("row_id")) == [
        (*DEFAULT_SALE.values(), run_at, "north.csv", date(2024, 3, 4))
    ]


def test_ingest_appends_once_per_run(any_lake, tmp_path):
    drop_folder = write_till_file(
        tmp_path, "north.csv", make_csv_line(), make_csv_line(transaction_id="")
    )

    rows_written = [
        ingest(any_lake, drop_folder, march_timestamp(run), f"run-{run}").rows_written
        for run in (5, 6, 6)
    ]

    assert rows_written == [2, 2, 0]
    assert any_lake.bronze.read().count() == 4


def test_row_ids_are_ordered_by_file_name_and_line_with_staged_rows_last(
    spark, lake, tmp_path
):
    sequence = iter(range(1000))
    for name, line_count in (("a.csv", 3), ("b.csv", 400), ("c.csv", 20), ("d.csv", 5)):
        write_till_file(
            tmp_path,
            name,
            *(make_csv_line(quantity=next(sequence)) for _ in range(line_count)),
        )
    staged_rows = [
        {**DEFAULT_SALE, "stage_id": number - 700, "quantity": number}
        for number in sequence
    ]
    lake.staging.append(make_df(spark, schemas.STAGED_SCHEMA, reversed(staged_rows)))
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.files.openCostInBytes": "1",
    }

    with configured(spark, partition_conf):
        ingest(lake, str(tmp_path), march_timestamp(5))

    quantity_by_row_id = dict(values(lake.bronze.read(), "row_id", "quantity"))
    assert list(quantity_by_row_id.values()) == list(range(1000))


def test_converts_file_rows_to_bronze_without_shuffle(spark, tmp_path):
    drop_folder = write_till_file(tmp_path, "north.csv", make_csv_line())

    with DropFolder(spark, drop_folder).lines() as lines:
        plan = get_executed_plan(from_till_lines(lines))

    assert "Exchange" not in plan.partition("FileScan")[0]


def test_scans_files_once_and_preserves_order_when_partition_size_changes(
    spark, tmp_path
):
    drop_folder = write_till_file(
        tmp_path, "a.csv", *(make_csv_line(quantity=n) for n in range(2, 600))
    )

    with DropFolder(spark, drop_folder).lines() as lines:
        (tmp_path / "a.csv").write_text("")
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
            actual = values(from_till_lines(lines), "row_id", "quantity")

    assert actual == [(n, n) for n in range(2, 600)]


def test_ingests_all_till_file_lines_and_skips_other_files(lake, tmp_path, caplog):
    expected = write_edge_case_till_files(tmp_path)

    report = ingest(lake, str(tmp_path), march_timestamp(5))

    assert values(lake.bronze.read(), "_source_file", "transaction_id") == expected
    assert report == IngestReport(rows_written=4, csv_rows=4, csv_malformed=1)
    assert "half.csv.tmp, products.parquet" in caplog.text


def test_reports_each_file_and_leaves_drop_folder_unchanged(spark, lake, tmp_path):
    write_till_file(
        tmp_path, "_a.csv", make_csv_line(), make_csv_line(total_amount="NaN")
    )
    write_till_file(tmp_path, "empty.csv")
    write_till_file(tmp_path, "notes.txt", make_csv_line())
    write_product_file(
        make_products(spark, {}, {}, {}), str(tmp_path / "products.parquet")
    )
    original_paths = set(tmp_path.rglob("*"))

    assert values(ingest_drop_folder(lake, str(tmp_path), march_timestamp(5))) == [
        ("_a.csv", "transactions", 2, 20.0),
        ("empty.csv", "transactions", 0, None),
        ("notes.txt", "skipped", 0, None),
        ("products.parquet", "products", 3, None),
    ]
    assert set(tmp_path.rglob("*")) == original_paths


def test_ingest_without_input_writes_nothing(lake):
    assert ingest(lake, None, march_timestamp(5)) == IngestReport()


def test_load_products_overwrites_table_with_raw_rows(spark, any_lake, tmp_path):
    batches = [["P1", "P2", "P3"], ["P4", "P4", None, "p4 ", "P5"]]
    for run, ids in enumerate(batches, start=5):
        path = str(tmp_path / f"products-{run}")
        write_product_file(
            make_products(spark, *({"product_id": id_} for id_ in ids)), path
        )
        rows_written = load_products(
            any_lake.products, read_product_file(spark, path), march_timestamp(run)
        )

    assert rows_written == 5
    assert values(any_lake.products.read(), "product_id", "_ingested_at") == [
        (product_id, march_timestamp(6))
        for product_id in (None, "P4", "P4", "P5", "p4 ")
    ]
