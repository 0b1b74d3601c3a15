"""Tests for parsing till CSV files. The malformed lines are synthetic."""

import math

from tests.support import (
    DEFAULT_SALE,
    configured,
    make_csv_line,
    values,
    write_till_file,
)
from tillhouse.plans.bronze import from_till_lines
from tillhouse.session import materialize
from tillhouse.sources.till_files import HEADER, DropFolder, malformed_lines


def read_lines(spark, drop_dir):
    with DropFolder(spark, drop_dir).lines() as lines_df:
        return materialize(lines_df)


def read(spark, tmp_path, *lines):
    return from_till_lines(
        read_lines(spark, write_till_file(tmp_path, "tills.csv", *lines))
    )


def test_fields_are_parsed_by_position_and_cast_to_schema_types(spark, tmp_path):
    (tmp_path / "a 1+1%.csv").write_text(f"id,day,shop\n{make_csv_line()}\n")
    write_till_file(tmp_path, "only_a_header.csv")

    parsed_df = from_till_lines(read_lines(spark, str(tmp_path)))

    assert values(parsed_df, *DEFAULT_SALE, "_source_file") == [
        (*DEFAULT_SALE.values(), "a 1+1%.csv")
    ]


def test_strings_are_unquoted_but_not_trimmed(spark, tmp_path):
    parsed_df = read(
        spark,
        tmp_path,
        make_csv_line(
            transaction_id="#1", product_name=r'"Pan, 12\" 🍳"', customer_id='""'
        ),
        make_csv_line(transaction_id="2 ", product_name=" Pot ", customer_id="  "),
    )

    assert values(parsed_df, "transaction_id", "product_name", "customer_id") == [
        ("#1", 'Pan, 12" 🍳', None),
        ("2 ", " Pot ", "  "),
    ]


def test_unparseable_numbers_become_null_without_dropping_row(spark, tmp_path):
    line = make_csv_line(
        quantity="2.5",
        unit_price="$4.95",
        discount_pct=10**12,
        discount_amount='"12,50"',
        total_amount="NaN",
    )

    (row,) = read(spark, tmp_path, line).collect()

    assert (
        row.quantity
        is row.unit_price
        is row.discount_pct
        is row.discount_amount
        is None
    )
    assert math.isnan(row.total_amount) and row.payment_method == "Cash"


def test_ragged_lines_are_padded_or_truncated_and_blank_lines_skipped(spark, tmp_path):
    parsed_df = read(
        spark,
        tmp_path,
        "SHORT,2024-03-04",
        "",
        "   ",
        make_csv_line() + ",surplus",
        HEADER,
    )

    assert values(parsed_df, "transaction_id", "quantity", "payment_method") == [
        ("SHORT", None, None),
        ("T1", 2, "Cash"),
        ("transaction_id", None, "payment_method"),
    ]


def test_each_malformed_line_reports_its_first_error(spark, tmp_path):
    reasons_by_line = {
        HEADER.upper(): "header",
        make_csv_line(
            product_name=r'"Pan, 12\""', event_date="soon", total_amount="NaN"
        ): None,
        make_csv_line(quantity="", payment_method=""): None,
        "  ": None,
        "END OF FILE": "too_few_fields",
        make_csv_line(quantity="two").removesuffix(",Cash"): "too_few_fields",
        make_csv_line() + ",": "too_many_fields",
        make_csv_line(quantity=2**31): "bad_number",
        make_csv_line(unit_price="10f"): "bad_number",
        HEADER: "bad_number",
    }
    (tmp_path / "tills.csv").write_text("\n".join(reasons_by_line))

    assert values(malformed_lines(read_lines(spark, str(tmp_path)))) == [
        ("tills.csv", line_number, reason, line)
        for line_number, (line, reason) in enumerate(reasons_by_line.items(), start=1)
        if reason
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [make_csv_line(transaction_id=index) for index in range(300)]
    for file_name in ("a.csv", "b.csv"):
        write_till_file(tmp_path, file_name, *lines)

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        actual = values(read_lines(spark, str(tmp_path)).drop("row_id"))

    numbered_lines = list(enumerate([HEADER, *lines], start=1))
    assert actual == [
        (file_name, *line)
        for file_name in ("a.csv", "b.csv")
        for line in numbered_lines
    ]
