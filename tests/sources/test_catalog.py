from datetime import date

import pytest

from tests.support import make_df, values
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.sources.catalog import describe_namespace

MONDAY = date(2024, 3, 4)


@pytest.fixture
def lake(spark):
    return Lakehouse.scratch(spark, named=True)


@pytest.fixture
def rows(spark):
    return make_df(spark, "day date, n int", [(MONDAY, 1), (None, 2)])


def test_writes_are_visible_to_sql_queries(spark, lake, rows):
    table = lake.table("readings", "day")
    sum_query = f"SELECT sum(n) FROM {lake.namespace}.readings"

    table.append(rows)
    assert values(spark.sql(sum_query)) == [(3,)]
    table.replace_dates(make_df(spark, "day date, n int", [(None, 20)]))
    assert values(spark.sql(sum_query)) == [(21,)]


def test_partition_overwrite_with_new_columns_does_not_drop_catalog_entries(
    spark, lake, rows, monkeypatch
):
    table = lake.table("readings", "day")
    statements = []
    original_sql = spark.sql
    table.append(rows)
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )

    table.replace_dates(
        make_df(spark, "day date, n int, note string", [(MONDAY, 5, "new")])
    )

    assert values(spark.table(table.name), "n", "note") == [(2, None), (5, "new")]
    assert statements and not any("DROP" in statement for statement in statements)


def test_missing_catalog_entry_is_restored_from_files(spark, lake, rows):
    lake.table("readings", "day").append(rows)
    spark.sql(f"DROP TABLE {lake.namespace}.readings")

    reopened = Lakehouse(spark, lake.root, lake.namespace).table("readings", "day")

    assert values(reopened.read()) == values(rows)


def test_conflicting_table_name_is_rejected(spark, lake, rows, tmp_path):
    lake.table("readings").append(rows)

    with pytest.raises(ValueError, match="another table"):
        Lakehouse(spark, str(tmp_path), lake.namespace).table("readings").append(
            rows.limit(1)
        )

    assert spark.table(f"{lake.namespace}.readings").count() == 2


def test_describe_namespace_excludes_views_and_other_namespaces(spark, lake, rows):
    lake.table("by_day", "day").append(rows)
    lake.table("flat").append(rows.limit(0))
    Lakehouse.scratch(spark, named=True).table("elsewhere").append(rows)
    rows.createOrReplaceTempView("a_view")

    assert values(describe_namespace(spark, lake.namespace)) == [
        ("by_day", "day", 2),
        ("flat", None, 0),
    ]
