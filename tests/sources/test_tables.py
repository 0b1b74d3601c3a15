from datetime import date

import pytest

from tests.support import make_failing_df, make_df, values
from tillhouse.sources import swaps
from tillhouse.sources.changes import catching_up
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import Table

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))


@pytest.fixture
def table(any_lake):
    return any_lake.table("readings", "day")


def make_readings(spark, *rows):
    return make_df(spark, "day date, n int", rows)


def test_table_is_created_on_first_write(spark, table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()

    assert table.append(make_readings(spark)) == 0

    assert table.exists()
    assert (table.read().columns, values(table.read())) == (["day", "n"], [])


def test_appends_accumulate_and_return_row_counts(spark, table):
    df = make_readings(spark, (MONDAY, 1), (None, 2))

    assert [table.append(df), table.append(df)] == [2, 2]
    assert values(table.read()) == [(None, 2), (None, 2), (MONDAY, 1), (MONDAY, 1)]
    assert values(table.read({None})) == [(None, 2), (None, 2)]


def test_schema_evolution_adds_columns_without_rewriting_files(spark, table):
    table.append(make_readings(spark, (MONDAY, 1)))
    old_files = set(table.read().inputFiles())

    table.append(make_df(spark, "note string, n int, day date", [("new", 2, TUESDAY)]))

    assert values(table.read()) == [(MONDAY, 1, None), (TUESDAY, 2, "new")]
    assert old_files < set(table.read().inputFiles())


def test_column_type_change_requires_overwrite(spark, table):
    table.append(make_readings(spark, (MONDAY, 1)))
    retyped_df = make_df(spark, "day date, n string", [(TUESDAY, "two")])

    with pytest.raises(ValueError, match="n is int"):
        table.append(retyped_df)
    table.overwrite(retyped_df)

    assert values(table.read()) == [(TUESDAY, "two")]


def test_replace_dates_does_not_rewrite_other_partitions(spark, any_lake, table):
    table.append(
        make_readings(spark, (None, 0), (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3))
    )
    (monday_file,) = (file for file in table.read().inputFiles() if str(MONDAY) in file)

    table.replace_dates(
        make_readings(spark, (None, 10), (TUESDAY, 20)), clear=[WEDNESDAY]
    )
    table.replace_dates(make_readings(spark))

    assert values(table.read()) == [(None, 10), (MONDAY, 1), (TUESDAY, 20)]
    assert monday_file in table.read().inputFiles()
    (replaced_dir,) = any_lake.replaced_folders()
    assert values(spark.read.parquet(replaced_dir), "n") == [(0,), (2,), (3,)]
    assert values(spark.read.parquet(table.path), "day", "n") == values(table.read())


def test_table_can_be_overwritten_from_itself(spark, table):
    table.append(make_readings(spark, (MONDAY, 1), (TUESDAY, 2)))

    table.overwrite(table.read().where("n = 2"))

    assert values(table.read()) == [(TUESDAY, 2)]


@pytest.mark.parametrize("write", [Table.append, Table.overwrite, Table.replace_dates])
def test_failed_write_leaves_table_unchanged(spark, lake, write):
    table = lake.table("readings", "day")
    table.append(make_readings(spark, (MONDAY, 1)))

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write(table, make_failing_df(make_readings(spark, (MONDAY, 2))))

    reopened = Table(spark, table.path, "day")
    assert values(reopened.read()) == [(MONDAY, 1)]


def test_append_with_idempotency_key_commits_once_and_writes_only_new_rows(
    spark, table
):
    table.append(make_readings(spark, (MONDAY, 1)))
    old_files = set(table.read().inputFiles())
    df = make_readings(spark, (MONDAY, 2))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.append(make_failing_df(df), once="feed-1")

    assert [table.append(df, once="feed-1") for _ in range(2)] == [1, 0]
    assert values(table.read()) == [(MONDAY, 1), (MONDAY, 2)]
    (new_file,) = set(table.read().inputFiles()) - old_files
    assert values(spark.read.parquet(new_file)) == [(2,)]


@pytest.mark.parametrize("moves", range(5))
def test_interrupted_swap_blocks_reads_until_recovered(spark, lake, monkeypatch, moves):
    table = lake.table("readings", "day")
    original_move = Folder.move
    remaining_moves = iter(range(moves))
    table.append(make_readings(spark, (None, 0), (MONDAY, 1), (TUESDAY, 2)))

    def move_until_crash(*args):
        if next(remaining_moves, None) is None:
            raise ConnectionError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move", move_until_crash)
        table.replace_dates(
            make_readings(spark, (MONDAY, 10), (WEDNESDAY, 30)), clear=[TUESDAY]
        )
    monkeypatch.setattr(swaps, "_PATIENCE_SECONDS", 0)
    with pytest.raises(TimeoutError):
        table.read()

    Table(spark, table.path, "day").recover()
    assert values(table.read()) == [(None, 0), (MONDAY, 10), (WEDNESDAY, 30)]


def test_existing_parquet_directory_is_usable_as_table(spark, lake):
    table = lake.table("readings", "day")
    make_readings(spark, (MONDAY, 1)).write.partitionBy("day").parquet(table.path)

    table.append(make_readings(spark, (TUESDAY, 2)))

    assert values(table.read(), "day", "n") == [(MONDAY, 1), (TUESDAY, 2)]


def test_changed_dates_include_emptied_partitions_until_job_succeeds(spark, lake):
    table = lake.table("readings", "day")
    derived_table = lake.table("derived", "day")

    def consume_changed_dates():
        with catching_up(derived_table, table, "job") as dates:
            return dates

    table.append(make_readings(spark, (MONDAY, 1), (TUESDAY, 2)))
    assert consume_changed_dates() == {MONDAY, TUESDAY}
    table.replace_files(
        table.files_of(table.read({TUESDAY})), make_readings(spark, (None, 2))
    )
    with pytest.raises(ConnectionError), catching_up(derived_table, table, "job"):
        raise ConnectionError

    assert [consume_changed_dates(), consume_changed_dates()] == [
        {TUESDAY, None},
        set(),
    ]
    assert table.dates() == {MONDAY, None}


def test_read_rejects_mismatched_partitioning(spark, lake):
    lake.table("readings", "day").append(make_readings(spark, (MONDAY, 1)))

    with pytest.raises(ValueError, match="partitioned by day"):
        lake.table("readings").read()
