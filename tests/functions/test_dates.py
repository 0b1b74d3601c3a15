from datetime import date, datetime, timezone

from pyspark.sql.functions import col

from tests.support import configured, make_df, march_timestamp, values
from tillhouse.functions.dates import floor_time, is_in_dates, parse_iso_date, utc_date


def test_parses_only_valid_full_iso_dates(spark):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    out_of_range = ["2023-02-29", "2024-13-01", "0000-01-01"]
    padded = [
        " 2024-01-05",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-05T00:00",
        "+2024-01-05",
    ]
    malformed = [
        "2024-1-5",
        "20240105",
        "05/01/2024",
        "2024-01",
        "٢٠٢٤-٠١-٠٥",
        "today",
        "",
        None,
    ]
    texts = make_df(
        spark, "text string", zip(valid + out_of_range + padded + malformed)
    )

    parsed = dict(values(texts.select("text", parse_iso_date(col("text")))))

    assert {text: day for text, day in parsed.items() if day} == {
        text: date.fromisoformat(text) for text in valid
    }


def test_utc_date_and_floor_time_ignore_session_time_zone(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=timezone.utc)
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        timestamps = make_df(
            spark, "at timestamp", [(before_epoch,), (march_timestamp(4, 23, 59),)]
        )
        result = timestamps.select(utc_date(col("at")), floor_time(col("at"), 3600))

        assert values(result) == [
            (date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=timezone.utc)),
            (date(2024, 3, 4), march_timestamp(4, 23)),
        ]


def test_is_in_dates_is_null_safe(spark):
    first, second = date(2024, 3, 1), date(2024, 3, 2)
    days = make_df(spark, "day date", [(None,), (first,), (second,)])
    date_lists = [[first], [first, None], []]

    result = days.select(
        "day", *(is_in_dates(col("day"), dates) for dates in date_lists)
    )

    assert values(result) == [
        (None, False, True, False),
        (first, True, True, False),
        (second, False, False, False),
    ]
