import itertools
from datetime import date, timedelta

from tests.support import make_df, values
from tillhouse.operators.ranges import sum_over_date_ranges


def test_sums_exactly_the_days_in_each_range(spark):
    days = [date.min, *(date(2024, 2, 20) + timedelta(n) for n in range(20)), date.max]
    # Use a distinct power of two per day so each sum identifies the days it includes.
    amounts = {day: 2**bit for bit, day in enumerate(days) if bit != 5}
    date_ranges = list(itertools.product(days, days))
    daily_rows = [("a", day, amount) for day, amount in amounts.items()] + [
        ("b", days[3], 1)
    ]

    totals_df = sum_over_date_ranges(
        make_df(
            spark,
            "key string, first_day date, last_day date",
            [("a", *bounds) for bounds in date_ranges * 2],
        ),
        make_df(spark, "key string, day date, amount bigint", daily_rows),
        ["key"],
        ["amount"],
    )

    expected = {
        (start, end): sum(amounts[day] for day in amounts if start <= day <= end)
        for start, end in date_ranges
    }
    assert values(totals_df) == [
        ("a", *bounds, total) for bounds, total in expected.items() if total
    ]
