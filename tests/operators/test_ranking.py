import itertools
import random

from pyspark.sql.functions import col, desc, lit

from tests.support import (
    SMALL_CLUSTER_CONF,
    configured,
    make_df,
    largest_task_share,
    values,
)
from tillhouse.operators.ranking import with_running_totals


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice([7, rng.randrange(1000)]), row_id) for row_id in range(20_000)]

    with configured(spark, SMALL_CLUSTER_CONF):
        ranked_df = with_running_totals(
            make_df(spark, "amount bigint, id int", rows),
            [desc("amount"), "id"],
            rows=lit(1),
            amount=col("amount"),
        )
        actual = values(
            ranked_df, "running_rows", "id", "running_amount", "overall_amount"
        )
        assert largest_task_share(ranked_df) < 0.5

    amounts, ids = zip(*sorted(rows, key=lambda row: (-row[0], row[1])))
    overall_amounts = itertools.repeat(sum(amounts))
    assert actual == list(
        zip(itertools.count(1), ids, itertools.accumulate(amounts), overall_amounts)
    )


def test_empty_input_returns_no_totals(spark):
    assert (
        values(with_running_totals(make_df(spark, "id int", []), ["id"], rows=lit(1)))
        == []
    )
