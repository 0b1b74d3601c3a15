import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import values
from tillhouse.operators.joins import BROADCAST_BYTES
from tillhouse.operators.marks import PositionBitmap, with_positions
from tillhouse.session import MaterializedSteps


@pytest.mark.parametrize(
    "limit_bytes", [BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_bitmap_splits_marked_and_unmarked_rows(spark, limit_bytes):
    is_selected = (F.hash("id") % 3 == 0) & (col("id") < 100_000) | col("id").between(
        640, 900
    )
    with MaterializedSteps() as steps:
        df = with_positions(steps.store(spark.range(210_000, numPartitions=3)))

        bitmap = PositionBitmap(df.where(is_selected), steps, limit_bytes)

        assert (bitmap.is_small, len(bitmap.by_file())) == (limit_bytes > 0, 2)
        assert values(bitmap.marked(df), "id") == values(df.where(is_selected), "id")
        assert values(bitmap.unmarked(df), "id") == values(df.where(~is_selected), "id")
