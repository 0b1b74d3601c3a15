import random
from itertools import pairwise

from tests.support import configured, make_df
from tillhouse.llm.union_find import find_roots
from tillhouse.session import MaterializedSteps


def test_merges_chain_and_star_components_across_partitions(spark):
    chain = random.Random(1).sample(range(-150, 150), 300)
    star = [(10**6, leaf) for leaf in range(1000, 3000)]
    edges = [*pairwise(chain), *star, (5000, 5000), (6001, 6000), (6000, 6001)]
    random.Random(2).shuffle(edges)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, no_coalesce_conf), MaterializedSteps() as steps:
        roots = find_roots(make_df(spark, "a long, b long", edges), steps).collect()
    expected = [(node, -150) for node in range(-149, 150)]
    expected += [(node, 1000) for node in [*range(1001, 3000), 10**6]] + [(6001, 6000)]
    assert sorted(roots) == sorted(expected)
