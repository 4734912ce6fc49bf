import random

import pytest

from casemart.llm.contraction import label_components
from tests.comparison import rows_of


@pytest.mark.parametrize("edges_per_task", [1 << 19, 150])
def test_labels_chain_star_and_dense_components(spark, no_broadcast, edges_per_task):
    rng = random.Random(0)
    components = [range(-400, 0), range(0, 300), range(300, 340), range(340, 341)]
    chain, star, dense, singleton = components
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        (singleton[0], singleton[0]),
    ]
    edges += [(src, dst) for src in dense for dst in rng.sample(dense, 8)]
    rng.shuffle(edges)

    edges_df = spark.createDataFrame(edges, "one bigint, other bigint")
    root_by_node = dict(rows_of(label_components(edges_df, edges_per_task)))
    assert len(root_by_node) == 741
    for component in components:
        (root,) = {root_by_node[node] for node in component}
        assert root in component
