import random

import pytest

from assay.operators.components import component_labels


@pytest.mark.parametrize("numbering", ["up", "down", "random"])
def test_a_long_chain_is_one_component(spark, numbering):
    nodes = list(range(300))
    if numbering == "down":
        nodes.reverse()
    elif numbering == "random":
        random.Random(2).shuffle(nodes)
    links = spark.createDataFrame([*zip(nodes, nodes[1:]), (7, 7), (None, 3), (900, 901)], "a long, b long")
    labels = {r.node: r.label for r in component_labels(links).collect()}
    assert labels == dict.fromkeys(range(300), 0) | {900: 900, 901: 900}
