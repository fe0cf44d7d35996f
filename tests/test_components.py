"""Components of chains, stars and separate pairs, against the known grouping."""

from tillslip.operators.components import component_labels


def test_long_chain_star_and_pairs(spark):
    chain = [(i, i + 1) for i in range(0, 300)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    loops = [(5000, 5000), (6001, 6000), (6000, 6001)]
    labels = component_labels(spark.createDataFrame(chain + star + loops, "x long, y long")).collect()
    got = {r.node: r.label for r in labels}
    assert len(got) == len(labels)
    assert got == {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(50)} | {6000: 6000, 6001: 6000}


def test_no_edges(spark):
    assert component_labels(spark.createDataFrame([], "x string, y string")).collect() == []
