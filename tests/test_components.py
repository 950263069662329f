"""Connected components of links."""

from catalogflow.operators.components import connected_components


def test_components_of_long_chains(spark):
    links = [(k, k + 1) for k in range(100)] + [(200, 300), (300, 250), (7, 7)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(101)} | {200: 200, 250: 200, 300: 200}
