"""Connected components of chains, stars and links that don't matter."""

from commentlens.llm.components import components


def test_components(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    star = [(100, i) for i in range(101, 400)]
    links = spark.createDataFrame([*chain, *star, (70, 70), (None, 5), (3, 2), (2, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 400)}, 2: 2, 3: 2}
    assert components(links.where("false")).count() == 0
