from ledgerflow.operators.components import connected_components


def test_long_chain_and_star_are_one_component_each(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, i) for i in range(1001, 1050)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (2000, 2000), (None, 1)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert found == {**dict.fromkeys(range(201), 0), **dict.fromkeys(range(1000, 1050), 1000), 2000: 2000}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
