from carefeed.operators.components import connected_components


def components(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_chain_star_loop_and_nulls(spark):
    chain = [(i, i + 1) for i in range(100, 220)]
    # The smallest node sits at the far end of the second chain.
    back = [(1000 - i, 999 - i) for i in range(60)] + [(1000, 5)]
    star = [(500, i) for i in range(501, 560)]
    found = components(spark, [*chain, *back, *star, (7, 7), (None, 8), (9, None)])
    assert {found[i] for i in range(100, 221)} == {100}
    assert {found[i] for i in range(940, 1001)} == {5}
    assert {found[i] for i in range(500, 560)} == {500}
    assert found[7] == 7 and 8 not in found and 9 not in found


def test_no_edges(spark):
    assert components(spark, []) == {}
