"""Connected components: long chains, hubs, cycles and odd links."""

from newsloom.operators.components import connected_components


def test_long_chain_hub_and_cycle_converge(spark):
    # Scattered ids, so that neighbours on the chain are far apart in order.
    chain = [(i * 7919) % 1009 for i in range(1009)]
    links = list(zip(chain, chain[1:]))
    links += [(5_000, 5_000 + i) for i in range(1, 200)]
    links += [(9_001, 9_002), (9_002, 9_003), (9_003, 9_001), (9_003, 9_001)]
    links += [(7, None), (None, None), (12_000, 12_000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src int, dst int")).collect()}
    assert {got[i] for i in chain} == {0}
    assert {got[5_000 + i] for i in range(200)} == {5_000}
    assert got[9_001] == got[9_002] == got[9_003] == 9_001
    assert 12_000 not in got and None not in got


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).collect() == []
