from trustgraph.operators import components


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 12)] + [(100, 100 + i) for i in range(1, 9)] + [(105, 200), (7, 7), (300, 299)]
    found = components.connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    want = {**{i: 1 for i in range(2, 13)}, **{100 + i: 100 for i in range(1, 9)}, 200: 100, 300: 299}
    assert {r.vertex: r.root for r in found} == want and len(found) == len(want)
