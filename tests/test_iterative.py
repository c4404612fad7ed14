"""Compare iterative operators with brute-force reference implementations."""

from collections import Counter, defaultdict
from random import Random

from earshot.operators.components import connected_components
from earshot.queries.common_sql import COMMON_CTES
from tests.support import assert_rows, fetch_sql_rows


def refined_by_brute_force(folder: str, iterations: int) -> list[tuple]:
    initial_assignments = dict(
        fetch_sql_rows(folder, "SELECT * FROM listener_segments")
    )
    listens = defaultdict(Counter)
    for user, artist, count in fetch_sql_rows(
        folder, f"{COMMON_CTES} SELECT * FROM user_listens"
    ):
        listens[user][artist] = count

    def get_top_artists(segments: dict) -> dict:
        totals = defaultdict(Counter)
        for user, segment in segments.items():
            totals[segment].update(listens[user])
        return {
            segment: min(counts, key=lambda a: (-counts[a], a))
            for segment, counts in totals.items()
            if counts
        }

    def choose_segment(user: str, current_segment: int, top_artists: dict) -> int:
        candidates = [
            (-listens[user][artist], segment != current_segment, segment)
            for segment, artist in top_artists.items()
        ]
        return min(
            (candidate for candidate in candidates if candidate[0]),
            default=(current_segment,),
        )[-1]

    assignments = initial_assignments
    for _ in range(iterations):
        top_artists = get_top_artists(assignments)
        assignments = {
            user: choose_segment(user, segment, top_artists)
            for user, segment in assignments.items()
        }
    top_artists = get_top_artists(assignments)
    return [
        (user, segment, top_artists.get(segment), segment != initial_assignments[user])
        for user, segment in assignments.items()
    ]


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = Random(1)
    chain = [f"c{i}" for i in rng.sample(range(600), 600)]
    edges = list(zip(chain, chain[1:]))
    edges += [("z-hub", f"leaf{i}") for i in range(300)]
    edges += [(f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(250)]
    edges += [("x", "y"), ("y", "x"), ("x", "y"), ("loop", "loop")]

    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]

    edges_df = spark.createDataFrame(edges, "a string, b string")
    assert_rows(connected_components(edges_df, "a", "b"), expected)
