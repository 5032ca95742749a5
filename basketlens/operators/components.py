"""Connected components by iterative graph contraction (Boegeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.sources.scratch import materialize, materialize_with_metrics, release


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (`id`, `other_id`) edge in both directions."""
    return edges.selectExpr("stack(2, id, other_id, other_id, id) AS (id, other_id)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node `id` with at least one edge to the `root` node of its component.

    Each iteration merges every node into the minimum node of its neighbourhood, until no edges
    remain. Odd iterations use a new pseudo-random node order, which shrinks any graph, even a
    chain, by a constant fraction. Even iterations order by id, which collapses a star centred on
    its lowest id in one step.
    """
    edges = materialize(edges)
    mappings = []
    while True:
        mappings.append(materialize(_find_min_neighbours(edges, turn=len(mappings))))
        contracted, metrics = materialize_with_metrics(
            _contract_edges(edges, mappings[-1]), links="count(*)"
        )
        release(edges)
        edges = contracted
        if not metrics["links"]:
            break
    roots = mappings.pop()
    for mapping in reversed(mappings):
        final_roots = roots.selectExpr("id AS root", "root AS final_root")
        roots = mapping.join(final_roots, "root", "left").selectExpr(
            "id", "coalesce(final_root, root) AS root"
        )
    return roots


def _find_min_neighbours(edges: DataFrame, turn: int) -> DataFrame:
    node_key, neighbour_key = (
        f"struct(xxhash64({id_col}, {turn}), {id_col} AS id)"
        for id_col in ("id", "other_id")
    )
    root_expr = (
        f"min(least({node_key}, {neighbour_key})).id"
        if turn % 2
        else "min(least(id, other_id))"
    )
    return symmetrize_edges(edges).groupBy("id").agg(expr(f"{root_expr} AS root"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its root, dropping self-loops and duplicate edges."""
    return (
        edges.join(mapping, "id")
        .join(mapping.selectExpr("id AS other_id", "root AS other_root"), "other_id")
        .filter("root <> other_root")
        .selectExpr(
            "least(root, other_root) AS id", "greatest(root, other_root) AS other_id"
        )
        .distinct()
    )
