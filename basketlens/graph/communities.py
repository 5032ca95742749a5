"""Community detection on the customer similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.graph.similarity import build_basket_overlaps
from basketlens.operators.components import symmetrize_edges, connected_components
from basketlens.operators.overlap import JACCARD
from basketlens.operators.parallel import allow_skew_join_split
from basketlens.sources.scratch import materialize

# Label propagation iterations between checkpoints. Truncating lineage keeps query planning fast.
CHECKPOINT_INTERVAL = 3


def find_similarity_components(purchases: DataFrame, cutoff: float = 0.25) -> DataFrame:
    """Find connected components of customers linked by a Jaccard similarity of at least `cutoff`.

    A component's id is its lowest user id. Isolated customers form singleton components.
    """
    basket_overlaps = build_basket_overlaps(purchases)
    roots = connected_components(basket_overlaps.connecting_pairs(JACCARD, cutoff))
    members = materialize(
        basket_overlaps.sets.join(roots, "id", "left").selectExpr(
            "id AS user_id", "coalesce(root, id) AS root"
        )
    )
    components = members.groupBy("root").agg(
        expr("min(user_id) AS component_id"), expr("count(*) AS component_size")
    )
    return members.join(allow_skew_join_split(components), "root").drop("root")


def propagate_community_labels(
    similarity_edges: DataFrame, customers: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Run synchronous label propagation, treating the similarity edges as undirected.

    Each node starts with its own id as its label. In each iteration it adopts the most frequent
    label among itself and its neighbours, breaking ties by lowest label.
    """
    self_loops = customers.selectExpr("user_id AS id", "user_id AS other_id")
    undirected_edges = symmetrize_edges(
        similarity_edges.selectExpr("user_id AS id", "other_id")
    )
    adjacency = materialize(undirected_edges.union(self_loops).distinct())
    labels = customers.selectExpr("user_id AS other_id", "user_id AS label")
    for iteration in range(1, num_iterations + 1):
        labels = (
            adjacency.join(allow_skew_join_split(labels), "other_id")
            .groupBy("id", "label")
            .count()
            .groupBy(expr("id AS other_id"))
            .agg(expr("min_by(label, struct(-count, label)) AS label"))
        )
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == num_iterations:
            labels = materialize(labels)
    return labels.join(
        allow_skew_join_split(labels.groupBy("label").count()), "label"
    ).selectExpr(
        "other_id AS user_id", "label AS community_id", "count AS community_size"
    )
