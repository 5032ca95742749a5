"""Brute-force reference implementations over baskets of the form `{user: {product: count}}`."""

from collections import defaultdict
from itertools import permutations


def brute_force_recommendations(baskets, k=10, exclude_owned=False):
    rows = []
    for user, user_basket in baskets.items():
        path_weights = defaultdict(list)
        excluded = user_basket.keys() if exclude_owned else set()
        for peer_basket in (basket for peer, basket in baskets.items() if peer != user):
            for shared_product in user_basket.keys() & peer_basket.keys():
                for product in peer_basket.keys() - {shared_product} - excluded:
                    path_weights[product].append(peer_basket[shared_product])
        top_k = sorted(
            path_weights, key=lambda product: (-sum(path_weights[product]), product)
        )[:k]
        for rank, product in enumerate(top_k, 1):
            rows.append(
                (
                    user,
                    product,
                    sum(path_weights[product]),
                    len(path_weights[product]),
                    rank,
                )
            )
    return rows


def jaccard_pairs(baskets):
    for user, peer in permutations(baskets, 2):
        intersection_size = len(baskets[user].keys() & baskets[peer].keys())
        union_size = len(baskets[user].keys() | baskets[peer].keys())
        if 10 * intersection_size >= union_size:
            yield user, peer, intersection_size, intersection_size / union_size
