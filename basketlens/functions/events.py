"""Product interaction event types and related SQL predicates."""

# Maps each count column of an interaction edge to the event type it counts.
INTERACTION_EVENTS = {
    "view_count": "view",
    "atc_count": "addtocart",
    "trans_count": "transaction",
}

IS_INTERACTION = f"event IN {tuple(INTERACTION_EVENTS.values())}"

# All three fields must be non-null to place an event in a user's clickstream.
HAS_REQUIRED_FIELDS = (
    "ts IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL"
)
