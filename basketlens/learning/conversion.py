"""Predict whether an add-to-cart event converts to a purchase within one day."""

from pyspark.sql import DataFrame

from basketlens.functions.events import (
    INTERACTION_EVENTS,
    IS_INTERACTION,
    HAS_REQUIRED_FIELDS,
)
from basketlens.graph.counts import USER_PRODUCT
from basketlens.learning.classifier import fit_logistic, evaluate_holdout, save_model
from basketlens.operators.timelines import (
    flag_event_within_next_day,
    compute_prior_totals,
)
from basketlens.sources.scratch import materialize_with_metrics
from basketlens.sources.shop import Shop
from basketlens.sources.store import Store

HOLDOUT_DAYS = 28

_ACTIVITIES = {**INTERACTION_EVENTS, "line_count": "order_line"}

# Activity counts before the add-to-cart: per user and per user-product pair, all-time and same-day.
FEATURES = {
    f"log_{scope}_{count_col}{period}": f"log1p({scope}_{count_col}{period})"
    for scope in ("user", "pair")
    for count_col in _ACTIVITIES
    for period in ("", "_today")
}


def predict_conversions(shop: Shop, store: Store) -> DataFrame:
    """Return a label and a conversion probability for each distinct add-to-cart event.

    The last four weeks are held out from training. Features count only events and order lines
    timestamped strictly before the add-to-cart.
    """
    order_events = shop.order_lines.join(shop.orders, "order_id").selectExpr(
        "ordered_at AS ts", *USER_PRODUCT, "'order_line' AS event"
    )
    activity, metrics = materialize_with_metrics(
        shop.events.filter(IS_INTERACTION)
        .select(*order_events.columns)
        .union(order_events)
        .filter(HAS_REQUIRED_FIELDS)
        .selectExpr(
            "ts",
            *USER_PRODUCT,
            *(
                f"if(event = '{event}', 1, 0) AS {count_col}"
                for count_col, event in _ACTIVITIES.items()
            ),
        ),
        add="CAST(max(if(atc_count > 0, ts, NULL)) AS STRING)",
        count="count(*)",
    )
    pair_totals, user_totals = (
        compute_prior_totals(
            activity, keys, _ACTIVITIES, scope, "atc_count > 0", metrics["count"]
        )
        for scope, keys in (("pair", USER_PRODUCT), ("user", ["user_id"]))
    )
    transactions = activity.filter("trans_count > 0")
    is_holdout_sql = f"ts > try_cast('{metrics['add']}' AS TIMESTAMP_NTZ) - INTERVAL {HOLDOUT_DAYS} DAYS"
    examples = (
        flag_event_within_next_day(
            pair_totals, "ts", transactions, USER_PRODUCT, same_time=True
        )
        .join(user_totals, ["user_id", "ts"])
        .selectExpr(
            "*", f"{is_holdout_sql} AS held_out", "CAST(followed AS INT) AS label"
        )
    )
    model, scored = fit_logistic(examples, FEATURES)
    save_model(store, model, evaluate_holdout(scored), features=FEATURES)
    return scored.selectExpr(
        *USER_PRODUCT, "ts AS added_at", "held_out", "label", "probability"
    )
