"""Schemas for the shop's source tables and the intermediate relations passed between jobs."""

AISLES = "category_id BIGINT, category_name STRING"
PRODUCTS = "product_id BIGINT, product_name STRING, category_id BIGINT"
ORDERS = "order_id BIGINT, user_id BIGINT, eval_set STRING, ordered_at TIMESTAMP_NTZ"
ORDER_LINES = "order_id BIGINT, product_id BIGINT, add_to_cart_order INT, reordered INT"
EVENTS = (
    "ts TIMESTAMP_NTZ, user_id BIGINT, event STRING, product_id BIGINT, log_day DATE"
)
REQUESTS = "request_id BIGINT, requested_at TIMESTAMP_NTZ, page STRING, user_id BIGINT, product_id BIGINT"
ARCHIVED_LINES = "file_name STRING, line_no BIGINT, line STRING"

PURCHASE_RELATION = (
    "user_id BIGINT, product_id BIGINT, total_order BIGINT, reorder_count BIGINT"
)
EVENT_RELATION = "user_id BIGINT, product_id BIGINT, event STRING, event_count BIGINT"

TABLES = {
    "aisles": AISLES,
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_products": ORDER_LINES,
    "shop_events": EVENTS,
    "rec_requests": REQUESTS,
    "aisles_csv": ARCHIVED_LINES,
    "products_csv": ARCHIVED_LINES,
    "orders_csv": ARCHIVED_LINES,
    "order_products_csv": ARCHIVED_LINES,
    "events_csv": ARCHIVED_LINES,
}
