"""A small edge-case shop dataset. All rows, including the malformed CSV lines, are synthetic.

It contains nulls, duplicates, orphaned and extreme IDs, hot product, user and order keys, and many
ties. Timestamps fall on a 30-minute grid, so gaps of exactly 30 minutes and 24 hours are common.
"""

import random
from datetime import datetime, timedelta

USERS = [-(2**63), -5, 0, *range(1, 45), 2**40, 2**63 - 1]
PRODUCTS = [-(2**63), -3, 0, *range(1, 38), 2**41, 2**63 - 1]
STAPLE, TRADE_BUYER, GIANT_ORDER = 7, 9, 4

# Cover a month boundary, a week boundary with the start of DST in New York, and a later month.
_DAYS = [
    datetime(2025, 1, 31),
    datetime(2025, 3, 8),
    datetime(2025, 3, 9),
    datetime(2025, 4, 1),
]
_NAMES = [
    None,
    "",
    "Tea",
    "tea",
    " Tea ",
    'Big "X", Cookies',
    "A\\B",
    "Maté 特選",
    "𝔸",
    "￮",
]
_EVENTS = (
    ["view"] * 8
    + ["addtocart"] * 4
    + ["transaction"] * 3
    + ["View", "", 'a,"b" ', "event"]
)
_BAD_IDS = ["N/A", "-1", " 3", "1e1", "٣", "9" * 19, "", "007", '"4"', "+2"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    aisles = [(1, "fruit"), (2, "fruit"), (3, None), (4, 'tea, "fine" '), (5, "unused")]
    products = [
        (product_id, rng.choice(_NAMES), rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 99, None]))
        for product_id in PRODUCTS
        if product_id not in (13, 26)
    ]
    orders = [rng.order(order_id) for order_id in range(260) if order_id != GIANT_ORDER]
    orders.append((GIANT_ORDER, TRADE_BUYER, "prior", _DAYS[0]))
    order_lines = [rng.line(range(-2, 265)) for _ in range(420)]
    order_lines += [(GIANT_ORDER, product_id, 1, 0) for product_id in PRODUCTS]
    order_lines += [
        (order_id, product_id, 1, 1)
        for order_id in range(20, 42)
        for product_id in (1, 2, 3, 5, STAPLE)
    ]
    events = [(*rng.event(), rng.maybe(rng.time().date())) for _ in range(1500)]
    pages = ["landing", "view", "cart"] * 4 + ["Cart", None]
    requests = [
        (
            request_id,
            rng.maybe(rng.time()),
            rng.choice(pages),
            rng.user(),
            rng.product(),
        )
        for request_id in range(240)
    ]
    product_updates = [
        (product_id, rng.choice(_NAMES), rng.choice([1, 2, None]))
        for product_id in range(25, 45)
    ]
    new_order_ids = range(1000, 1100)
    return {
        "aisles": aisles,
        "products": products,
        "shop_orders": orders,
        "order_products": rng.with_repeats(order_lines),
        "shop_events": rng.with_repeats(events),
        "rec_requests": rng.with_repeats(requests),
        "aisles_csv": rng.delivered(
            [*aisles, (1, "berries"), (2, None), (1, "nuts")], True
        ),
        "products_csv": rng.delivered(
            [*products, *product_updates, (50, 'long, "' * 2000, 1)], True
        ),
        "orders_csv": rng.delivered(
            [rng.order(order_id) for order_id in new_order_ids]
        ),
        "order_products_csv": rng.delivered(
            [rng.line(new_order_ids) for _ in range(400)]
        ),
        "events_csv": rng.delivered([rng.event() for _ in range(600)]),
    }


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.04 else value

    def user(self):
        return self.maybe(TRADE_BUYER if self.random() < 0.3 else self.choice(USERS))

    def product(self):
        return self.maybe(STAPLE if self.random() < 0.3 else self.choice(PRODUCTS))

    def time(self):
        jitter = self.choice([0, 0, 0, 1, -1])
        return self.choice(_DAYS) + timedelta(
            minutes=30 * self.randrange(60), microseconds=jitter
        )

    def order(self, order_id):
        eval_set = self.choice(
            ["prior"] * 14 + ["train"] * 3 + ["test", "Prior", "prior ", None]
        )
        return order_id, self.user(), eval_set, self.maybe(self.time())

    def line(self, order_ids):
        return (
            self.maybe(self.choice(order_ids)),
            self.product(),
            1,
            self.maybe(self.randrange(2)),
        )

    def event(self):
        ts, user_id = self.maybe(self.time()), self.user()
        return ts, user_id, self.maybe(self.choice(_EVENTS)), self.product()

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows

    def delivered(self, rows, quoted=False):
        """Return the rows as lines of two CSV files, mixed with malformed copies.

        One file's header looks like a data row.
        """
        records = [
            [_format_csv_field(value, quoted) for value in row]
            for row in self.with_repeats(rows)
        ]
        lines = [",".join(record) for record in records]
        lines += [
            self._damaged(self.choice(records)) for _ in range(10 + len(rows) // 6)
        ]
        self.shuffle(lines)
        files = {"a.csv": ["id,name", *lines[::2]], "b.csv": ["1,1,1,1", *lines[1::2]]}
        return [
            (name, *line)
            for name, file_lines in files.items()
            for line in enumerate(file_lines, 1)
        ]

    def _damaged(self, fields):
        corrupted_fields = list(fields)
        corrupted_fields[self.randrange(len(fields))] = self.choice(_BAD_IDS)
        original_line = ",".join(fields)
        return self.choice(
            [
                "",
                " ",
                ",".join(fields[:-1]),
                ";".join(fields),
                f'{original_line},"open',
                f"{original_line},prior,order_id,event",
                f"#{original_line}",
                *[",".join(corrupted_fields)] * 4,
            ]
        )


def _format_csv_field(value, quoted: bool) -> str:
    text = "" if value is None else str(value)
    if quoted and ('"' in text or "," in text):
        return '"' + text.replace('"', '""') + '"'
    return text
