"""Feed validation: load valid lines into typed tables and quarantine invalid ones with a reason."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basketlens.operators.parallel import union_all
from basketlens.session import run_concurrently
from basketlens.sources import feeds
from basketlens.sources.delivery import Delivery
from basketlens.sources.scratch import materialize
from basketlens.sources.store import Replace, Store

_IS_VALID_LINE = "line_no > 1 AND reason IS NULL"
_IS_INVALID_LINE = "line_no > 1 AND reason IS NOT NULL"


def validate_delivery(spark: SparkSession, delivery: str, output: str) -> Store:
    """Validate a delivery, routing each data line to its feed's typed table or to `quarantine`."""
    source = Delivery(spark, delivery)
    store = Store(spark, output)
    validate_lines(store, {feed: source.numbered_lines(feed) for feed in feeds.ALL})
    return store


def validate_lines(store: Store, lines_by_feed: Mapping[feeds.Feed, DataFrame]) -> None:
    """Validate numbered lines and commit the typed tables, `quarantine` and `line_counts`.

    In `line_counts`, each file's header, valid and invalid line counts sum to `lines_read`.
    """
    parse_tasks = [
        partial(materialize, feed.parse(df)) for feed, df in lines_by_feed.items()
    ]
    parsed_by_feed = dict(
        zip(lines_by_feed, run_concurrently(store.spark, parse_tasks))
    )
    validation_results = union_all(
        df.selectExpr(
            f"'{feed.archive_table}' AS feed", "file_name", "line_no", "line", "reason"
        )
        for feed, df in parsed_by_feed.items()
    )
    line_counts = validation_results.groupBy("feed", "file_name").agg(
        expr("count(*) AS lines_read"),
        expr("count_if(line_no = 1) AS header_lines"),
        expr(f"count_if({_IS_VALID_LINE}) AS good_lines"),
        expr(f"count_if({_IS_INVALID_LINE}) AS bad_lines"),
    )
    tables = {
        feed.name: df.filter(_IS_VALID_LINE).drop("line", "reason")
        for feed, df in parsed_by_feed.items()
    }
    tables |= {
        "quarantine": validation_results.filter(_IS_INVALID_LINE),
        "line_counts": line_counts,
    }
    store.commit({name: Replace(df) for name, df in tables.items()})
