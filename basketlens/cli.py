"""Command-line interface: `python -m basketlens <job> <paths>`. Use `--help` to list the jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from basketlens.graph.model import StoredGraph
from basketlens.jobs import (
    catalog,
    edges,
    end_to_end,
    purchase_merge,
    quarantine,
    refresh,
    relations,
    serving,
    similarity,
    training,
)
from basketlens.plans.listing import get_query_registry
from basketlens.session import build_session
from basketlens.sources.shop import Shop
from basketlens.sources.store import Store
from basketlens.streaming import browsing, carts, events, orders

STREAMS = {
    "event-counts": events.event_counts,
    "clean-log": events.clean_log,
    "interactions": events.interactions,
    "purchase-counts": orders.purchase_counts,
    "cart-lists": carts.current_cart_lists,
    "cart-answers": carts.cart_answers,
    "sessions": browsing.browse_sessions,
    "recently-viewed": browsing.recently_viewed,
    "trending": browsing.trending_products,
    "abandoned-carts": browsing.abandoned_carts,
}
QUERIES = get_query_registry()


def run_stream(
    spark: SparkSession,
    name: Literal[*STREAMS],
    tables: str,
    output: str,
    every: str = "",
) -> None:
    """Process new files into a stream's tables, once or on an interval (--every '5 minutes')."""
    STREAMS[name](Shop(spark, tables), Store(spark, output)).run(every)


def answer_carts(
    spark: SparkSession, tables: str, graph: str, output: str, every: str = ""
) -> None:
    """Serve new cart requests from a stored graph, once or on an interval (--every '1 minute')."""
    stored_graph = StoredGraph(Store(spark, graph))
    carts.cart_answers(Shop(spark, tables), Store(spark, output), stored_graph).run(
        every
    )


def run_query(
    spark: SparkSession, name: Literal[*QUERIES], tables: str, output: str
) -> None:
    """Run a named query on the shop's tables and publish the result under that name."""
    Store(spark, output).publish(name, QUERIES[name](spark, tables))


def show_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Print the first rows of a stored table."""
    return Store(spark, store).read(table)


def list_unused(spark: SparkSession, store: str) -> None:
    """Print the store directories that no current table references."""
    for directory in Store(spark, store).unused_folders():
        print(directory)


JOBS = {
    "validate": quarantine.validate_delivery,
    "relations": relations.build_relations,
    "count-events": relations.count_event_files,
    "load-catalog": catalog.load_catalog,
    "load-purchases": edges.load_purchases,
    "load-interactions": edges.load_interactions,
    "link-customers": similarity.link_customers,
    "build-graph": end_to_end.build_graph,
    "upsert-catalog": catalog.upsert_catalog,
    "upsert-interactions": edges.upsert_interactions,
    "merge-purchases": purchase_merge.merge_purchases,
    "refresh-links": similarity.refresh_links,
    "refresh-graph": refresh.refresh_graph,
    "refresh-landing": refresh.refresh_landing,
    "serve": serving.serve_requests,
    "publish-lists": serving.publish_lists,
    "landing": serving.look_up_landing,
    "page": serving.look_up_page,
    "delivery-to-landing": end_to_end.delivery_to_landing,
    "delivery-to-answers": end_to_end.delivery_to_answers,
    "stream": run_stream,
    "answer-carts": answer_carts,
    "train": training.train_model,
    "query": run_query,
    "show": show_table,
    "unused": list_unused,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Exit before starting Spark if the job is unknown or an argument is missing."""
    parser = argparse.ArgumentParser(prog="basketlens")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    arguments = vars(parser.parse_args(argv))
    name = arguments.pop("job")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("basketlens").setLevel(logging.INFO)
    result = JOBS[name](build_session(f"basketlens {name}"), **arguments)
    if isinstance(result, DataFrame):
        result.show(truncate=60)


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI argument per job parameter after `spark`. Those with defaults become options."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        name = parameter.name
        annotation = parameter.annotation
        default = parameter.default
        if default is not parameter.empty:
            parser.add_argument(f"--{name}", type=annotation, default=default)
        elif get_origin(annotation) is Literal:
            parser.add_argument(
                name, choices=get_args(annotation), metavar=name, help="%(choices)s"
            )
        elif get_origin(annotation) is Sequence:
            parser.add_argument(name, nargs="*")
        else:
            parser.add_argument(name, type=annotation)
