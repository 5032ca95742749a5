"""Run one report over a corpus: `python -m basketlens.llm <report> <corpus> <output>`."""

import argparse
import inspect

from basketlens.llm import reports
from basketlens.session import build_session

REPORTS = {
    name: function
    for name, function in inspect.getmembers(reports, inspect.isfunction)
    if function.__module__ == reports.__name__ and not name.startswith("_")
}


def main() -> None:
    parser = argparse.ArgumentParser(prog="basketlens.llm")
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("corpus", help="the folder of the tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    spark = build_session(f"basketlens {args.report}")
    REPORTS[args.report](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
