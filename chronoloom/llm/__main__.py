"""Run a corpus query on a folder of tables, write its result, and print the row count as JSON."""

import json
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence
from inspect import getdoc

from pyspark.sql import SparkSession

from chronoloom.catalog import get_module_queries
from chronoloom.session import build_session
from chronoloom.sources.tables import publish


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    queries = get_module_queries("chronoloom.llm.queries")
    parser = ArgumentParser(
        prog="chronoloom.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:24}{getdoc(query)}" for name, query in queries.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per corpus table"
    )
    parser.add_argument("--target", required=True, help="table to write")
    options = parser.parse_args(argv)
    result_df = queries[options.name](
        spark or build_session(f"chronoloom {options.name}"), options.data
    )
    print(json.dumps({"rows": publish(result_df, options.target).count()}))


if __name__ == "__main__":
    main()
