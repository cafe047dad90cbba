"""Run one corpus query over a data folder and write its result as Parquet."""

import argparse

from chatlens import build_session
from chatlens.llm.queries import QUERIES

if __name__ == "__main__":
    by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m chatlens.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:25}{query.__doc__}" for name, query in by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=by_name, metavar="query", help="one of those listed below"
    )
    parser.add_argument("data", help="the folder that holds the tables")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args()
    by_name[options.query](build_session(), options.data).write.parquet(options.output)
