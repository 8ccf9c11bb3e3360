"""Run one corpus query from the command line and write its result to a new Parquet folder."""

from __future__ import annotations

import argparse
import inspect

from cupel.llm import queries
from cupel.session import build_session


def main() -> None:
    queries_by_name = {
        name: func
        for name, func in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(func).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(prog="cupel.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output-path", required=True)
    args = parser.parse_args()
    result = queries_by_name[args.query](build_session(), args.data_dir)
    result.write.parquet(args.output_path)


if __name__ == "__main__":
    main()
