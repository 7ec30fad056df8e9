"""Run one corpus query on a folder of tables: ``python -m skyledger.llm NAME --data-dir DIR --save DIR``."""

import argparse

from skyledger.llm import queries
from skyledger.session import build_session


def main() -> None:
    """Run the query named on the command line and write its full result as Parquet."""
    queries_by_name = {query.__name__: query for query in queries.ALL}
    parser = argparse.ArgumentParser(prog="skyledger.llm", description=queries.__doc__)
    parser.add_argument("name", choices=list(queries_by_name))
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents, pages or embeddings as NAME.parquet",
    )
    parser.add_argument("--save", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; default: that of spark-submit"
    )
    args = parser.parse_args()
    queries_by_name[args.name](build_session(args.master), args.data_dir).write.parquet(
        args.save
    )


if __name__ == "__main__":
    main()
