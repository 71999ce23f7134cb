"""Run one corpus query by name and save its result: ``python -m fleetledger.llm NAME DATA_DIR OUT_DIR``."""

import argparse

from fleetledger.llm.queries import QUERIES
from fleetledger.session import build_session

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="python -m fleetledger.llm", description="Run one corpus query."
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("data_dir", help="folder of the corpus tables")
    parser.add_argument("out_dir", help="new Parquet folder for the result")
    arguments = parser.parse_args()
    QUERIES[arguments.name](build_session(), arguments.data_dir).write.parquet(
        arguments.out_dir
    )
