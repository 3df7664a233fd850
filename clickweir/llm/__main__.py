"""Run one corpus plan over a folder of stored tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from clickweir.llm.plans import PLANS
from clickweir.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickweir.llm", description=__doc__)
    parser.add_argument("plan", choices=PLANS, metavar="PLAN", help=", ".join(PLANS))
    parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args(argv)
    PLANS[options.plan](build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
