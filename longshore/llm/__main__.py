"""Run one corpus job on a folder of Parquet tables, and save its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from longshore.llm import jobs
from longshore.plans.registry import get_module_jobs
from longshore.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m longshore.llm", description=__doc__
    )
    parser.add_argument("job", choices=get_module_jobs(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    result_df = get_module_jobs(jobs)[args.job](build_session(), args.data_dir)
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
