"""Run a built-in corpus job with ``python -m tillhouse.llm JOB --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import jobs
from tillhouse.session import build_session

_JOBS = (
    jobs.page_texts,
    jobs.quality_verdicts,
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.document_fingerprints,
    jobs.near_duplicate_groups,
    jobs.repeated_passages,
    jobs.token_counts,
    jobs.token_round_trips,
    jobs.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    jobs_by_name = {job.__name__: job for job in _JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm",
        epilog="\n".join(
            f"{name}\n    {job.__doc__}" for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    jobs_by_name[options.job](spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
