"""Runs one corpus job: ``python -m wardstar.llm JOB --source FOLDER --output FOLDER``."""

import argparse

from wardstar.llm import jobs
from wardstar.session import build_session

JOBS = (
    jobs.source_mix,
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.exact_duplicates,
    jobs.benchmark_contamination,
    jobs.language_model_scores,
    jobs.deduplicated_lines,
    jobs.license_mentions,
    jobs.near_duplicates,
    jobs.document_tokens,
)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="wardstar.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--source", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
