"""Run a built-in corpus job on the tables in a data directory."""

import argparse
import inspect
from collections.abc import Sequence

from docferry.llm import jobs
from docferry.session import build_session

JOBS = (
    jobs.page_texts,
    jobs.document_languages,
    jobs.quality_verdicts,
    jobs.toxicity_scores,
    jobs.text_duplicates,
    jobs.embedding_duplicates,
    jobs.personal_data_report,
    jobs.source_mix,
    jobs.token_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m docferry.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
    args = parser.parse_args(argv)
    df = args.job(build_session(), args.data_dir)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(50, truncate=100)


if __name__ == "__main__":
    main()
