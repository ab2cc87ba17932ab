"""Run a corpus job with its production settings, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from innkeep.llm import queries
from innkeep.session import build_session

JOBS = (
    queries.similar_documents,
    queries.document_languages,
    queries.personal_data,
    queries.document_shards,
    queries.source_mix,
    queries.document_quality,
    queries.nearest_vectors,
    queries.similar_vectors,
    queries.sampled_pieces,
    queries.token_index,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="innkeep.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.set_defaults(job=job)
        job_parser.add_argument("folder", help="folder with the corpus tables")
        job_parser.add_argument("output", help="new folder for the result")
        for name in list(inspect.signature(job).parameters)[2:]:
            job_parser.add_argument(
                f"--{name.replace('_', '-')}", required=name == "target"
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    job(build_session(), **options).write.parquet(output)


if __name__ == "__main__":
    main()
