"""Apply one corpus operator to a corpus folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from musterbook.llm import queries
from musterbook.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.language_id,
        queries.toxicity_scores,
        queries.license_scan,
        queries.page_texts,
        queries.jaccard_groups,
        queries.substring_dedup,
        queries.bpe_round_trip,
        queries.packing_plan,
        queries.exact_top_k,
        queries.nearest_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="musterbook.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--corpus", required=True, help="folder of <name>.parquet tables"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
