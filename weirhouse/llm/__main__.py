"""Run one corpus report over a folder of tables and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from weirhouse.llm import queries
from weirhouse.session import build_session

REPORTS = {
    report.__name__: report
    for report in (
        queries.license_scan,
        queries.personal_data,
        queries.benchmark_leaks,
        queries.url_verdicts,
        queries.near_duplicates,
        queries.toxicity_scores,
        queries.chat_texts,
        queries.token_digests,
        queries.nearest_neighbours,
        queries.repeated_passages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report given in ``argv``, which defaults to ``sys.argv[1:]``."""
    parser = ArgumentParser(prog="python -m weirhouse.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    REPORTS[args.report](
        build_session(f"weirhouse {args.report}"), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
