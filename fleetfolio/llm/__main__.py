"""Command-line entry point for the corpus plans: `python -m fleetfolio.llm PLAN DATA_DIR OUTPUT`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from fleetfolio.llm import plans
from fleetfolio.session import build_session

PLANS = (
    plans.page_texts,
    plans.quality_verdicts,
    plans.toxicity_scores,
    plans.secret_findings,
    plans.language_model_scores,
    plans.deduplicated_lines,
    plans.near_duplicate_classes,
    plans.repeated_passages,
    plans.benchmark_contamination,
    plans.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "fleetfolio.llm",
        description="Spark jobs that prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__, help=plan.__doc__, description=plan.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder that holds the corpus tables as NAME.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    args.plan(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
