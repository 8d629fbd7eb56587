"""Run a corpus operator from the command line.

python -m patronlens.llm [--conf NAME=VALUE] <plan> <corpus> <output>
"""

import argparse
from collections.abc import Sequence

from patronlens.llm import plans
from patronlens.session import build_session

PLANS = (
    plans.document_languages,
    plans.jaccard_components,
    plans.benchmark_leaks,
    plans.secret_spans,
    plans.deduplicated_lines,
    plans.nearest_vectors,
    plans.document_quality,
    plans.document_toxicity,
    plans.packed_sequences,
    plans.shuffled_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected plan on a corpus directory and write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        "patronlens.llm", description="Apply an operator to a corpus."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=setting,
        metavar="NAME=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for plan in PLANS:
        summary = plan.__doc__.partition("\n")[0]
        subparser = subparsers.add_parser(
            plan.__name__, help=summary, description=plan.__doc__
        )
        subparser.add_argument(
            "corpus", help="the folder of the corpus's Parquet tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(plan=plan)

    args = parser.parse_args(argv)
    spark = build_session(settings=dict(args.conf))
    args.plan(spark, args.corpus).write.parquet(args.output)


def setting(text: str) -> tuple[str, str]:
    """Parse `NAME=VALUE` into a (name, value) tuple."""
    name, value = text.split("=", 1)
    return name, value


if __name__ == "__main__":
    main()
