"""Run an operator on a corpus directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trackmill.llm import queries
from trackmill.llm.corpus import read_table
from trackmill.session import build_session


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in each document using a model trained on the labelled findings table."""
    return queries.build_secret_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "findings"),
    )


OPERATORS = {
    "line-dedup": queries.deduplicated_lines,
    "near-dedup": queries.near_duplicates,
    "decontamination": queries.benchmark_contamination,
    "quality": queries.quality_verdicts,
    "toxicity": queries.toxicity_scores,
    "likelihood": queries.likelihood_scores,
    "secrets": secrets,
    "licences": queries.document_licences,
    "packing": queries.packed_pieces,
    "archive": queries.archived_pages,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected operator."""
    parser = argparse.ArgumentParser(
        prog="python -m trackmill.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:17}{operator.__doc__}" for name, operator in OPERATORS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "operator", choices=OPERATORS, metavar="operator", help="one of those below"
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    options = (
        {"output": f"{args.output}/archives"} if args.operator == "archive" else {}
    )
    result = OPERATORS[args.operator](
        build_session(f"trackmill {args.operator}"), args.data_dir, **options
    )
    result.write.parquet(f"{args.output}/result")


if __name__ == "__main__":
    main()
