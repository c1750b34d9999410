"""Command-line interface for corpus jobs: read tables from a data directory, run one job, and write its result."""

import argparse

from pyspark.sql import SparkSession

from ledgerstar.llm import (
    alignment,
    chat,
    decontamination,
    language,
    manifest,
    near_duplicates,
    packing,
    quality,
    repeats,
    toxicity,
    warc,
)

JOBS = [
    language.document_languages,
    quality.document_quality,
    toxicity.document_toxicity,
    repeats.documents_without_repeated_lines,
    repeats.document_repeat_digests,
    near_duplicates.document_simhash_groups,
    near_duplicates.embedding_lattice_groups,
    decontamination.document_contamination,
    chat.formatted_conversations,
    warc.archived_pages,
    packing.packed_document_pieces,
    manifest.verified_documents,
    alignment.document_alignments,
]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="ledgerstar.llm", description="Run one corpus preparation job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(args.job.__name__)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
