"""From raw documents to packed training sequences: filter by language, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last preserve
their input columns, regardless of column names. Every stage processes the full text without truncation and accepts an
empty table.

Line deduplication can mask near duplicates and benchmark contamination, so the two stages after it check both a
document's current text and the original text stored under its id in the data directory. Run the pipeline with

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA OUTPUT [--languages en de]
"""

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.conversions import pushdown_barrier
from ledgerstar.llm import decontamination, language, near_duplicates, packing, repeats
from ledgerstar.operators.publishing import (
    is_published,
    publish_table,
    read_table,
    create_scratch_folder,
    stored,
)

# The share of a document's words in the predicted language must exceed this threshold.
LANGUAGE_MAJORITY = 0.5
# Keep batches small: by the last stage executor heaps are at their limit, leaving little memory for Python workers.
TOKENIZED_BATCH_BYTES = 6 << 20


def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents with a majority of words in one of ``languages`` (default: any the model was trained on).

    Drops texts that are null or contain no letters, and overwrites ``lang`` with the prediction. The model is trained
    on documents with a ``lang`` label and classifies all documents by text alone. If none is labelled, only texts
    without letters are dropped. Duplicate rows get the same result. An untrained language raises ``ValueError``.
    """
    model = language.fit_language_model(docs)
    if unknown := set(languages or []) - set(model.languages):
        raise ValueError(
            f"no document is labelled {sorted(unknown)}, so these languages cannot be identified"
        )
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = language.identify_languages(
        docs.select(F.struct("*").alias("document"), "text"), model
    )
    scored_df = scored_df.select(
        "document",
        pushdown_barrier({name: F.col(name) for name in ("lang_pred", "score")}),
    )
    is_selected = (F.col("score") > LANGUAGE_MAJORITY) & F.col("lang_pred").isin(
        *(languages or model.languages)
    )
    labelled_doc = F.col("document").withField("lang", F.col("lang_pred"))
    return (
        scored_df.filter(is_selected)
        .select(labelled_doc.alias("labelled"))
        .select("labelled.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line chunks already seen in an earlier document or passage, and drop documents with no lines left.

    ``n_chars`` is recomputed. Rows with a null id or text pass through, and duplicate rows get the same result.
    """
    # Rename pass-through columns by position to avoid collisions with the count columns that the operator adds.
    aliases = {
        name: name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    }
    deduped_df = repeats.remove_repeated_line_chunks(
        docs.toDF(*aliases.values()).drop(aliases.get("n_chars", ""))
    )
    all_lines_removed = (F.col("n_removed_lines") > 0) & (
        F.col("n_removed_lines") == F.col("n_lines")
    )
    n_chars = F.length("text").cast("long")
    return deduped_df.filter(~all_lines_removed).select(
        *[
            (n_chars if name == "n_chars" else F.col(alias)).alias(name)
            for name, alias in aliases.items()
        ]
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group linked by a SimHash Hamming distance of at most 3.

    A document is dropped if its current or original text links it to a smaller id in ``docs``. Null and empty texts
    form one group, and texts that share an id are kept or dropped together. Rows with a null id are not grouped and
    are kept. Exact duplicates on id and text are reduced to one row.
    """
    original_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    groups_df = near_duplicates.simhash_groups(
        docs, shingle_words=3, max_distance=3, earlier_versions=original_df
    )
    status_df = groups_df.groupBy("doc_id", "text_hash").agg(
        F.every("kept").alias("kept"), F.count("*").alias("copies")
    )
    # Materialize only the keys to drop or deduplicate, so Spark can usually broadcast them and avoid shuffling text.
    affected_keys_df = stored(status_df.filter(~F.col("kept") | (F.col("copies") > 1)))
    dropped_ids_df = affected_keys_df.filter(~F.col("kept")).select("doc_id")
    duplicate_keys_df = affected_keys_df.filter("kept").select(
        F.struct("doc_id", "text_hash").alias("key")
    )

    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    key = F.struct(doc_id, F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    deduped_df = docs.select(
        doc_id, key.alias("key"), F.struct("*").alias("document")
    ).join(dropped_ids_df, "doc_id", "left_anti")
    if not duplicate_keys_df.isEmpty():
        deduped_df = deduped_df.join(duplicate_keys_df, "key", "left_anti").union(
            deduped_df.join(duplicate_keys_df, "key", "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduped_df.select("document.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose current or original text contains at least half of a benchmark item, in any order.

    Null texts are kept and duplicate rows get the same result. Rows with a null id are checked on their current text
    only. All rows that share an id are dropped if any original text with that id is contaminated.
    """
    benchmark_index = decontamination.index_benchmark(
        spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    original_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    leaked_ids_df = stored(
        decontamination.benchmark_matches(original_df, benchmark_index)
        .select("doc_id")
        .distinct()
    )
    clean_df = decontamination.remove_contaminated(docs, benchmark_index)
    return clean_df.join(
        leaked_ids_df, clean_df["doc_id"] == leaked_ids_df["doc_id"], "left_anti"
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its pieces, with their token ids, into sequences of 4,096 tokens.

    Null text is treated as empty, and long text is split into several pieces. Duplicate rows and rows with a null id
    are all packed. Pieces of equal length are ordered deterministically. Other input columns are dropped.
    """
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/{packing.TOKENIZER_FILE}"
    pieces_df = packing.tokenize_into_pieces(
        docs, tokenizer_path, word_by_word=True, batch_bytes=TOKENIZED_BATCH_BYTES
    )
    return packing.pack_pieces(pieces_df).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Run all stages on ``documents``, writing each result as a Parquet table, and return the packed pieces.

    Tables are written to ``output_dir``, which defaults to a scratch directory scoped to the application. An
    interrupted run resumes after the last stage completed in that directory.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    options = {keep_identified_languages: {"languages": languages}}
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        if not is_published(spark, f"{output_dir}/{name}"):
            publish_table(
                stage(spark, docs, sf_dir, **options.get(stage, {})),
                f"{output_dir}/{name}",
            )
        docs = read_table(spark, f"{output_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the padded sequences, reusing tables already published in the output directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir",
        help="folder for the table of each stage, and for the padded sequences",
    )
    parser.add_argument(
        "--languages",
        nargs="+",
        metavar="LANG",
        help="keep only documents in these languages",
    )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("corpus_pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    pieces_df = run(spark, args.data_dir, args.output_dir, args.languages)
    if not is_published(spark, f"{args.output_dir}/sequences"):
        publish_table(
            packing.assemble_sequences(pieces_df), f"{args.output_dir}/sequences"
        )


if __name__ == "__main__":
    main()
