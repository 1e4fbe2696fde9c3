"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, redact, encode.

Every stage takes the Spark session, the previous stage's output and the input table directory.
All but the last preserve their input columns, whatever their names. The first stage drops null and
empty texts and the second drops duplicate rows, though every stage handles them as documented by
its operator. Nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from funnelfit.llm import decontamination, pieces, quality_rules, secret_scan, simhash
from funnelfit.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    fingerprint_table_files,
    load_and_repartition,
)
from funnelfit.plans.staging import materialize
from funnelfit.session import build_session
from funnelfit.sources.results import create_result_df
from funnelfit.sources.store import StoredTable


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule.

    Null and empty texts fail the length rule. Long texts are evaluated without truncation,
    thresholds are inclusive, and duplicate rows get the same result.
    """
    return quality_rules.filter_by_rules(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates.

    Null and empty texts form one group, and long texts are hashed without truncation. When rows
    tie on id, as duplicate rows do, exactly one is kept.
    """
    return simhash.drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage or an entire short benchmark item.

    Null and empty texts are kept, and long texts are searched without truncation. A match at the
    maximum edit distance counts as contamination, and duplicate rows get the same result.
    """
    return decontamination.drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``.

    Plain numbers, digests, and null or empty texts are unchanged. Long texts are scanned without
    truncation, overlapping matches share one placeholder, and duplicate rows are each redacted.
    """
    return secret_scan.redact_secrets(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's EOS-terminated token ids, byte offsets and decoded-text SHA-256.

    A null or empty text yields only the EOS id, and long texts are encoded without truncation.
    Tied merges are applied leftmost first, and duplicate rows are each encoded.
    """
    return pieces.encode(docs, pieces.load_model(spark), decoded=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "offsets",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate_documents),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet."""
    docs = load_and_repartition(DOCUMENTS, spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def build_corpus(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Write each stage's result under ``output``, plus a ``report`` of row counts per stage.

    A rerun skips stages already completed for the same input files, so an interrupted job loses at
    most one stage. Use a new output directory after changing a stage's code or the tokenizer.
    """
    docs = load_and_repartition(DOCUMENTS, spark, tables)
    stage_counts = []
    inputs = [
        fingerprint_table_files(table, spark, tables)
        for table in (DOCUMENTS, BENCHMARK)
    ]
    for name, stage in STAGES:
        stage_table = StoredTable(spark, f"{output}/{name}")
        if stage_table.note != {"inputs": inputs}:
            stage_table.replace(stage(spark, docs, tables), {"inputs": inputs})
        input_count = docs.count()
        docs = stage_table.read()
        inputs = stage_table.live_paths()
        stage_counts.append(
            {
                "place": len(stage_counts),
                "stage": name,
                "given": input_count,
                "kept": docs.count(),
            }
        )
    report_df = create_result_df(
        spark, stage_counts, "place int, stage string, given bigint, kept bigint"
    )
    return StoredTable(spark, f"{output}/report").replace(report_df.coalesce(1)).read()


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="folder for each stage's table")
    args = parser.parse_args()
    build_corpus(build_session(), args.tables, args.output).sort("place").show(
        truncate=False
    )


if __name__ == "__main__":
    main()
