"""Input table definitions for a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelfit.plans.sizing import estimate_size_bytes
from funnelfit.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    ("doc_id",),
)
PAGES = InputTable(
    "pages", {"page_id": "bigint", "url": "string", "html": "string"}, ("page_id",)
)
BENCHMARK = InputTable(
    "benchmark", {"item_id": "bigint", "text": "string"}, ("item_id",)
)
EMBEDDINGS = InputTable(
    "embeddings", {"vec_id": "bigint", "embedding": "array<double>"}, ("vec_id",)
)

_MIN_PARTITION_BYTES = 2**20
_MAX_REPARTITION_FILE_BYTES = 128 * 2**20


def load_and_repartition(
    table: InputTable, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Load a table, repartitioning a single small file so it is not processed by just one task."""
    df = table.load(spark, data_dir)
    size_bytes = estimate_size_bytes(df)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_PARTITION_BYTES
    )
    if (
        n_partitions > 1
        and size_bytes <= _MAX_REPARTITION_FILE_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(n_partitions)
    return df


def fingerprint_table_files(
    table: InputTable, spark: SparkSession, data_dir: str
) -> int:
    """Hash the paths, sizes and modification times of a table's files without reading them."""
    files = spark.read.load(
        table.path_in(data_dir), "binaryFile", recursiveFileLookup=True
    )
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
