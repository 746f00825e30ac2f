"""Schemas and reader for corpus tables at ``<data_dir>/<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, ignoring any extra columns."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
