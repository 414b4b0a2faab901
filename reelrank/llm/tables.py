"""Schemas and reader for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.tables import get_table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, including any columns not in ``CORPUS_SCHEMAS``."""
    return spark.read.parquet(get_table_path(data_dir, name))
