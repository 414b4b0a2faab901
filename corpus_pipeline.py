"""Preprocess raw documents into token ids for training.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Stages
process texts of any length without truncation, accept nulls in any column, and return empty output
for empty input. All stages except the last preserve extra columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.bpe import BytePairCodec
from reelrank.llm.decontamination import drop_contaminated
from reelrank.llm.jobs import RANKS_FILE
from reelrank.llm.language import LanguageModel
from reelrank.llm.near_duplicates import drop_near_duplicates
from reelrank.llm.surrogates import replace_personal_data, get_session_key
from reelrank.llm.tables import read_corpus_table
from reelrank.llm.texts import configure_arrow_batch_size
from reelrank.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents in unknown languages.

    Null texts and texts with no letters are also dropped. If no document has a label, only those
    texts are dropped.
    """
    configure_arrow_batch_size(spark)
    predictions = LanguageModel.fit(docs).predict(
        docs.select("text", F.struct("*").alias("row"))
    )
    return predictions.filter(~F.col("rejected")).select("row.*")


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ``doc_id`` per group.

    Texts with no words and rows with a null id are never treated as duplicates.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a whole benchmark item or ten consecutive words from one.

    Null and empty texts are kept, and duplicate rows are treated identically.
    """
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the modified texts.

    No rows are dropped. Null, empty and PII-free texts are unchanged.
    """
    other_columns = F.struct("*").dropFields("text").alias("others")
    masked = replace_personal_data(
        docs.select("text", other_columns), get_session_key(spark)
    )
    is_changed = F.size("replacements") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("others.n_chars"))
    row = F.col("others").withField("text", F.col("text")).withField("n_chars", n_chars)
    return masked.select(*(row[name].alias(name) for name in docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed ``token_ids`` and a round-trip flag, treating null text as empty."""
    configure_arrow_batch_size(spark)
    encoded = BytePairCodec(spark, RANKS_FILE).encode(docs, round_trip=True)
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", is_lossless.alias("round_trip")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
