"""Turn raw documents into packed training sequences.

The pipeline filters by language, removes exact duplicates and then near-duplicates, redacts secrets, and finally
tokenises and packs the text. Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input
columns, and an empty input produces an empty result.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.common.rows import spread
from loadstone.common.scratch import create_scratch_folder, scratch_scope
from loadstone.llm import (
    bpe,
    exact_dedup,
    language_id,
    near_dedup,
    packing,
    secret_scan,
)
from loadstone.llm.queries import (
    BYTE_TOKENIZER,
    MULTILINGUAL_PIECES,
    SEPARATOR_ID,
    get_vocabulary_path,
)
from loadstone.llm.tasks import configure_arrow_batch_size
from loadstone.session import build_session
from loadstone.sources.datasets import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the ``lang`` labels and drop documents that don't clearly match one of them.

    Texts that are null, contain no letters or are in another language are dropped. ``lang`` may be null. If it is
    null for every document, no model can be trained and every text containing a letter is kept.
    """
    configure_arrow_batch_size(spark)
    docs = spread(docs)
    models = language_id.train(
        docs, language_id.read_vocabulary(get_vocabulary_path(MULTILINGUAL_PIECES))
    )
    return (
        language_id.filter_by_language(docs, models)
        if models.languages
        else docs.where(F.col("text").rlike(r"\pL"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the row with the smallest id."""
    configure_arrow_batch_size(spark)
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the smallest id in each cluster."""
    configure_arrow_batch_size(spark)
    return near_dedup.drop_near_duplicates(spread(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and adjust ``n_chars`` by the change in length. No rows are dropped."""
    configure_arrow_batch_size(spark)
    if "n_chars" not in docs.columns:
        return secret_scan.redact_secrets(docs)
    n_chars = F.col("n_chars")
    text_length = F.zeroifnull(F.length("text"))
    redacted_df = secret_scan.redact_secrets(
        docs.withColumn("n_chars", n_chars - text_length)
    )
    return redacted_df.withColumn("n_chars", n_chars + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids`` and its position in a 1024-token sequence."""
    configure_arrow_batch_size(spark)
    tokenizer = bpe.Tokenizer(get_vocabulary_path(BYTE_TOKENIZER))
    return packing.pack(
        packing.tokenize_and_chunk(spread(docs), tokenizer, SEPARATOR_ID)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(build_session(), arguments.tables)).write.parquet(
        arguments.output
    )
