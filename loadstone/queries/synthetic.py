"""Queries that generate synthetic documents and search requests using the default seed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.common.rows import spread
from loadstone.common.scratch import materialize, create_scratch_folder
from loadstone.operators import generation
from loadstone.operators.documents import parse_documents
from loadstone.operators.profiling import check_against_specs
from loadstone.operators.request_generation import generate_requests
from loadstone.plans.synthetic import (
    KEYS_PER_BASE,
    index_synthetic,
    write_dataset,
    write_lookalike,
)
from loadstone.schema import DOCUMENT_FIELDS, INGEST_TIME_FIELD
from loadstone.sources.collection import Collection
from loadstone.sources.datasets import read_table
from loadstone.sources.field_specs import FieldSpec, read_field_specs, read_vocabulary
from loadstone.sources.table import Table

LABELS_SPEC = "labels_ss s:10:1000:u:20"
SKEWED_SPECS = (
    "skew_i i:1:100:z:10",
    "skew_l l:1:100:z:0",
    "skew_d d:1:6:z:20",
    "skew_tdt l:1:100:z:0",
    "skew_s s:10:100:z:0",
    "flat_txt_en s:5:50:u:0 20",
)
WORKLOAD_SIZE = 50_000


def generate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ten keys per key base and assign each to one of 100 buckets at random."""
    return generation.generate_keys(
        read_table(spark, data_dir, "key_bases"), KEYS_PER_BASE
    ).drop("key_seed")


def generate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 50 synthetic documents per key base to TSV files, and parse them back into typed columns."""
    key_bases = read_table(spark, data_dir, "key_bases")
    conf_lines = read_table(spark, data_dir, "conf_lines")
    lines = write_dataset(
        key_bases, conf_lines, f"{create_scratch_folder(spark)}/documents"
    )
    return parse_documents(lines).select(
        "id", *DOCUMENT_FIELDS, F.col("random_bucket").cast("int")
    )


def generated_dataset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one document per key and validate against the field specs, as a smoke test before a long run."""
    conf_lines = read_table(spark, data_dir, "conf_lines")
    specs = read_field_specs(conf_lines)
    keys = generation.generate_keys(
        read_table(spark, data_dir, "key_bases"), KEYS_PER_BASE
    )
    documents = generation.generate_documents(
        keys, 1, specs, read_vocabulary(conf_lines, specs)
    )
    return check_against_specs(materialize(documents), specs)


def synthetic_index_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index synthetic documents into a collection, with four writers per distinct key base sending twelve each."""
    collection = Collection.create(spark, create_scratch_folder(spark))
    index_synthetic(
        read_table(spark, data_dir, "key_bases"),
        read_table(spark, data_dir, "conf_lines"),
        collection,
    )
    fields = ["integer2_i", "string1_s", "text1_txt_en"]
    return collection.read().select(
        "id", "writer_no", "batch_no", *fields, INGEST_TIME_FIELD
    )


def _generate_fields(
    spark: SparkSession, data_dir: str, spec_lines: Sequence[str]
) -> DataFrame:
    specs = [FieldSpec.parse(line) for line in spec_lines]
    vocabulary = read_vocabulary(read_table(spark, data_dir, "conf_lines"), specs)
    doc_ids = read_table(spark, data_dir, "indexed_docs").select("id")
    return generation.with_synthetic_fields(doc_ids, ["id"], specs, vocabulary)


def generate_multivalued_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an array of up to 20 random labels per document from a 1000-word vocabulary."""
    return _generate_fields(spark, data_dir, [LABELS_SPEC]).withColumn(
        "n_values", F.size("labels_ss")
    )


def generate_skewed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate skewed numeric, timestamp and string fields for each document, plus text from a 50-word vocabulary."""
    return _generate_fields(spark, data_dir, SKEWED_SPECS)


def generate_query_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and store 50,000 search requests sampled from the collection's top terms and value ranges."""
    requests_table = Table(spark, create_scratch_folder(spark))
    requests_table.replace(
        generate_requests(
            spread(read_table(spark, data_dir, "indexed_docs")), WORKLOAD_SIZE
        )
    )
    return requests_table.read()


def generate_lookalike_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a dataset twice the size of ``indexed_docs`` with the same value, length and word distributions."""
    documents = read_table(spark, data_dir, "indexed_docs")
    output_table = Table(spark, create_scratch_folder(spark))
    write_lookalike(
        spread(documents).select(*DOCUMENT_FIELDS), output_table, 2 * documents.count()
    )
    return output_table.read()
