"""Jobs that generate synthetic documents, either as files to load later or directly into a collection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.common.rows import repeat_rows
from loadstone.common.scratch import scratch_scope
from loadstone.functions.numbers import floor_div
from loadstone.operators import lookalike
from loadstone.operators.batch_tasks import Delivery
from loadstone.operators.delivery import deliver_documents
from loadstone.operators.generation import (
    generate_documents,
    generate_keys,
    with_synthetic_fields,
)
from loadstone.operators.sampling import Sampler
from loadstone.plans import maintenance
from loadstone.plans.document_files import export_documents
from loadstone.schema import (
    DEFAULT_SEED,
    INGEST_TIME_FIELD,
    ARRAY_SUFFIX,
    get_type_suffix,
)
from loadstone.sources.collection import Collection
from loadstone.sources.field_specs import read_field_specs, read_vocabulary
from loadstone.sources.table import Table

KEYS_PER_BASE = 10
DOCS_PER_KEY = 5
WRITERS_PER_PREFIX = 4
DOCS_PER_WRITER = 12


def write_dataset(
    key_bases: DataFrame,
    conf: DataFrame,
    folder: str,
    keys_per_base: int = KEYS_PER_BASE,
    docs_per_key: int = DOCS_PER_KEY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate keys per key base and documents per key, write the documents to files, and return the lines.

    Field definitions come from ``fields.spec`` in ``conf`` and the vocabulary from ``words.txt``.
    """
    specs = read_field_specs(conf)
    keys = generate_keys(key_bases, keys_per_base, seed)
    documents = generate_documents(
        keys, docs_per_key, specs, read_vocabulary(conf, specs, seed), seed
    )
    return export_documents(documents, folder)


def _plan_document_batches(
    prefixes: DataFrame, writers: int, docs_per_writer: int, batch_size: int
) -> DataFrame:
    """Return ``id``, ``writer``, ``batch`` and ``doc_no``, keeping each batch's rows contiguous and ordered."""
    batches_per_writer = -(-docs_per_writer // batch_size)
    distinct_prefixes = prefixes.select("key_base").dropna().distinct()
    batches = repeat_rows(
        distinct_prefixes, writers * batches_per_writer, "task", weight=batch_size
    ).select(
        "key_base",
        (F.col("task") % writers + 1).cast("int").alias("writer"),
        floor_div(F.col("task"), writers).alias("batch"),
    )
    batch_start = F.col("batch") * batch_size
    doc_numbers = F.sequence(
        batch_start, F.least(batch_start + batch_size, F.lit(docs_per_writer)) - 1
    )
    documents = batches.withColumn("doc_no", F.explode(doc_numbers))
    return documents.withColumn("id", F.concat_ws("_", "key_base", "writer", "doc_no"))


def index_synthetic(
    prefixes: DataFrame,
    conf: DataFrame,
    collection: Collection,
    writers: int = WRITERS_PER_PREFIX,
    docs_per_writer: int = DOCS_PER_WRITER,
    delivery: Delivery = Delivery(batch_size=10),
    seed: int = DEFAULT_SEED,
) -> None:
    """Generate documents and upsert them into a collection by id in a single commit.

    For each distinct ``key_base`` in ``prefixes``, every writer sends the documents
    ``<prefix>_<writer>_0``, ``<prefix>_<writer>_1`` and so on in its own batches. Batches are
    generated independently, so even a single prefix is parallelised across the whole cluster.
    """
    specs = read_field_specs(conf)
    fields = [spec.name for spec in specs]
    batch_plan = _plan_document_batches(
        prefixes, writers, docs_per_writer, delivery.batch_size
    )
    documents = with_synthetic_fields(
        batch_plan, ["id"], specs, read_vocabulary(conf, specs, seed), seed
    )
    delivery_results = deliver_documents(
        documents,
        delivery,
        fields=["id", *fields],
        keep=["id", "writer", "batch", *fields],
        opens_batch=F.col("doc_no") % delivery.batch_size == 0,
    )
    lineage_cols = F.col("writer").alias("writer_no"), F.col("batch").cast("int").alias(
        "batch_no"
    )
    indexed = delivery_results.where(F.col("outcome") == "indexed").select(
        "id", *lineage_cols, *fields, INGEST_TIME_FIELD
    )
    if collection.partitions():
        maintenance.merge(collection, indexed)
    else:
        collection.store(indexed)


@scratch_scope()
def write_lookalike(
    documents: DataFrame, output: Table, count: int, seed: int = DEFAULT_SEED
) -> None:
    """Overwrite ``output`` with ``count`` documents sampled from the value frequencies of the non-array fields."""
    field_types = {
        name: dtype
        for name, dtype in documents.dtypes
        if get_type_suffix(name) not in (None, ARRAY_SUFFIX)
    }
    if count > 0 and documents.isEmpty() or not field_types:
        raise ValueError("there are no documents or no fields to look like")
    sampler = Sampler.of(
        lookalike.compute_value_frequencies(documents.select(*field_types))
    )
    output.replace(
        lookalike.generate_lookalike_documents(sampler, field_types, count, seed)
    )
