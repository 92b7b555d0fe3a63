import math
import statistics
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstone.common import limits
from loadstone.operators.batch_tasks import Delivery
from loadstone.operators.generation import (
    generate_documents,
    generate_keys,
    with_synthetic_fields,
)
from loadstone.operators.request_generation import generate_requests
from loadstone.operators.term_index import get_top_terms
from loadstone.plans.synthetic import index_synthetic
from loadstone.queries import synthetic
from loadstone.schema import REQUEST_SCHEMA, TERM_FIELDS
from loadstone.sources.collection import Collection
from loadstone.sources.datasets import read_table
from loadstone.sources.field_specs import FieldSpec, read_field_specs, read_vocabulary
from tests.comparison import assert_same_rows, assert_proportion


@pytest.fixture(scope="module")
def specs(spark, data_dir):
    return read_field_specs(read_table(spark, data_dir, "conf_lines"))


@pytest.fixture(scope="module")
def vocabulary(spark, data_dir, specs):
    return read_vocabulary(read_table(spark, data_dir, "conf_lines"), specs)


@pytest.fixture(scope="module")
def dataset(spark, data_dir):
    return synthetic.generate_dataset(spark, data_dir).collect()


@pytest.fixture(scope="module")
def workload(spark, data_dir):
    return synthetic.generate_query_workload(spark, data_dir).toArrow().to_pylist()


def get_non_null_values(rows, field):
    return [row[field] for row in rows if row[field] is not None]


def assert_uniform(values, min_value, max_value):
    assert min_value <= min(values) and max(values) <= max_value
    standard_error = math.sqrt(
        ((max_value - min_value + 1) ** 2 - 1) / 12 / len(values)
    )
    assert (
        abs(statistics.fmean(values) - (min_value + max_value) / 2)
        <= 5 * standard_error
    )


@pytest.mark.parametrize(
    "line",
    [
        "a_i i:1:10:u",
        "a_i i:1:10:u:0:map:more",
        "a_i x:1:10:u:0",
        "a_i i:1:10:n:0",
        "a_i i:1:0:u:0",
        "a_i i:1:10:u:-1",
        "a_i i:1:10:u:101",
        "a_x i:1:10:u:0",
        "a_txt_en s:1:10:z:0",
        "a_i",
    ],
)
def test_malformed_specs_are_rejected(line):
    with pytest.raises(ValueError):
        FieldSpec.parse(line)


def test_first_valid_spec_per_field_is_used(lines_of):
    conf = lines_of(
        {
            "conf/fields.spec": [
                "# note",
                "a_i broken",
                "",
                " a_i i:1:5:u:10:map ",
                "a_i i:1:9:u:0",
            ]
        }
    )
    assert read_field_specs(conf, skip_malformed=True) == [FieldSpec("a_i", 5, 10)]
    with pytest.raises(ValueError):
        read_field_specs(conf)


def test_duplicate_key_bases_each_generate_keys_and_distinct_documents(spark, odd_dir):
    keys = [f"{base}{i}" for base in ("a", "a", "A", " é ", "") for i in range(10)]
    assert_same_rows(
        synthetic.generate_keys(spark, odd_dir).select("key"), [(key,) for key in keys]
    )
    documents = synthetic.generate_dataset(spark, odd_dir).collect()
    assert Counter(row.id for row in documents) == Counter(
        f"{key}_{i}" for key in keys for i in range(5)
    )
    assert len(set(documents)) == len(documents)
    assert {row.string1_s for row in documents} == {"#one", "two", "three"}


def test_key_buckets_are_uniform(spark, data_dir):
    assert_uniform(
        get_non_null_values(
            synthetic.generate_keys(spark, data_dir).collect(), "key_bucket"
        ),
        0,
        99,
    )


def test_documents_round_trip_through_files_and_are_independent_of_partitioning(
    spark, data_dir, specs, vocabulary, dataset, configure
):
    configure(
        {
            limits.ROWS_PER_TASK: "400",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "333",
        }
    )
    key_bases = read_table(spark, data_dir, "key_bases").repartition(5)
    assert_same_rows(
        generate_documents(generate_keys(key_bases, 10), 5, specs, vocabulary), dataset
    )
    reseeded_documents = generate_documents(
        generate_keys(key_bases, 1, seed=1), 1, specs, vocabulary, seed=1
    )
    assert not set(reseeded_documents.collect()) & set(dataset)


def test_fields_match_configured_null_rate_and_cardinality(dataset, specs):
    for spec in specs:
        values = get_non_null_values(dataset, spec.name)
        assert_proportion(len(dataset) - len(values), len(dataset), spec.null_pct / 100)
        if spec.possible_values < 10:
            assert len(set(values)) == spec.possible_values
            assert_proportion(
                values.count(values[0]), len(values), 1 / spec.possible_values
            )


def test_numbers_timestamps_and_strings_are_uniform(dataset, vocabulary):
    assert_uniform(get_non_null_values(dataset, "integer1_i"), 0, 99_999)
    assert_uniform(get_non_null_values(dataset, "long1_l"), -9_999_999, 9_999_999)
    assert_uniform(get_non_null_values(dataset, "random_bucket"), 0, 100)
    offsets = [
        ts - datetime(2013, 5, 8, 20, 36, 38)
        for ts in get_non_null_values(dataset, "timestamp1_tdt")
    ]
    assert_uniform(
        [offset / timedelta(seconds=1) for offset in offsets], -31_535_999, 31_535_999
    )
    assert_uniform(
        [vocabulary.index(word) for word in get_non_null_values(dataset, "string3_s")],
        0,
        999,
    )


def test_word_frequencies_follow_zipf_distribution(dataset, vocabulary):
    texts = [text.split(" ") for text in get_non_null_values(dataset, "text3_txt_en")]
    assert_uniform([len(words) for words in texts], 1, 80)
    counts = Counter(word for words in texts for word in words)
    harmonic = sum(1 / rank for rank in range(1, 30_001))
    for ranks in (range(1, 2), range(2, 3), range(3, 100), range(10_000, 30_001)):
        observed_count = sum(
            counts[word] for word in {vocabulary[rank - 1] for rank in ranks}
        )
        assert_proportion(
            observed_count, counts.total(), sum(1 / rank for rank in ranks) / harmonic
        )


def test_skewed_fields_follow_zipf_distribution(spark, data_dir, vocabulary):
    rows = synthetic.generate_skewed_fields(spark, data_dir).collect()
    base_time = datetime(2013, 5, 8, 20, 36, 38)
    harmonic = sum(1 / rank for rank in range(1, 30_001))
    for k in range(3):
        hot_values = {
            "skew_i": k,
            "skew_l": k,
            "skew_tdt": base_time + timedelta(seconds=k),
            "skew_s": vocabulary[k],
        }
        for field, value in hot_values.items():
            assert_proportion(
                get_non_null_values(rows, field).count(value),
                len(get_non_null_values(rows, field)),
                1 / (k + 1) / harmonic,
            )
    double_value_counts = Counter(get_non_null_values(rows, "skew_d"))
    assert_proportion(double_value_counts.total(), len(rows), 0.8)
    assert_proportion(
        max(double_value_counts.values()), double_value_counts.total(), 1 / harmonic
    )
    assert max(get_non_null_values(rows, "skew_i")) > 100


@pytest.mark.parametrize("cardinality", [50, 40_000])
def test_uniform_text_vocabulary_size_matches_spec_cardinality(
    spark, lines_of, cardinality
):
    specs = [FieldSpec.parse(f"flat_txt s:5:{cardinality}:u:0 200")]
    words = read_vocabulary(
        lines_of({"words.txt": [f"w{i}" for i in range(45_000)]}), specs
    )
    texts = with_synthetic_fields(spark.range(10_000), ["id"], specs, words)
    assert (
        texts.select(F.explode(F.split("flat_txt", " "))).distinct().count()
        == cardinality
    )


def test_generated_documents_conform_to_specs(spark, data_dir, specs):
    checks = {
        row.field: row
        for row in synthetic.generated_dataset_check(spark, data_dir).collect()
    }
    doc_count = 10 * read_table(spark, data_dir, "key_bases").dropna().count()
    for spec in specs:
        assert checks[spec.name].values_ok
        assert_proportion(
            round(checks[spec.name].null_pct * doc_count / 100),
            doc_count,
            spec.null_pct / 100,
        )


def test_multivalued_fields_omit_null_elements(spark, data_dir, vocabulary):
    rows = synthetic.generate_multivalued_field(spark, data_dir).collect()
    assert all(row.n_values == len(row.labels_ss) <= 20 for row in rows)
    assert abs(statistics.fmean(row.n_values for row in rows) - 8.4) <= 24 / math.sqrt(
        len(rows)
    )
    assert_uniform(
        [vocabulary.index(word) for row in rows for word in row.labels_ss], 0, 999
    )


def test_each_writer_sends_its_own_batches(spark, odd_dir, as_if_huge):
    rows = synthetic.synthetic_index_run(spark, odd_dir).collect()
    expected = [
        (f"{prefix}_{writer}_{i}", writer, i // 10)
        for prefix in ("a", "A", " é ", "")
        for writer in (1, 2, 3, 4)
        for i in range(12)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert (
        len(
            {
                (row.id.rpartition("_")[0], row.batch_no, row.indexed_at_tdt)
                for row in rows
            }
        )
        == 4 * 4 * 2
    )


def test_second_synthetic_run_upserts_documents(spark, frame, lines_of, tmp_path):
    def assert_csv_payload(request):
        assert (
            request.payload_format.content_type == "text/csv"
            and request.payload.endswith(",0\r\n")
        )

    conf = lines_of({"fields.spec": ["a_i i:1:1:u:0"]})
    collection = Collection.create(spark, str(tmp_path))
    for prefixes in ("ab", "bc"):
        delivery = Delivery(sender=assert_csv_payload, payload_format="csv")
        index_synthetic(
            frame(list(prefixes), "key_base string"), conf, collection, 1, 1, delivery
        )
    assert_same_rows(
        collection.read().select("id"), [("a_1_0",), ("b_1_0",), ("c_1_0",)]
    )


def test_requests_match_workload_distribution(workload):
    def assert_frequencies(column, key_fn, probabilities):
        counts = Counter(
            key_fn(item) for request in workload for item in request[column]
        )
        assert set(counts) == set(probabilities)
        for key, probability in probabilities.items():
            assert_proportion(counts[key], len(workload), probability)

    assert sorted(request["query_id"] for request in workload) == list(range(1, 50_001))
    assert_frequencies(
        "clauses",
        lambda clause: clause["field"],
        dict.fromkeys([*TERM_FIELDS, "boolean1_b"], 0.5),
    )
    filters = {
        "integer1_i range": 0.2,
        "integer2_i range": 0.1,
        "long1_l range": 0.05,
        "long2_l range": 0.025,
    }
    filters |= {
        "timestamp1_tdt hours": 3 / 14,
        "timestamp2_tdt hours": 0.05,
        "id missing": 0.005,
    }
    filters |= {"double1_d exists": 0.05, "double2_d exists": 0.04}
    assert_frequencies("filters", lambda item: f"{item['field']} {item['op']}", filters)
    assert_frequencies("fl", str, {"id": 0.3, "text3_txt_en": 0.3})
    assert_frequencies(
        "facet_fields", str, {"string1_s": 0.6, "string2_s": 0.3, "integer1_i": 0.15}
    )
    assert_frequencies(
        "sort_keys",
        lambda key: (*key.values(),),
        {("timestamp1_tdt", True): 0.4, ("integer1_i", False): 0.4},
    )
    assert_proportion(
        sum(request["page_rows"] == 20 for request in workload), len(workload), 0.2
    )
    assert_proportion(
        sum(request["page_start"] == 10 for request in workload), len(workload), 0.2
    )


def test_requests_sample_terms_and_ranges_from_collection(spark, data_dir, workload):
    documents = read_table(spark, data_dir, "indexed_docs")
    clauses = [
        clause
        for request in workload
        for clause in request["clauses"]
        if clause["field"] == "text3_txt_en"
    ]
    ranks = {
        row.term: row.term_rank
        for row in get_top_terms(documents, ["text3_txt_en"]).collect()
    }
    assert_uniform([ranks[clause["term"]] for clause in clauses], 1, 3000)
    assert_proportion(sum(clause["required"] for clause in clauses), len(clauses), 0.6)
    assert_proportion(len(get_non_null_values(clauses, "boost")), len(clauses), 0.5)
    assert_uniform(get_non_null_values(clauses, "boost"), 2, 101)

    max_long, min_ts, max_ts = documents.agg(
        F.max("long1_l"), F.min("timestamp1_tdt"), F.max("timestamp1_tdt")
    ).first()
    for item in (item for request in workload for item in request["filters"]):
        if item["field"] == "long1_l":
            assert 0 <= int(item["lo"]) <= int(item["hi"]) < max_long
        if item["op"] == "hours":
            assert (
                min_ts
                <= datetime.fromisoformat(item["lo"][:-1])
                <= datetime.fromisoformat(item["hi"][:-1])
                <= max_ts
            )


def test_requests_for_empty_collection_omit_sampled_terms_and_ranges(spark, empty_dir):
    requests = generate_requests(read_table(spark, empty_dir, "indexed_docs"), 500)
    assert (
        requests.schema.simpleString()
        == StructType.fromDDL(REQUEST_SCHEMA).simpleString()
    )
    rows = requests.collect()
    assert {clause.field for row in rows for clause in row.clauses} == {"boolean1_b"}
    assert {item.op for row in rows for item in row.filters} <= {"exists", "missing"}
