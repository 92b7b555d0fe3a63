from datetime import datetime, timedelta, timezone
from unittest import mock
from urllib.parse import unquote_plus

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadstone.functions import times, urls
from loadstone.functions.cells import parse_cell
from loadstone.functions.text import squeeze, tokens
from loadstone.functions.word_draws import zipf_indexes
from loadstone.operators.stages import (
    enforce_schema,
    run_stages,
    stamp_ingest_time,
    tag_with_source,
)
from tests.comparison import collect_rows


@pytest.fixture
def apply(frame):
    def evaluate(function, values, data_type="string"):
        df = frame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(function(F.col("x"))).collect()]

    return evaluate


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            {
                "-7": -7,
                "007": 7,
                "+7": None,
                " 7": None,
                "7.0": None,
                "2147483648": None,
                "": None,
            },
        ),
        (
            "double",
            {
                "-1.5E8": -1.5e8,
                "3": 3.0,
                "1.": None,
                "1e999": None,
                "NaN": None,
                "1d": None,
            },
        ),
        ("boolean", {"TRUE": True, "fAlse": False, "t": None, "1": None}),
        ("string", {" ": " ", "null": "null", "": None}),
        (
            "timestamp_ntz",
            {
                "2013-03-10T02:30:00.5Z": datetime(2013, 3, 10, 2, 30, 0, 500_000),
                "2013-02-29T00:00:00Z": None,
                "2013-01-01T23:59:60Z": None,
                "2013-01-01 00:00:00Z": None,
            },
        ),
    ],
)
def test_cells_are_parsed_strictly(apply, data_type, cases):
    assert apply(lambda col: parse_cell(col, data_type), cases) == list(cases.values())


def test_tokens_are_alphanumeric_sequences(apply):
    assert apply(tokens, ["L'Été_x-2 звемук🔎ゼ z", "?!", None]) == [
        ["l", "été", "x", "2", "звемук", "ゼ", "z"],
        [],
        None,
    ]


def test_only_ascii_whitespace_is_collapsed(apply):
    assert apply(squeeze, [" a\tb \v\f c\r\n  "]) == [" a b c   "]


def test_timestamp_functions_ignore_session_timezone_and_round_down(apply):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 7, 5999),
        datetime(1969, 12, 31, 23, 59, 58, 1),
    ]
    buckets = apply(lambda ts: times.bucket_start(ts, 5), timestamps, "timestamp_ntz")
    assert buckets == [
        datetime(2024, 3, 10, 2, 30, 5),
        datetime(1969, 12, 31, 23, 59, 55),
    ]
    assert apply(times.iso_text, timestamps, "timestamp_ntz") == [
        "2024-03-10T02:30:07.005Z",
        "1969-12-31T23:59:58.000Z",
    ]
    assert (
        apply(
            lambda ts: times.from_epoch_micros(times.epoch_micros(ts)),
            timestamps,
            "timestamp_ntz",
        )
        == timestamps
    )


def test_duration_parsing():
    assert [times.duration_seconds(text) for text in ("5s", "15m", "2d")] == [
        5,
        900,
        172_800,
    ]
    with pytest.raises(ValueError):
        times.duration_seconds("m")


def test_url_decoding_tolerates_malformed_escapes(apply):
    texts = ["a+b%2B", "100%", "%4", "%zz%41", "%2541", "%ff%C3%A9", "%E2%82", "é%-1"]
    assert apply(urls.decode_leniently, texts) == [unquote_plus(text) for text in texts]


def test_unsafe_characters_are_escaped_once(apply):
    assert apply(urls.escape_unsafe, ['<>"{}\\^~#|%7C']) == [
        "%3C%3E%22%7B%7D%5C%5E%7E%23%7C%7C"
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 1000, 30_000])
def test_zipf_indexes_match_exact_inverse_cdf(size):
    uniform = np.append(np.random.default_rng(1).random(200_000), [0.0, 1 - 2**-53])
    cumulative = np.cumsum(1 / np.arange(1, size + 1))
    expected = np.minimum(
        np.searchsorted(cumulative, uniform * cumulative[-1], side="right"), size - 1
    )
    assert np.array_equal(zipf_indexes(uniform, size), expected)


def test_stages_run_in_order_and_cast_added_fields(frame):
    def add_fields(documents):
        values = {
            "n_i": "12",
            "bad_i": "x",
            "size_d": 2,
            "one_ss": "a",
            "count_s": 3,
            "other": 1,
        }
        return documents.withColumns(
            {name: F.lit(value) for name, value in values.items()}
        )

    ingest_time = datetime(2024, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    stages = [
        tag_with_source,
        add_fields,
        enforce_schema,
        lambda documents: stamp_ingest_time(documents, ingest_time),
    ]
    result = run_stages(frame([("a",)], "id string"), stages)
    assert collect_rows(result) == [
        ("a_perf", "perf", 12, None, 2.0, ("a",), "3", 1, datetime(2024, 1, 1, 10))
    ]
    assert dict(result.dtypes)["size_d"] == "double"


def test_column_function_avoids_py4j_reflection_calls(spark):
    client = spark._jvm._gateway_client
    column = F.abs(F.lit(-2))
    with mock.patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_spy:
        nested_abs = F.abs(column)
    assert not [
        call for call in send_spy.call_args_list if call.args[0].startswith("r\n")
    ]
    assert spark.range(1).select(nested_abs).first()[0] == 2
