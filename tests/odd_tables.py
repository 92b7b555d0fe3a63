"""Small tables full of edge cases. Every row is made up for the tests, the corrupted ones on purpose."""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadstone.schema import LINE_FIELDS

# Falls in the DST gap in New York, the time zone of the test session.
START_TIME = datetime(2024, 3, 10, 2, 30)

_VALID_CELLS = dict(
    zip(
        LINE_FIELDS,
        [
            "a",
            "1",
            "2",
            "-3",
            "4",
            "1.5",
            "-2.5E3",
            "0.25",
            "1e-3",
            "2013-03-10T02:30:00.5Z",
            "2012-01-01T00:00:00Z",
        ]
        + [
            "vemu",
            "tolik",
            "x",
            "true",
            "FALSE",
            "birun vemu",
            "two words",
            "sutak zadek",
            "7",
        ],
    )
)


def make_document_line(**overrides: str) -> str:
    """Return a TSV document line with valid defaults and the given field overrides."""
    return "\t".join({**_VALID_CELLS, **overrides}.values())


def make_line_rows(files: dict[str, list[str]], step: int = 1) -> list[dict]:
    """Return one row per line of each file; a ``step`` above 1 leaves gaps in the line numbers."""
    return [
        {"file_name": name, "line_no": 1 + index * step, "line": line}
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]


def make_request_log_line(
    params: str, core: str = "perf_shard1_replica1", hits: int = 3
) -> str:
    """Return the log line of a search request."""
    request = f"[{core}] webapp=/search path=/select params={{{params}}} hits={hits} status=0 QTime=1234"
    return f"2024-03-10 02:30:00,001 [web-1] INFO  search.core.Request  - {request}"


def _make_doc_lines() -> list[dict]:
    invalid_times = [
        "2013-02-30T00:00:00Z",
        "2013-01-01T24:00:00Z",
        "2013-01-01T00:00:00.1234Z",
        "2013-01-01T00:00:00",
    ]
    first_file_lines = [
        make_document_line(),
        make_document_line(),
        make_document_line(id="A", random_bucket="0"),
        make_document_line(
            id="b", timestamp1_tdt="2013-03-11T00:00:00Z", integer1_i="10"
        ),
        "",
        "only-an-id",
        make_document_line(id=""),
        make_document_line(id="surplus") + "\textra",
        make_document_line(
            id=" padded ",
            integer1_i=" 1",
            integer2_i="+2",
            long1_l="1.0",
            boolean1_b="yes",
        ),
        make_document_line(
            id="limits",
            integer1_i="2147483648",
            integer2_i="-2147483648",
            long1_l="9223372036854775807",
        ),
        make_document_line(
            id="reals",
            float1_f="1e39",
            float2_f="NaN",
            double1_d="Infinity",
            double2_d=".5",
        ),
        make_document_line(
            id="digits", integer1_i="١٢", integer2_i="007", long1_l="1 ", float1_f="1f"
        ),
        make_document_line(
            id='q"\\', string1_s="null", text1_txt_en='say "hi", \\n звемук 🔎'
        ),
        make_document_line(id="long", text3_txt_en="word " * 1200),
        make_document_line(id="old", timestamp1_tdt="1969-12-31T23:59:59.999Z"),
        *(
            make_document_line(id=f"time{i}", timestamp1_tdt=text)
            for i, text in enumerate(invalid_times)
        ),
    ]
    second_file_lines = [
        make_document_line(integer1_i=""),
        make_document_line(
            id="b", timestamp1_tdt="2012-03-11T00:00:00Z", integer1_i="11"
        ),
        make_document_line(id="b", timestamp1_tdt="", integer1_i="12"),
        make_document_line(id="d1", string1_s="replaced"),
        *(make_document_line(id="hot", integer2_i=str(i)) for i in range(12)),
    ]
    return make_line_rows(
        {
            "Z.tsv": first_file_lines,
            "a b.tsv": second_file_lines,
            "é.tsv": [make_document_line(id="A", long1_l="5")],
        }
    )


def _make_indexed_docs(rng: random.Random) -> list[dict]:
    texts = [
        None,
        "",
        "Vemu, BIRUN!",
        "birunx sutak",
        "tolik\ttolik\r\nsutak",
        ' "q", \\ é 🔎 ',
        "birun sutak vemu",
    ]
    texts += ["zadek " * 40 + "sutak", "#vemu_tolik ٣"]
    bodies = [
        None,
        "",
        "L'eau d’été, l eau; L'l'x 'l",
        "The running x-ray of Fiets",
        "birun zadek big a => b",
        "'’",
    ]
    times = [
        None,
        datetime(2013, 3, 10, 2, 30, 0, 999_999),
        datetime(2013, 1, 15),
        datetime(2013, 6, 1),
    ]
    times += [datetime(2013, 6, 1, 0, 0, 1), datetime(1969, 12, 31, 23, 59, 59, 5000)]
    times += [datetime(2010, 1, 1) + timedelta(days=70 * i) for i in range(12)]
    strings = [None, "", "vemu", "Vemu", " vemu", "a,b", "～", "🔎", "1:x"]
    floats = [None, nan, inf, -inf, 0.0, -0.0, 1.5, -2.25]
    choices = {
        "shard": ["shard1", "shard1", "Shard1", "a/b=c %", "007", ""],
        "integer1_i": [None, 5000, 9, 10, 2**31 - 1, -(2**31)],
        "integer2_i": [None, 0, 4999, 5000],
        "long1_l": [None, -(2**63), 2**63 - 1, 2**63 - 2, 5, 9_000_000],
        "long2_l": [None, -1],
        **dict.fromkeys(["float1_f", "double1_d", "double2_d"], floats),
        "float2_f": [None, nan],
        **dict.fromkeys(["timestamp1_tdt", "timestamp2_tdt", "indexed_at_tdt"], times),
        **dict.fromkeys(
            ["string1_s", "string2_s", "string3_s", "data_source_s"], strings
        ),
        **dict.fromkeys(["boolean1_b", "boolean2_b"], [None, True, True, False]),
        **dict.fromkeys(["text1_txt_en", "text3_txt_en"], texts),
        "text2_txt_en": [None, "?"],
        "tags_ss": [None, [], ["x", "x", ""], [None, "y"], ["y", "x"]],
        "body_txt": bodies,
        "lang_s": [None, None, "", "fr", "FR", "en", "nl"],
        "price_d": [None, 10.0, -3.5],
        "currency_s": [None, "EUR", "eur", "USD", "AAA", "BBB", "CCC", "DDD", "EEE"],
    }
    ids = [f"d{i}" for i in range(90)] + ["#x", "tab\tbed", "🔎", "～"]
    return [
        {
            "id": doc_id,
            **{field: rng.choice(values) for field, values in choices.items()},
        }
        for doc_id in ids
    ]


def _make_query_specs(rng: random.Random) -> list[dict]:
    terms = [
        ("string1_s", "vemu"),
        ("string1_s", "Vemu"),
        ("string2_s", ""),
        ("boolean1_b", "true"),
    ]
    terms += [
        ("text1_txt_en", "BIRUN"),
        ("text3_txt_en", "sutak"),
        ("text3_txt_en", "tolik"),
        ("boolean1_b", "false"),
    ]
    terms = terms * 3 + [
        ("string3_s", "vemu"),
        (None, "x"),
        ("string1_s", None),
        ("text1_txt_en", "birun sutak"),
    ]
    terms += [
        ("text1_txt_en", "The"),
        ("text3_txt_en", None),
        ("text3_txt_en", "mopel"),
    ]
    filters = [
        ("integer1_i", "range", "9", "5000"),
        ("integer1_i", "range", "10", "10"),
        ("long1_l", "range", "-9223372036854775808", "9223372036854775806"),
        ("timestamp1_tdt", "hours", "2011-01-15T00:59:00Z", "2013-06-01T00:25:00.5Z"),
        ("double1_d", "exists", None, None),
        ("tags_ss", "exists", None, None),
        ("lang_s", "missing", None, None),
        ("integer1_i", "missing", None, None),
    ] * 4
    filters += [
        ("integer1_i", "range", "x", "5"),
        ("double1_d", "range", "0", "9"),
        ("nothing", "missing", None, None),
    ]
    filters += [
        ("integer1_i", "near", "1", "9"),
        ("integer1_i", "range", "9", None),
        ("id", "missing", None, None),
    ]
    sort_keys = [
        (field, direction)
        for field in ("long1_l", "timestamp1_tdt", "double1_d", "id")
        for direction in (True, False, None)
    ]

    def sample_or_none(options: list, max_size: int) -> list | None:
        return (
            None
            if rng.random() < 0.1
            else rng.choices(options, k=rng.randint(0, max_size))
        )

    clauses = [
        (*term, required, boost)
        for term in terms
        for required in (True, False, None)
        for boost in (None, 7.0)
    ]
    return [
        {
            "query_id": query_id,
            "clauses": sample_or_none(clauses, 4),
            "filters": sample_or_none(filters, 2),
            "fl": sample_or_none(["id", "string1_s", "text3_txt_en", None], 2),
            "facet_fields": sample_or_none(
                ["string1_s", "integer1_i", "string3_s", "*", None], 3
            ),
            "mincount": rng.choice([None, 0, 1, 3]),
            "page_rows": rng.choice([None, 0, 3, 20]),
            "page_start": rng.choice([None, 0, 2, -1]),
            "sort_keys": sample_or_none(sort_keys, 3),
        }
        for query_id in range(120)
    ]


def _make_server_logs() -> list[dict]:
    stack_trace = [
        "java.lang.IllegalStateException: made up",
        *["\tat search.Core.run(Core.java:1)"] * 6,
        "",
    ]
    lines = [
        "\tat before.the.first.Event",
        make_request_log_line(
            'q=a:"b"^2&fq={!x}c|d#e~<f>\\&&rows=&debug&wt=json&w%74=x'
        ),
        make_request_log_line(
            "q=100%+%C3%A9%26&sort=a+asc,b++desc,,+c+desc+x,d+DESC&sort"
        ),
        make_request_log_line("q=two  \tspaces").replace(" path=", "\tpath="),
        *[make_request_log_line("q=two spaces")] * 3,
        *(
            make_request_log_line(params)
            for params in (
                "q=*:*",
                "fq=attr_collection_:*",
                "q=*%3A*",
                " ",
                "q=x&distrib=false",
            )
        ),
        make_request_log_line("q=none", hits=0),
        make_request_log_line("q=other", core="archive_shard1"),
        make_request_log_line("q=open").replace("}", ""),
        make_request_log_line("").replace("params={}", ""),
        "2024-03-10 02:30:00,002 [a - [b] ERROR search.Core ctx - failed - twice ",
        *stack_trace,
        "2024-02-30 00:00:00,000 [main] WARN  no.such.Day - x",
        "2024-03-11 00:00:00,000 [] WARN  - - ",
        "2024-03-11 00:00:00,000 [main] WARN  - no logger",
        "2024-03-11 00:00:00,000 [main] warn lower.Case - x",
        "2024-03-11 23:59:59,999 [main] FATAL last.Event - line separator",
        *stack_trace,
    ]
    files = {
        "search.log": lines,
        "search.1.log.gz": lines[:6],
        "search.log.1": lines[:6],
        "console.log": stack_trace,
    }
    nodes = [("n0", 1, 1), ("n0", 2, 3), ("N0", 1, 1)]
    return [
        {"host": host, "port": port, **row}
        for host, port, step in nodes
        for row in make_line_rows(files, step)
    ]


def _make_query_samples(rng: random.Random) -> list[dict]:
    rows = []
    sent_at_by_run = {1: START_TIME, 2: datetime(1969, 12, 31, 23, 50), 3: START_TIME}
    for _ in range(400):
        run_id = rng.choice([1, 1, 1, 2, 3])
        gap_seconds = [0, 0, 0.001, 0.25, 1, 299.5, 599, 599.000001] + [
            40_000,
            900_000,
        ] * (run_id == 3)
        sent_at_by_run[run_id] += timedelta(seconds=rng.choice(gap_seconds))
        row = {
            "run_id": run_id,
            "run_mode": "replay" if run_id == 2 else "random",
            "thread_no": rng.choice([1, 1, 1, 2]),
            "sent_at": sent_at_by_run[run_id],
            "server_node": rng.choice(
                [None, "n0:1", "n0:1", "n0:1", "n0:1", "n0:2", "N0"]
            ),
            "query_id": rng.choice([None, 999, *range(40)]),
            "query_text": rng.choice(["", "q=a : b"]),
            "round_trip_ms": rng.choice(
                [-1.0, 0.0, 0.9, 1.0, 150.9, 151.0, 250.0, 1000.5, 1501.0, 600_000.0]
            ),
            "failed": rng.random() < 0.2,
            "qtime_ms": rng.choice([None, 0, 7, 9]),
            "num_found": rng.choice([None, 0, 5]),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return [*rows, {**rows[0], "run_id": 4}]


def _make_load_samples(rng: random.Random) -> list[dict]:
    rows = [
        {
            "run_id": rng.choice([1, 2]),
            "sampled_at": START_TIME + timedelta(milliseconds=rng.randrange(5000)),
            "elapsed_ms": rng.choice([None, 0, 40]),
            "sample_label": rng.choice([None, "", "query", "Query"]),
            "success": rng.choice([None, True, False]),
            "n_bytes": rng.choice([None, 10]),
        }
        for _ in range(40)
    ]
    return [
        *rows,
        {"run_id": 3, "sampled_at": START_TIME},
        {"run_id": 4, "sampled_at": START_TIME, "elapsed_ms": -5},
    ]


def _make_delivery_attempts(rng: random.Random) -> list[dict]:
    urls = [
        "http://a:80/x?y#z",
        " \thttps://A.b-c/x ",
        "http://a?x",
        "http://a#x",
        "http://a:123456/",
        "a:80",
        "",
    ]
    messages = [None, "null", "Read  TIMED\tout ", "read timed out ", "ÄRGER"]
    rows = [
        {
            "run_id": batch_no // 4,
            "task_no": batch_no % 2,
            "batch_no": batch_no,
            "attempt_no": attempt_no,
            "doc_id": None if attempt_no <= batch_no % 4 else f"d{rng.randrange(18)}",
            "endpoint_url": rng.choice(urls),
            "started_at": START_TIME + timedelta(seconds=rng.randrange(100)),
            "elapsed_ms": rng.choice([1, 5000, 10_000]),
            "n_docs": rng.choice([20, 30]),
            "reply": rng.choice(["ok", "OK", "timeout", "comm_error", "refused"]),
            "error_message": rng.choice(messages),
            "root_cause": rng.choice(messages),
        }
        for batch_no in range(13)
        for attempt_no in range(1, rng.choice([3, 5, 30]))
    ]
    return rows + rows[::3]


def _make_monitor_events(rng: random.Random) -> list[dict]:
    age_seconds = [
        0,
        0,
        0.5,
        4,
        299.999,
        300,
        300.001,
        3600,
        86_400 * 6,
        86_400 * 30,
        86_400 * 70,
    ]
    values = [None, nan, inf, 0.79, 0.8, 2.5, -1.0]
    rows = [
        {
            "event_id": event_id,
            "event_timestamp": (
                None
                if event_id % 17 == 0
                else START_TIME - timedelta(seconds=rng.choice(age_seconds))
            ),
            "host": rng.choice([None, "n0", "n0", "N0", ""]),
            "collectd_type": rng.choice(
                [None, "load", "load", "load", "LOAD", "memory", "disk_time"]
            ),
            **{
                name: rng.choice(values)
                for name in ("midterm", "metric_value", "disk_write")
            },
            "log_level": rng.choice([None, None, "ERROR", "WARN", "warn", "FATAL"]),
            "message": rng.choice([None, "disk\nfull"]),
        }
        for event_id in range(400)
    ]
    return rng.sample(rows + rows[::4] + rows[1:2] * 100, 600)


def _make_cluster_states() -> list[dict]:
    def make_replica(
        node: str | None, leader: object = None, state: str | None = "active"
    ) -> dict:
        fields = {"core": "c", "node_name": node, "leader": leader, "state": state}
        return {name: value for name, value in fields.items() if value is not None}

    shards = {
        "shard1": {
            "replicas": {
                "r1": make_replica("n0:8984_node", "true"),
                "r2": make_replica("n0:8985_node", "true"),
            }
        },
        "Shard1": {
            "replicas": {
                "r.3": make_replica("short", "true"),
                "r4": make_replica(None, "true"),
            }
        },
        "a/b=c %": {
            "replicas": {
                "r5": make_replica("n1:8984_node", "TRUE"),
                "r6": make_replica("n1:8984_node", True),
            }
        },
        "007": {"replicas": []},
        "": {},
    }
    no_active_leader = {
        "replicas": {
            "r1": make_replica("n0:8984_node", "true", "Active"),
            "r2": make_replica("n1:8984_node", "false"),
        }
    }
    degraded = {
        "replicas": {
            "r1": make_replica("n0:8984_node", "true"),
            "r2": make_replica("n1:8984_node", state=None),
        }
    }
    single_shard_cases = {
        "sound": shards["shard1"],
        "unled": no_active_leader,
        "partly": degraded,
    }
    states = {
        **{
            name: json.dumps({name: {"shards": {"shard1": shard}}})
            for name, shard in single_shard_cases.items()
        },
        "a.b": json.dumps({"version": 3, "a.b": {"shards": shards}}, indent=1),
        "more": json.dumps(
            {"more": {"shards": {"shard1": shards["shard1"], "shard9": None}}}
        ),
        "misnamed": json.dumps({"other": {"shards": shards}}),
        "cut": json.dumps({"cut": {"shards": shards}})[:-1],
        "trailing": json.dumps({"trailing": {"shards": shards}}) + " x",
        "list": '{"list": {"shards": ["shard1"]}}',
        "blank": "",
        "none": None,
    }
    rows = [
        {"cluster_name": "hub", "collection_name": name, "state_json": state}
        for name, state in states.items()
    ]
    return [
        *({**row, "num_docs": 10} for row in rows),
        {**rows[0], "cluster_name": "Hub"},
    ]


def _make_cloud_instances(rng: random.Random) -> list[dict]:
    env_text = '# c=1\r\n export A = "1" \r\nA=\nB="\nC==x#y\nb=\'q\'\n=x\nexport export D=1\nE\nC=""z""\nexport =5'
    prefix = "stage.id.indexer.collection."
    counts = {"a.b": 5, "zero": 0, "minus": -1, "text": "7", "real": 1.5, "": 2}
    metrics = json.dumps(
        {
            "counters": {
                "other": 1,
                **{prefix + name: {"count": n} for name, n in counts.items()},
            }
        }
    )
    choices = {
        "username": [None, "?user?", "", "u"],
        "cluster_name": [None, "hub", "hub", "Hub"],
        "name_tag": [None, ""],
        "instance_state": ["running", "running", "running", "Running"],
        "host": [None, "n0", "N0", "n1"],
        "launch_time": [
            None,
            datetime(2024, 1, 10, 14, 0, 0, 1),
            datetime(2023, 11, 5, 1, 30, 0, 1),
        ],
        "env_text": [None, "", env_text],
        "metrics_json": [
            None,
            "<html>503</html>",
            '{"counters": []}',
            metrics,
            metrics,
            metrics[:-1],
        ],
    }
    return [
        {
            "instance_id": f"vm-{n}",
            "instance_type": "large",
            **{name: rng.choice(v) for name, v in choices.items()},
        }
        for n in range(60)
    ]


def _make_signals(rng: random.Random) -> list[dict]:
    now = datetime(2024, 1, 10, 14)
    choices = {
        "signal_at": [
            None,
            now,
            now,
            now + timedelta(microseconds=1),
            datetime(2023, 11, 5, 1, 30),
        ],
        "signal_type": [None, "", "click", "Click", "view", "bookmark", "download"],
        "query_text": [None, " ", "vemu", "vemu", "VEMU\t", "É  b", "é\vb"],
        "doc_id": [None, "", "D1", *(f"d{n}" for n in range(15))],
    }
    rows = [
        {
            "signal_id": n,
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for n in range(500)
    ]
    return rows + rows[:100]


def _make_conf_lines(field_specs: list[str]) -> list[dict]:
    rates = [
        ("USD", "EUR", 0.8),
        ("EUR", "AAA", 4),
        ("BBB", "USD", 3),
        ("USD", "CCC", 9),
        ("USD", "CCC", 2),
    ]
    rates += [
        ("USD", "CCC", 0),
        ("DDD", "BBB", 2),
        ("EEE", "EUR", 5),
        ("EUR", "EEE", 7),
        ("EUR", "EUR", 2),
    ]
    currency_lines = [
        "<config><rates>",
        '<!-- <rate from="DDD"',
        'to="EUR" rate="1" /> -->',
    ]
    currency_lines += [
        f'<rate rate="{rate}" from="{source}" to="{target}" />'
        for source, target, rate in rates
    ]
    elevate_xml = """<elevate>
        <query text="Sutak, tolik sutak"><doc id="d7" /><doc id="gone" /><doc id="d3" /><doc id="d7" />
        <doc id="d4" /><!-- <doc id="d5" /> --></query>
        <query text="?"><doc id="d1" /></query><query text="vemu"></query><query text="unknown"></query>
        <query text="Sutak, tolik sutak"><doc id="d4" exclude="true" /><doc id="d2" /></query>
    </elevate>"""
    return make_line_rows(
        {
            "fields.spec": field_specs,
            "words.txt": ["", " #one ", "two", "three"],
            "contractions_fr.txt": ["# l", " L ", "d", "d"],
            "stopwords_en.txt": ["THE  of | running", "#fiets", "", "of"],
            "stopwords_fr.txt": [" | only a comment", "l"],
            "hyphenations_nl.txt": ["x"],
            "synonyms.txt": [
                "birun => zadek",
                "Birun, big => running fiets",
                "zadek,mopel",
                "eau =>",
                "#a => c",
            ],
            "protwords.txt": ["Ray", "ray"],
            "stemdict_nl.txt": [
                "fiets\tfiet",
                "FIETS\tother",
                "running\tfiet",
                "ray\tr",
                "of o",
                "the\tt\th",
            ],
            "currency.xml": [*currency_lines, "</rates></config>"],
            "elevate.xml": elevate_xml.splitlines(),
        }
    )


def write_edge_case_tables(
    output_dir: Path, reference_dir: Path, empty: bool = False
) -> None:
    """Write the tables using the schemas in ``reference_dir``; if ``empty`` is set, only ``conf_lines`` has rows."""
    rng = random.Random(7)
    specs = pq.read_table(
        reference_dir / "conf_lines.parquet",
        filters=[("file_name", "=", "fields.spec")],
    ).sort_by("line_no")
    tables = {
        "conf_lines": _make_conf_lines(specs["line"].to_pylist()),
        "key_bases": [{"key_base": base} for base in (None, "a", "a", "A", " é ", "")],
        "doc_lines": _make_doc_lines(),
        "indexed_docs": _make_indexed_docs(rng),
        "query_specs": _make_query_specs(rng),
        "server_logs": _make_server_logs(),
        "query_samples": _make_query_samples(rng),
        "load_samples": _make_load_samples(rng),
        "delivery_attempts": _make_delivery_attempts(rng),
        "monitor_events": _make_monitor_events(rng),
        "cluster_states": _make_cluster_states(),
        "cloud_instances": _make_cloud_instances(rng),
        "signals": _make_signals(rng),
    }
    for name, rows in tables.items():
        output_rows = [] if empty and name != "conf_lines" else rows
        pq.write_table(
            pa.Table.from_pylist(
                output_rows, pq.read_schema(reference_dir / f"{name}.parquet")
            ),
            output_dir / f"{name}.parquet",
        )
