import gzip

import pytest

from loadstone.sources import text_files
from tests.comparison import assert_same_rows


def test_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    folder = tmp_path / "in put+é"
    (folder / "sub").mkdir(parents=True)
    contents = {
        "big 100%+é.tsv": ["" if i % 7 == 0 else f" línea\t{i} " for i in range(400)],
        "sub/packed.gz": ["x", "x", ""],
        "tiny": ["only"],
    }
    for name, lines in contents.items():
        data = "".join(f"{line}\n" for line in lines).encode()
        (folder / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )

    lines = text_files.read_lines(spark, str(folder))
    expected = [
        (name, line_no, line)
        for name, file_lines in contents.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    assert lines.rdd.getNumPartitions() > 4
    assert_same_rows(lines, expected)
    assert_same_rows(
        lines.where("line = 'x'").union(lines.where("line != 'x'")), expected
    )


@pytest.mark.parametrize("later_parallelism", [3, 6])
def test_no_lines_are_lost_when_parallelism_changes_before_action(
    spark, tmp_path, configure, later_parallelism
):
    (tmp_path / "big.tsv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 300_001))
    )
    configure(
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.leafNodeDefaultParallelism": "4",
        }
    )
    lines = text_files.read_lines(spark, str(tmp_path))
    configure({"spark.sql.leafNodeDefaultParallelism": str(later_parallelism)})
    assert lines.count() == lines.where("line = string(line_no)").count() == 300_000


def test_single_file_input_uses_basename(spark, tmp_path):
    (tmp_path / "keys.txt").write_bytes(b"a\r\n\nb")
    path = str(tmp_path / "keys.txt")
    assert_same_rows(
        text_files.read_lines(spark, path),
        [("keys.txt", 1, "a"), ("keys.txt", 2, ""), ("keys.txt", 3, "b")],
    )
    assert_same_rows(text_files.read_key_bases(spark, path), [("a",), (None,), ("b",)])


def test_read_node_logs_parses_host_and_port_from_path(spark, tmp_path):
    for name in (
        "n0/8984/search.log",
        "n1/8985/search.log",
        "n1/old/search.log",
        "stray.log",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("line\n")

    def read_log_locations(**options):
        return text_files.read_node_logs(spark, str(tmp_path), **options).select(
            "host", "port", "file_name", "line_no"
        )

    assert_same_rows(
        read_log_locations(),
        [("n0", 8984, "search.log", 1), ("n1", 8985, "search.log", 1)],
    )
    assert_same_rows(read_log_locations(host="n1"), [("n1", 8985, "search.log", 1)])


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        text_files.read_lines(spark, str(tmp_path / "absent"))
