"""Tests for CSV reading, stored tables and the scratch folder. All file contents are synthetic."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from secondcart.sources import scratch, stored
from secondcart.sources.csv_files import read_csv, read_csv_inferred, write_csv
from secondcart.sources.queries import reload_extracts
from secondcart.sources.schemas import EXTRACT_TABLES, TABLES
from secondcart.sources.tables import read_table
from tests.support import assert_same_rows, collect_by_key, settings

SCHEMA = "id int, text string"


@pytest.fixture
def csv_file(tmp_path):
    def write(content: str, name: str = "table") -> str:
        path = tmp_path / f"{name}.csv"
        path.write_bytes(content.encode())
        return str(path)

    return write


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_read_csv_handles_special_characters(spark, csv_file, end):
    header = "\ufeffid,text"
    records = [
        header,
        '1,"a, ""b"""',
        '2,"x\r\ny\rz"',
        "3, 007 ",
        "4,NULL",
        '5,""',
        ",c\\",
    ]
    assert read_csv(spark, csv_file(end.join(records)), SCHEMA).collect() == [
        (1, 'a, "b"'),
        (2, "x\ny\nz"),
        (3, " 007 "),
        (4, "NULL"),
        (5, None),
        (None, "c\\"),
    ]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_csv_round_trip(spark, tmp_path, end):
    texts = [
        '"',
        ",",
        "\\",
        '\\"',
        " ",
        "\t",
        "#no comment",
        "\n",
        "a\n\nb",
        "\U0001f600" * 9000,
    ]
    path = str(tmp_path / "out")
    write_csv(spark.createDataFrame(list(enumerate(texts)), SCHEMA), path, end)
    assert_same_rows(read_csv(spark, path, SCHEMA).collect(), enumerate(texts))


@pytest.mark.parametrize(("first", "later"), [("\n", "\r\n"), ("\r\n", "\n")])
def test_mixed_line_endings_do_not_corrupt_values(spark, csv_file, first, later):
    content = f"id,text{first}1,SP{later}2,{later}"
    assert read_csv(spark, csv_file(content), SCHEMA).collect() == [
        (1, "SP"),
        (2, None),
    ]
    with pytest.raises(Exception, match="both LF and CRLF|FAILED_READ_FILE"):
        read_csv(spark, csv_file(f'{content}3,"a\nb"{later}'), SCHEMA).collect()


def test_csv_files_are_split_across_tasks_unless_multiline(spark, tmp_path):
    single_line_rows = [(i, f'say "{i}"') for i in range(20_000)]
    records = [f'{i},"say ""{i}"""' for i, _ in single_line_rows]
    (tmp_path / "large.csv").write_text("\n".join(["id,text", *records]))
    (tmp_path / "odd [name].csv").write_bytes(b'id,text\n-1,"a\nb\r"\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        df = read_csv(spark, str(tmp_path), SCHEMA)
        assert df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert_same_rows(df.collect(), [*single_line_rows, (-1, "a\nb\n")])


# These files are deliberately corrupted.
@pytest.mark.parametrize(
    "content",
    [
        "id,text\none,a",
        "id,text\n1",
        "id,text\n1,a,b",
        'id,text\n1,"a"b',
        "text,id\n1,2",
    ],
)
def test_read_csv_fails_on_malformed_record_or_header(spark, csv_file, content):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, csv_file(content), SCHEMA).collect()


def test_schema_inference_considers_all_values(spark, csv_file):
    path = csv_file(
        "zip,huge,unit.price,code,blank,seen\n"
        "01037,1,1,12d,,2018-01-01 10:00:00\n"
        f"-2,{'9' * 30},2.50,3f,,\n"
    )
    df = read_csv_inferred(spark, path, ["seen"])
    expected_dtypes = [
        "bigint",
        "decimal(38,0)",
        "double",
        "string",
        "string",
        "timestamp_ntz",
    ]
    assert [dtype for _, dtype in df.dtypes] == expected_dtypes
    assert df.first() == (1037, 1, 1.0, "12d", None, datetime(2018, 1, 1, 10))


def test_rejected_extract_leaves_table_intact_while_others_load(
    spark, csv_file, tmp_path, store
):
    def load_extracts(delivery_number, **records):
        for name in EXTRACT_TABLES:
            csv_file(
                "\n".join([",".join(TABLES[name].columns), *records.get(name, [])]),
                name,
            )
        report = reload_extracts(
            spark, str(tmp_path), delivery=delivery_number, store=store.root
        )
        return {
            key: row[3:]
            for key, row in collect_by_key(report, "table_name", "column_name").items()
        }

    first_report = load_extracts(
        1, sellers=['s1,01037,"two\nlines",SP'], category_translation=[",toys"]
    )
    assert first_report["category_translation", "product_category_name"] == (
        1,
        1,
        False,
        None,
        0,
    )
    second_report = load_extracts(
        2, sellers=["s2,,,", "s3,1,,"], category_translation=["a,", "a,"]
    )
    assert second_report["sellers", "seller_id"] == (2, 0, False, 1, 1)
    assert second_report["category_translation", "product_category_name"] == (
        2,
        0,
        True,
        2,
        2,
    )
    assert read_table(spark, store.root, "sellers").first().seller_city == "two\nlines"


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table sellers"):
        read_table(spark, str(tmp_path), "sellers")


def test_write_is_not_committed_when_validation_fails(spark, store):
    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} rows")

    table = store.table("with space")
    table.replace(spark.range(3))
    with pytest.raises(ValueError, match="5 rows"):
        table.replace(spark.range(5), check=fail_validation)
    assert table.read().count() == 3
    assert table.replace(table.read().filter("id > 0")).count() == 2


def test_append_is_idempotent_for_replayed_batch(spark, store):
    table = store.table("log")
    for batch_id in ("batch 0", "batch 1", "batch 1"):
        table.append(spark.range(2), batch_id)
    assert table.read().count() == 4


def test_replace_partitions_overwrites_only_given_partitions(spark, store):
    january = date(2018, 1, 31)
    february = date(2018, 2, 28)
    table = store.table("history")

    def replace_and_read(rows, days):
        table.replace_partitions(
            spark.createDataFrame(rows, "day date, n int"), "day", days
        )
        return sorted(table.read().collect())

    assert replace_and_read([], []) == []
    replace_and_read([(january, 1), (february, 2)], [january, february])
    assert replace_and_read([(february, 3)], [february]) == [
        (january, 1),
        (february, 3),
    ]
    assert replace_and_read([], [january]) == [(february, 3)]
    assert table.partitions() == {february}


def test_upsert_keeps_latest_row_across_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(stored, "MAX_LIVE_VERSIONS", 3)
    table = store.keyed_table("state", "id")
    expected = {}
    for step in range(6):
        changes = {step: None, step + 1: f"v{step}", None: f"n{step}"}
        table.upsert(spark.createDataFrame(list(changes.items()), SCHEMA).coalesce(1))
        expected |= changes
        assert_same_rows(table.read().collect(), expected.items())
    assert len(table.read().inputFiles()) < 3


def test_scratch_tables_are_written_to_shared_folder(spark):
    (file_uri,) = scratch.materialize(spark.range(1).coalesce(1), "test").inputFiles()
    shared_dir = Path(scratch.get_shared_folder(spark).removeprefix("file:"))
    assert shared_dir in Path(file_uri.removeprefix("file://")).parents


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    # Stub the session with only the attributes that get_shared_folder reads.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_shared_folder(session) == "hdfs:///shared"
