"""Test that tables round-trip through CSV and Parquet unchanged."""

import logging
import math
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql.functions import count, count_distinct, lit
from loanweave.sources import csv_files, files
from loanweave.sources.csv_files import read_csv, write_csv
from loanweave.sources.schemas import COLUMN_TYPES, RAW_TABLES, to_ddl
from loanweave.sources.scratch import Workspace, materialize, get_scratch_dir
from loanweave.sources.tables import load_tables, read_table, create_local_table
from tests.support import rows

# Synthetic strings covering CSV edge cases.
TEXTS = [
    " padded ",
    " ",
    "\ttab\t",
    "a,b",
    'a 40" screen',
    '"',
    '""',
    '"quoted"',
    "ends in \\",
    '\\"',
    "two\nlines\n",
    "\n",
    "carriage\rreturn",
    "both\r\nkinds",
    "no-break\u00a0",
    "冷蔵庫 🙂",
    "# not a comment",
    "null",
    '"\x00\n',
    "NA",
    "007",
    "long " * 5000,
]
NUMBERS = [0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, math.inf, -math.inf, None]


@pytest.mark.parametrize("large_file_bytes", [csv_files.LARGE_FILE_BYTES, 0])
def test_csv_round_trip_preserves_values(
    spark, tmp_path, monkeypatch, large_file_bytes
):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", large_file_bytes)
    column_types = {
        "first": "string",
        "id": "bigint",
        "amount": "double",
        "last": "string",
    }
    data = [
        (text, 2**62 + i, NUMBERS[i % len(NUMBERS)], text)
        for i, text in enumerate([*TEXTS, None])
    ]
    df = create_local_table(spark, data + data[:2], to_ddl(column_types))
    write_csv(df.coalesce(2), str(tmp_path / "table"))
    assert rows(read_csv(spark, str(tmp_path / "table"), column_types)) == rows(df)


@pytest.mark.parametrize("text", ['a "quoted", text', "two\nlines"])
def test_large_csv_is_split_even_with_multiline_fields(
    spark, tmp_path, monkeypatch, text
):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 2**20)
    write_csv(
        spark.range(600_000, numPartitions=1).withColumn("note", lit(text)),
        str(tmp_path / "table"),
    )
    df = read_csv(spark, str(tmp_path / "table"), {"id": "bigint", "note": "string"})
    assert df.rdd.getNumPartitions() > 1
    assert rows(df.groupBy("note").agg(count("*"), count_distinct("id"))) == [
        (text, 600_000, 600_000)
    ]


@pytest.fixture
def tiny_splits(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 0)
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": 97,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name in conf_overrides:
        spark.conf.unset(name)


def test_csv_records_are_preserved_across_split_boundaries(
    spark, tmp_path, tiny_splits
):
    texts = [*TEXTS[:-1], 'a line, "quoted"\n\n' * 30, None, "last\nrecord"]
    df = create_local_table(
        spark,
        [(text, i, text) for i, text in enumerate(texts)],
        "first string, id int, last string",
    )
    write_csv(df.repartition(2), str(tmp_path / "table"))
    assert rows(
        read_csv(spark, str(tmp_path / "table"), {"first": "string", "last": "string"})
    ) == rows(df)


def test_unescaped_quotes_do_not_silently_drop_records(spark, tmp_path, tiny_splits):
    # Synthetic records with a quote character inside an unquoted field.
    (tmp_path / "one.csv").write_text('id,item\r\n1,a 40" screen\r\n2,a lamp\r\n')
    (tmp_path / "two.csv").write_text(
        'id,item\n1,a 40" screen\n2,a lamp\n3,a 50" screen\n'
    )
    assert rows(read_csv(spark, str(tmp_path / "one.csv"))) == [
        (1, 'a 40" screen'),
        (2, "a lamp"),
    ]
    with pytest.raises(PythonException, match="quote inside a field"):
        read_csv(spark, str(tmp_path / "two.csv"))


def test_workspace_deletes_intermediate_files_and_keeps_result(spark):
    with Workspace(spark, "job") as workspace:
        intermediate_df = workspace.store(spark.range(5))
        (
            intermediate_file,
            *_,
        ), result_df = intermediate_df.inputFiles(), workspace.keep(
            intermediate_df.filter("id > 2")
        )
    assert not files.exists(spark, intermediate_file)
    assert rows(result_df) == [(3,), (4,)]


def test_csv_columns_are_matched_by_name_and_undeclared_types_inferred(spark, tmp_path):
    (tmp_path / "Bureau_Balance.csv").write_bytes(
        b"STATUS,SK_ID_BUREAU,SMALL,BIG,RATE,CODE,NOTHING\r\n0,1,-5,3000000000,inf,007,\r\n1,2,,4,1.5e3,12,\r\n"
    )
    df = read_table(spark, str(tmp_path), "bureau_balance")
    assert dict(df.dtypes) == {
        "status": "string",
        "sk_id_bureau": "bigint",
        "small": "int",
        "big": "bigint",
        "rate": "double",
        "code": "string",
        "nothing": "string",
    }
    assert rows(df) == [
        ("0", 1, -5, 3_000_000_000, math.inf, "007", None),
        ("1", 2, None, 4, 1500.0, "12", None),
    ]
    assert rows(
        read_table(spark, str(tmp_path), "bureau_balance", ["BIG", "status"])
    ) == [(4, "1"), (3e9, "0")]


def test_read_table_raises_on_type_mismatch(spark, tmp_path):
    # Synthetic record with a malformed ID.
    (tmp_path / "bureau_balance.csv").write_text(
        "sk_id_bureau,months_balance,status\noops,-1,C\n"
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_table(spark, str(tmp_path), "bureau_balance").collect()


def test_missing_table_warns_if_optional_and_raises_if_required(
    spark, tmp_path, caplog
):
    (tmp_path / "bureau.csv").write_text("sk_id_curr,sk_id_bureau\n1,2\n")
    with caplog.at_level(logging.WARNING):
        assert list(load_tables(spark, str(tmp_path), optional=RAW_TABLES)) == [
            "bureau"
        ]
    assert "pos_cash_balance" in caplog.text
    with pytest.raises(
        FileNotFoundError, match="application_train, application_test, bureau_balance"
    ):
        load_tables(spark, str(tmp_path))


def test_declared_schemas_match_sample_tables(spark, tiny_dir):
    for name, df in load_tables(spark, tiny_dir).items():
        assert df.dtypes == list(COLUMN_TYPES[name].items())


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "record.json")
    files.publish_json(spark, path, {"text": "é"})
    with pytest.raises(FileExistsError):
        files.publish_json(spark, path, {"text": "other"})
    assert files.read_json(spark, path) == {"text": "é"}


def test_materialize_writes_to_scratch_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        urlparse(get_scratch_dir(spark)).path in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=context
    )
    assert get_scratch_dir(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
