"""Test that streams and upserts match the batch result, including after restarts and replayed batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from loanweave.operators.rollup import Rollup, count
from loanweave.plans.features.history import (
    BUREAU_BALANCE_ROLLUP,
    CREDIT_CARD_ROLLUP,
    INSTALLMENT_ROLLUP,
    bureau_balance_features,
    installment_features,
)
from loanweave.sources import files
from loanweave.sources.tables import read_table
from loanweave.streaming import feature_table, features
from loanweave.streaming.arrivals import FileStreamSource
from loanweave.streaming.feature_table import FeatureTable
from tests.support import assert_same_table, rows


def write_input_files(data_dir, table_name, input_dir, shard_ids):
    """Split a table into three shards, write one file per selected shard and return a stream source for them."""
    source_table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    input_dir.mkdir(exist_ok=True)
    for shard_id in shard_ids:
        pq.write_table(
            source_table.take(list(range(shard_id, len(source_table), 3))),
            input_dir / f"third-{shard_id}.parquet",
        )
    return FileStreamSource(str(input_dir), files_per_batch=1)


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize("stops_after_commit", [False, True])
def test_installment_stream_is_exactly_once_across_restart(
    spark, tiny_dir, tmp_path, monkeypatch, stops_after_commit
):
    def run_stream(shard_ids):
        source = write_input_files(
            tiny_dir, "installments_payments", tmp_path / "in", shard_ids
        )
        features.stream_installment_features(
            spark, source, str(tmp_path / "table")
        ).awaitTermination()

    run_stream([2])
    original_publish = files.publish_json
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            files,
            "publish_json",
            (
                (lambda *args: stop(original_publish(*args)))
                if stops_after_commit
                else stop
            ),
        )
        run_stream([0])
    run_stream([1])
    actual_df = (
        FeatureTable(spark, str(tmp_path / "table"), INSTALLMENT_ROLLUP)
        .read()
        .drop("merge_action")
    )
    assert_same_table(
        actual_df.toArrow(), installment_features(spark, tiny_dir).toArrow()
    )


def test_bureau_balance_stream_matches_batch_after_compaction(
    spark, untidy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(feature_table, "MAX_PARTS", 1)
    source = write_input_files(untidy_dir, "bureau_balance", tmp_path / "in", range(3))
    table = FeatureTable(spark, str(tmp_path / "table"), BUREAU_BALANCE_ROLLUP)
    bureau_df = read_table(spark, untidy_dir, "bureau")
    features.stream_bureau_balance_features(
        spark, source, table.folder, bureau_df
    ).awaitTermination()
    assert_same_table(
        table.read().drop("merge_action").toArrow(),
        bureau_balance_features(spark, untidy_dir).toArrow(),
    )
    assert (
        len(table.unused_parts())
        == len(list((tmp_path / "table" / "parts").iterdir())) - 1
    )


def test_small_batches_do_not_rewrite_base_part(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feature_table, "MAX_PARTS", 2)
    visits_rollup = Rollup("id", {"n_visits": count()})
    table = FeatureTable(spark, str(tmp_path), visits_rollup)

    def merge_batch(batch_id, n_keys):
        table.merge(visits_rollup.totals(spark.range(n_keys)), "visits", batch_id)
        return {str(Path(path).parent) for path in table.read().inputFiles()}

    base_dirs = merge_batch(0, 50)
    for batch_id, n_keys in enumerate([3, 0, 2], 1):
        part_dirs = merge_batch(batch_id, n_keys)
        assert base_dirs < part_dirs and len(part_dirs) == 2
    assert base_dirs.isdisjoint(merge_batch(4, 60))
    assert [n_visits for _, n_visits, _ in rows(table.read())] == [
        4,
        4,
        3,
        *[2] * 47,
        *[1] * 10,
    ]


def test_merge_is_atomic_idempotent_and_writes_only_changed_keys(
    spark, tiny_dir, tmp_path, monkeypatch, either_plan
):
    statements_df = read_table(spark, tiny_dir, "credit_card_balance")
    (existing_id,), (new_id,), *_ = rows(
        statements_df.groupBy("sk_id_curr").count().filter("count > 9"), "sk_id_curr"
    )
    is_late = f"sk_id_curr = {new_id} OR (sk_id_curr = {existing_id} AND months_balance % 2 <=> 0)"
    table_dir = str(tmp_path)
    initial_rows = rows(
        features.merge_card_statements(
            statements_df.filter(f"NOT ({is_late})"), table_dir, "first"
        )
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_json", stop)
        features.merge_card_statements(
            statements_df.filter(is_late), table_dir, "second"
        )
    table = FeatureTable(spark, table_dir, CREDIT_CARD_ROLLUP)
    assert rows(table.read()) == initial_rows
    assert [spark.read.parquet(part).count() for part in table.unused_parts()] == [2]

    merged_df = features.merge_card_statements(
        statements_df.filter(is_late), table_dir, "second"
    )
    changed_rows = rows(
        merged_df.filter("merge_action <> 'unchanged'"), "sk_id_curr", "merge_action"
    )
    assert changed_rows == [(existing_id, "updated"), (new_id, "inserted")]
    assert_same_table(
        merged_df.drop("merge_action").toArrow(),
        CREDIT_CARD_ROLLUP.aggregate(statements_df).toArrow(),
    )
    assert rows(
        features.merge_card_statements(
            statements_df.filter(is_late), table_dir, "second"
        )
    ) == rows(merged_df)
