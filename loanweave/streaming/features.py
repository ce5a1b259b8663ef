"""Update stored client features incrementally, without reprocessing history.

Each batch is aggregated per client and merged into a `FeatureTable`. The table is the only state, so late data
is never dropped, memory does not grow with the number of clients, and the result matches the batch pipeline
regardless of arrival order or batch boundaries. Batches replayed after a restart are detected and skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanweave.operators.relational import find_skewed_keys, semi_join
from loanweave.plans.features.history import (
    BUREAU_BALANCE_ROLLUP,
    CREDIT_CARD_ROLLUP,
    INSTALLMENT_ROLLUP,
    aggregate_bureau_balances,
)
from loanweave.sources import files
from loanweave.sources.schemas import CLIENT_ID_COL, CREDIT_ID_COL
from loanweave.sources.scratch import materialize
from loanweave.streaming.arrivals import FileStreamSource
from loanweave.streaming.feature_table import FeatureTable


def _start_merge_stream(
    table: FeatureTable,
    stream_source: FileStreamSource,
    source_table: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(aggregate_fn(batch_df), f"{source_table} stream", batch_id)

    # Batch IDs are only meaningful for one table, so the checkpoint is stored in that table's directory.
    writer = stream_source.writer(
        stream_source.read(table.spark, source_table),
        files.join(table.folder, "progress"),
    )
    return writer.foreachBatch(merge_batch).start()


def stream_installment_features(
    spark: SparkSession, stream_source: FileStreamSource, table_dir: str
) -> StreamingQuery:
    """Start a stream that merges incoming payments into the installment feature table."""
    table = FeatureTable(spark, table_dir, INSTALLMENT_ROLLUP)
    return _start_merge_stream(
        table, stream_source, "installments_payments", INSTALLMENT_ROLLUP.totals
    )


def stream_bureau_balance_features(
    spark: SparkSession,
    stream_source: FileStreamSource,
    table_dir: str,
    bureau_df: DataFrame,
) -> StreamingQuery:
    """Start a stream that merges incoming monthly statuses into the arrears features of the clients in `bureau_df`."""
    owners_df = materialize(
        bureau_df.select(CREDIT_ID_COL, CLIENT_ID_COL).distinct(), "credit-owners"
    )
    skewed_keys = find_skewed_keys(owners_df, CREDIT_ID_COL)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        # Filter to this batch's credits first to avoid shuffling the full owner lookup on every batch.
        return aggregate_bureau_balances(
            batch_df,
            semi_join(
                owners_df,
                batch_df.select(CREDIT_ID_COL).distinct(),
                CREDIT_ID_COL,
                skewed_keys,
            ),
            skewed_keys,
        )

    return _start_merge_stream(
        FeatureTable(spark, table_dir, BUREAU_BALANCE_ROLLUP),
        stream_source,
        "bureau_balance",
        aggregate_batch,
    )


def merge_card_statements(
    statements_df: DataFrame, table_dir: str, batch_name: str
) -> DataFrame:
    """Idempotently merge a named batch of card statements into the card feature table and return the table."""
    table = FeatureTable(statements_df.sparkSession, table_dir, CREDIT_CARD_ROLLUP)
    table.merge(CREDIT_CARD_ROLLUP.totals(statements_df), batch_name)
    return table.read()
