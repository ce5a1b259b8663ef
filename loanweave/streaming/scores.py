"""Score new applications as they arrive."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from loanweave.functions.scalar import sigmoid
from loanweave.modelling.scoring import margin
from loanweave.modelling.trees import TreeModel
from loanweave.plans.scoring.predictions import PREDICTION_COL
from loanweave.sources import files
from loanweave.sources.schemas import APPLICATION_TABLES, CLIENT_ID_COL
from loanweave.streaming.arrivals import FileStreamSource


def stream_score_applications(
    spark: SparkSession,
    stream_source: FileStreamSource,
    table_dir: str,
    model: TreeModel,
) -> StreamingQuery:
    """Start a stream that appends each incoming application's margin and probability to a Parquet table.

    The query is stateless and needs no shuffle. Spark's file sink commits each batch exactly once, even across restarts.
    """
    scores_df = (
        stream_source.read(spark, APPLICATION_TABLES["test"])
        .select(CLIENT_ID_COL, margin(model).alias("margin"))
        .withColumn(PREDICTION_COL, sigmoid(col("margin")))
    )
    return (
        stream_source.writer(scores_df, files.join(table_dir, "_progress"))
        .format("parquet")
        .start(table_dir)
    )
