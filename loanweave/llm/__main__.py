"""Generate a corpus report: `python -m loanweave.llm REPORT TABLES_FOLDER OUTPUT_PATH`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanweave.llm import reports
from loanweave.llm.chat import format_conversations
from loanweave.sources.tables import read_table


def _format_chat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_conversations(read_table(spark, data_dir, "conversations"))


REPORTS = {
    "repeats": reports.repeated_passage_report,
    "quality": reports.quality_scores,
    "neighbours": reports.embedding_neighbours,
    "chats": _format_chat_table,
    "vector-duplicates": reports.embedding_duplicates,
    "languages": reports.document_languages,
    "text-duplicates": reports.document_duplicates,
    "urls": reports.url_verdicts,
    "tokens": reports.token_digests,
    "mix": reports.source_mix,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report and write it as a new Parquet table."""
    parser = argparse.ArgumentParser(
        prog="loanweave.llm", description="Prepare text for language-model training."
    )
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("input", help="folder with the tables")
    parser.add_argument("output", help="path of the new table")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"loanweave {args.report}").getOrCreate()
    REPORTS[args.report](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
