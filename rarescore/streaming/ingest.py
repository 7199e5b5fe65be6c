"""Streaming ingestion of CSV deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rarescore.layout import STANDARD_FEATURES
from rarescore.plans.merges import merge_deliveries
from rarescore.sources.batch_store import BatchStore, TableChange
from rarescore.sources.deliveries import (
    build_file_ledger,
    parse_lines,
    route_lines,
    prepare_text_scan,
)
from rarescore.sources.lines import with_line_numbers
from rarescore.streaming.sinks import to_store


def ingest_lines(
    lines_df: DataFrame, store: BatchStore, features: Sequence[str] = STANDARD_FEATURES
) -> list[DataStreamWriter]:
    """Append a stream of lines to ``training``, ``scoring``, ``quarantine`` and ``ledger``.

    All lines of a file must arrive in the same micro-batch.
    """
    return [
        to_store(
            lines_df, store, lambda batch_df: _build_table_changes(batch_df, features)
        )
    ]


def ingest_files(
    landing_path: str, store: BatchStore, features: Sequence[str] = STANDARD_FEATURES
) -> list[DataStreamWriter]:
    """Ingest text files moved into the landing folder, in the same way as ``ingest_lines``."""
    lines_df = prepare_text_scan(store.spark.readStream.text(landing_path))
    return [
        to_store(
            lines_df,
            store,
            lambda batch_df: _build_table_changes(
                with_line_numbers(batch_df), features
            ),
        )
    ]


def merge_files(
    landing_path: str, store: BatchStore, features: Sequence[str] = STANDARD_FEATURES
) -> list[DataStreamWriter]:
    """Merge text files moved into the landing folder into the current customer records.

    The store's file ledger makes batch replays idempotent.
    """
    lines_df = prepare_text_scan(store.spark.readStream.text(landing_path))
    writer = lines_df.writeStream.foreachBatch(
        lambda batch_df, _: merge_deliveries(
            store, with_line_numbers(batch_df), features
        )
    )
    return [writer.option("checkpointLocation", f"{store.path}/_checkpoint")]


def _build_table_changes(
    lines_df: DataFrame, features: Sequence[str]
) -> dict[str, TableChange]:
    parsed_df = parse_lines(lines_df, features)
    tables = route_lines(parsed_df) | {"ledger": build_file_ledger(lines_df, parsed_df)}
    return {name: TableChange(df) for name, df in tables.items()}
