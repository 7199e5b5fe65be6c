"""Streaming jobs that score and encode customers. Both are stateless and require no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rarescore.operators.codebook import Codebook, encode, filter_valid_points
from rarescore.operators.validation import filter_rejected_rows, filter_valid_rows
from rarescore.packing import pack_features, unpack_features
from rarescore.plans.saved_model import ScoringModel
from rarescore.sources.extracts import normalize_id_and_label
from rarescore.sources.tables import table_path
from rarescore.streaming.sinks import to_folder


def score_stream(
    stream_df: DataFrame, model: ScoringModel, output_dir: str
) -> list[DataStreamWriter]:
    """Append scores for valid rows to ``scores/`` and rejected rows to ``quarantine.parquet``."""
    layout = model.features.settings.layout
    packed_df = pack_features(
        normalize_id_and_label(stream_df, layout), model.features.inputs
    ).drop("target")
    return [
        to_folder(
            model.score(filter_valid_rows(packed_df, layout.amount)),
            f"{output_dir}/scores",
            "csv",
        ),
        to_folder(
            unpack_features(filter_rejected_rows(packed_df, layout.amount)),
            table_path(output_dir, "quarantine"),
        ),
    ]


def encode_stream(
    stream_df: DataFrame, codebook: Codebook, output_dir: str
) -> list[DataStreamWriter]:
    """Append each row's triangle activations to ``encodings.parquet``."""
    encodings_df = encode(
        filter_valid_points(pack_features(stream_df, codebook.dimensions), codebook),
        codebook,
    )
    return [to_folder(encodings_df, table_path(output_dir, "encodings"))]
