"""Union the training and scoring inputs so that unsupervised steps can be fitted on both."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rarescore.errors import InputError
from rarescore.layout import MALFORMED_LINE
from rarescore.packing import FEATURE_TUPLE, stack


def union_inputs(training: DataFrame, scoring: DataFrame | None = None) -> DataFrame:
    """Union packed inputs into one DataFrame of ``is_train``, ``id``, ``target`` and the features.

    Each row keeps its source flag and label, which avoids joining them back later. An id that
    appears in both inputs produces two rows.
    """
    if "target" not in training.columns:
        raise InputError("the training input has no target column")
    train_df = training.selectExpr(
        "true AS is_train", "id", "target", *_payload_columns(training)
    )
    if scoring is None:
        return train_df
    return stack(
        train_df,
        scoring.selectExpr("false AS is_train", "id", *_payload_columns(scoring)),
    )


def names_by_position(
    training_cols: Sequence[str], scoring_cols: Sequence[str], target_col: str
) -> list[str]:
    """Map scoring column names to training column names by position, ignoring the target.

    Raises ``InputError`` if the inputs have different numbers of non-target columns.
    """
    new_names = [name for name in training_cols if name.lower() != target_col.lower()]
    old_names = [name for name in scoring_cols if name.lower() != target_col.lower()]
    if len(new_names) != len(old_names):
        raise InputError(
            f"the inputs differ in width: {len(new_names)} and {len(old_names)} columns"
        )
    rename_map = dict(zip(old_names, new_names, strict=True))
    return [rename_map.get(name, name) for name in scoring_cols]


def _payload_columns(packed: DataFrame) -> list[str]:
    return [name for name in (*FEATURE_TUPLE, MALFORMED_LINE) if name in packed.columns]
