"""Schema conventions for customer tables.

A *wide* table has one row per customer: ``id``, one numeric column per feature and, if it is
labelled, ``target`` (1 for the rare outcome, else 0). A *pooled* table is the union of labelled and
unlabelled rows, distinguished by ``is_train``. Columns whose names start with an underscore are
internal metadata and are never treated as features.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rarescore.errors import SettingsError

ROLE_COLUMNS = ("is_train", "id", "target")

# Column holding the raw CSV line when it has too many or too few fields; null otherwise.
MALFORMED_LINE = "_malformed_line"


def validate_negative_label(label: int) -> None:
    """Raise ``SettingsError`` unless the negative class label is 0 or -1."""
    if label not in (0, -1):
        raise SettingsError(f"the negative label must be 0 or -1, got {label}")


@dataclass(frozen=True)
class Layout:
    """Column roles and special values of an input extract.

    Attributes:
        id_column: The customer key, matched case-insensitively and renamed to ``id``.
        target_column: The label, matched case-insensitively and renamed to ``target``.
        negative_label: The extract's negative class label, 0 or -1. Normalized to 0 on read.
        amount: A positive, long-tailed monetary feature that is log-transformed for modelling.
        code: A feature that uses ``sentinel`` for unknown values.
        sentinel: The value that means "unknown" in ``code``.
        usual_code: The value imputed in place of the sentinel.
        by_position: Union the inputs by column position, using the training extract's names.
    """

    id_column: str = "id"
    target_column: str = "target"
    negative_label: int = 0
    amount: str = "var38"
    code: str = "var3"
    sentinel: float = -999999.0
    usual_code: float = 2.0
    by_position: bool = False

    def __post_init__(self) -> None:
        validate_negative_label(self.negative_label)


STANDARD_LAYOUT = Layout()
STANDARD_FEATURES = tuple(f"var{number}" for number in range(1, 241))


def is_feature(column: str) -> bool:
    """Return whether a column of a wide table is a feature."""
    return column not in ROLE_COLUMNS and not column.startswith("_")


def feature_columns(df: DataFrame) -> list[str]:
    """Return the feature column names of a wide table, in schema order."""
    return [column for column in df.columns if is_feature(column)]
