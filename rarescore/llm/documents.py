"""Column helpers for documents, which have an integer ``doc_id``, ``text`` and any other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Prepare text for Python UDFs: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def document_key() -> Column:
    """Build a non-null join key from the id and text hash, so null or duplicate ids still join."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("identity")


def wrap_in_struct(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with helper columns."""
    return docs.select(F.struct("*").alias("row"), *columns)
