"""Join keys that identify documents regardless of id uniqueness or other columns.

A document's composite key is its ``doc_id`` plus a ``checksum`` of its text. Results therefore join
back to the right text even when ids are null or duplicated, and rows with the same key share them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.llm.batches import sanitized_text

DOCUMENT_KEYS = ["doc_id", "checksum"]


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``checksum``, non-null ``text`` and a ``row`` struct of input columns."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(F.col("text").cast("string")).alias("checksum"),
        sanitized_text().alias("text"),
        F.struct("*").alias("row"),
    )


def unwrap_documents(wrapped_docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct and append ``extra_cols``, replacing columns of the same name."""
    passthrough_cols = (
        name
        for name in wrapped_docs.schema["row"].dataType.names
        if name.lower() not in extra_cols
    )
    return wrapped_docs.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in extra_cols.items()),
    )
