"""Document keys, and helpers that add result columns while preserving all other columns."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, translate, when

# Ids may be null or duplicated, so a document is keyed by its id and a hash of its text. Rows that
# match on both are the same document. Documents with a null id sort last by this key.
KEY = ["doc_rank", "doc_hash"]
KEY_SQL = [
    "coalesce(bigint(doc_id), 9223372036854775807L) AS doc_rank",
    "xxhash64(doc_id, text) AS doc_hash",
]


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def unused_column_name(df: DataFrame) -> str:
    """Return a name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    name = "_result"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once. Existing columns of the same name are overwritten."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def text_update_columns(
    documents: DataFrame, text: Column, is_changed: Column, old_length: Column
) -> dict[str, Column]:
    """Return the update expressions for ``text`` and, if the column exists, ``n_chars``."""
    if "n_chars" not in documents.columns:
        return {"text": text}
    length = F.length(text).cast(documents.schema["n_chars"].dataType)
    return {"text": text, "n_chars": when(is_changed, length).otherwise(old_length)}
