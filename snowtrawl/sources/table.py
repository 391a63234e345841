"""Table schema and file format definitions."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Whole JSON documents do not benefit from Parquet's encodings and compress poorly with its default codec.
DOCUMENT_CODEC = "zstd"

# Spark's CSV defaults trim spaces, rewrite line breaks, and treat backslash or NUL as an escape.
_LOSSLESS_CSV = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_MICROS_FORMAT,
}

_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"timestampFormat": TIMESTAMP_MICROS_FORMAT, "ignoreNullFields": "false"},
    # Multiline CSV files are not splittable across tasks, so limit their size.
    "csv": {**_LOSSLESS_CSV, "maxRecordsPerFile": "1000000"},
}


def _get_read_options(file_format: str) -> dict[str, str]:
    if file_format == "json":
        return {"timestampFormat": TIMESTAMP_MICROS_FORMAT, "mode": "FAILFAST"}
    if file_format == "csv":
        # An unquoted empty field is null regardless of nullValue. A random sentinel never matches
        # real data, so quoted empty strings are preserved.
        null_sentinel = uuid.uuid4().hex
        return {
            **_LOSSLESS_CSV,
            "multiLine": "true",
            "mode": "FAILFAST",
            "nullValue": null_sentinel,
        }
    return {}


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        columns: Mapping of column name to Spark SQL type. If empty, the schema is inferred from the Parquet files.
        key: Primary key columns, for tables that support upserts.
        defaults: SQL default expressions for missing columns. Columns without one default to null.
        compression: Compression codec for new files. Defaults to the session's codec.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    compression: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def extended(self, **columns: str) -> Table:
        """Return a copy with extra columns, which are not visible to readers using the original schema."""
        return replace(self, columns={**self.columns, **columns})

    def under(self, subdir: str) -> Table:
        """Return a copy of this definition located in a subdirectory of the store."""
        return replace(self, name=f"{subdir}/{self.name}")

    def declared_like(self, df: DataFrame) -> Table:
        """Return this table if it declares a schema, otherwise a copy with the schema of ``df``."""
        return self if self.columns else replace(self, columns=dict(df.dtypes))

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the declared schema, filling missing columns with their defaults."""
        if not self.columns:
            return df
        column_exprs = {**self.defaults, **{name: f"`{name}`" for name in df.columns}}
        return df.selectExpr(
            *(
                f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        return self.conform(spark.range(0).limit(0).select())

    def load(
        self, spark: SparkSession, paths: Sequence[str], **options: str
    ) -> DataFrame:
        """Read files with the declared schema, failing on malformed JSON or CSV records."""
        reader = spark.read.format(self.file_format)
        if self.columns:
            reader = reader.schema(self.ddl)
        return reader.options(**_get_read_options(self.file_format), **options).load(
            list(paths)
        )

    def save(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a directory that must not already exist."""
        writer = df.write.format(self.file_format).options(
            **_WRITE_OPTIONS[self.file_format]
        )
        if self.compression:
            writer = writer.option("compression", self.compression)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").save(
            path
        )
