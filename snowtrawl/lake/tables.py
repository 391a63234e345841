"""Append to and read from lake tables.

Whenever a table's schema changes, later batches go to a new *generation* of Parquet files. An append
never modifies existing files; a read upgrades each generation to the current schema and unions them,
until ``lake.rewriting`` compacts them into one.

In addition to its fields, every row has a ``_record`` metadata struct that identifies its source record.
``_record.payload`` retains the raw text when the typed columns may be lossy: if a number may exceed
double precision, or if its batch had more paths than could be typed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, reduce
from itertools import starmap
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit

from snowtrawl.functions.columns import quoted
from snowtrawl.functions.json import json_field
from snowtrawl.lake.findings import discover_fields_by_table
from snowtrawl.lake.schema import PLAIN_TYPES, RECORD_COLUMN, Field, DiscoveredField
from snowtrawl.sources.store import Run, Store
from snowtrawl.sources.table import Table

CATALOG_DOCUMENT = "lake_catalog"

# A number with this many digits may exceed double precision.
_LONG_NUMBER_PATTERN = "[0-9.]{16}"
_RECORD_TYPE = """struct<topic: string, partition_nr: int, record_offset: bigint,
    record_ts: timestamp, record_key: string, payload: string>"""
_PARSED_PAYLOAD_SQL = f"parse_json({RECORD_COLUMN}.payload)"


@dataclass(frozen=True)
class CatalogEntry:
    """Catalog metadata for a table.

    Attributes:
        findings: The discovered (path, kind) pairs, in order of discovery.
        generations: For each generation, the number of findings when it was created.
        first_live: Index of the first live generation. Earlier ones have been compacted into it.
        is_partial: Whether some rows have paths that are stored only in their raw payload.
        rewritten_with: The settings used for the last rewrite.
    """

    findings: Sequence[DiscoveredField] = ()
    generations: Sequence[int] = ()
    first_live: int = 0
    is_partial: bool = False
    rewritten_with: dict[str, Any] | None = None


class Lake:
    """The lake tables of a store. Each is read as a snapshot taken when this instance first accessed it."""

    def __init__(self, store: Store):
        self.store = store
        self.entry = cache(self._read_entry)

    def table_names(self) -> list[str]:
        return [
            name
            for name in self.store.folder.names(CATALOG_DOCUMENT)
            if self.entry(name).generations
        ]

    def schema(self, name: str) -> Field:
        """Return a table's current schema, or an empty schema if the table does not exist."""
        return Field.tree(self.entry(name).findings)

    def generations(self, name: str) -> list[Table]:
        """Return a table's live generations as store tables, oldest first."""
        return [table for table, _ in self._live_generations(name)]

    def append(self, run: Run, records: DataFrame, field_stats: DataFrame) -> None:
        """Append routed records to their tables, creating tables and evolving schemas as needed.

        Args:
            field_stats: The output of ``compute_field_stats`` for the same records, grouped by ``table_name``.
        """
        for name, findings, is_complete in discover_fields_by_table(
            field_stats, lambda name: self.entry(name).findings
        ):
            old_entry = self.entry(name)
            schema = Field.tree(findings)
            entry = replace(
                old_entry,
                findings=findings,
                generations=sorted({*old_entry.generations, len(findings)}),
                is_partial=old_entry.is_partial or not is_complete,
            )
            if entry != old_entry:
                self.put_entry(run, name, entry)
            typed_df = _to_typed_rows(
                records.filter(col("table_name") == name), schema, is_complete
            )
            run.append(
                _get_generation_table(name, len(entry.generations) - 1, schema),
                typed_df,
            )

    def put_entry(self, run: Run, name: str, entry: CatalogEntry) -> None:
        run.put_document(f"{CATALOG_DOCUMENT}/{name}", vars(entry))

    def read(self, name: str, plain: bool = True) -> DataFrame:
        """Read a table with its current schema. The result is empty if the table does not exist.

        A field with both integer and fractional values is returned as a double, and one with any other
        mix of JSON types as a string. If ``plain`` is false, both are variants. Generations that differ
        only by added fields are read in a single scan.
        """
        current_schema, scans = self.schema(name), []
        for table, schema in reversed(self._live_generations(name)):
            if not scans or not scans[-1][1].only_adds_to(schema):
                scans.append((table, schema, []))
            scans[-1][2].extend(self.store.parts(table))
        dfs = [
            _upgrade_schema(self.store.load(table, folders), schema, current_schema)
            for table, schema, folders in scans
        ]
        df = (
            reduce(DataFrame.union, dfs)
            if dfs
            else _get_generation_table(name, 0, current_schema).empty(self.store.spark)
        )
        casts = {
            field.column: col(quoted(field.column)).cast(field.ddl(plain=True))
            for field in current_schema.fields.values()
            if plain and field.has_kind(*PLAIN_TYPES)
        }
        return df.withColumns(casts)

    def select(
        self, name: str, /, *columns: Column, **fields: tuple[str, str]
    ) -> DataFrame:
        """Select ``_record``, ``columns`` and the given fields as fixed types, regardless of schema evolution.

        Args:
            fields: Maps each column name to (dotted JSON path, type). The column is null where the field
                is missing or its value does not fit the type, as in ``json_field``.
        """
        schema = self.schema(name)
        is_partial = self.entry(name).is_partial

        def extract_field(path: str, data_type: str) -> Column:
            typed_col = _extract_typed_field(schema, path, data_type)
            return (
                coalesce(json_field(path, data_type, _PARSED_PAYLOAD_SQL), typed_col)
                if is_partial
                else typed_col
            )

        field_cols = (
            extract_field(*spec).alias(alias) for alias, spec in fields.items()
        )
        return self.read(name, plain=False).select(RECORD_COLUMN, *columns, *field_cols)

    def filled_fields(self, name: str) -> Column:
        """Return an expression for ``select`` that counts a row's non-null top-level fields."""
        not_null_checks = ", ".join(
            f"{column} IS NOT NULL"
            + (f" AND NOT is_variant_null({column})" if kind in PLAIN_TYPES else "")
            for column, kind in (
                (quoted(field.column), field.kind)
                for field in self.schema(name).fields.values()
            )
        )
        values = f"map_values(CAST({_PARSED_PAYLOAD_SQL} AS map<string, variant>))"
        payload_count = (
            f"array_size(filter({values}, each -> NOT is_variant_null(each)))"
        )
        return expr(
            f"coalesce({payload_count}, size(array_remove(array({not_null_checks or 'false'}), false)))"
        )

    def _read_entry(self, name: str) -> CatalogEntry:
        entry = CatalogEntry(
            **self.store.read_document(f"{CATALOG_DOCUMENT}/{name}") or {}
        )
        return replace(
            entry, findings=[(tuple(path), kind) for path, kind in entry.findings]
        )

    def _live_generations(self, name: str) -> list[tuple[Table, Field]]:
        entry = self.entry(name)
        schemas = (
            Field.tree(entry.findings[:nr_findings])
            for nr_findings in entry.generations[entry.first_live :]
        )
        return [
            (_get_generation_table(name, generation, schema), schema)
            for generation, schema in enumerate(schemas, entry.first_live)
        ]


def resolve_field_path(schema: Field, path: str) -> tuple[Field, str, str]:
    """Resolve a dotted JSON path to its deepest typed field, that field's SQL column and the remaining path."""
    segments = path.split(".")
    field = schema
    columns = []
    while segments and field.kind == "object" and segments[0] in field.fields:
        field = field.fields[segments.pop(0)]
        columns.append(quoted(field.column))
    return field, ".".join(columns), ".".join(segments)


def _get_generation_table(name: str, generation: int, schema: Field) -> Table:
    columns = {field.column: field.ddl() for field in schema.fields.values()}
    return Table(f"lake/{name}/v{generation}", {RECORD_COLUMN: _RECORD_TYPE, **columns})


def _upgrade_schema(
    df: DataFrame, old_schema: Field, current_schema: Field
) -> DataFrame:
    def upgrade_column(name: str, field: Field) -> Column | str:
        old_field = old_schema.fields.get(name)
        if old_field and old_field.ddl() == field.ddl():
            return quoted(field.column)
        return field.upgrade(col(quoted(field.column)), old_field).alias(field.column)

    if old_schema.ddl() == current_schema.ddl():
        return df
    return df.select(
        RECORD_COLUMN, *starmap(upgrade_column, current_schema.fields.items())
    )


def _to_typed_rows(records: DataFrame, schema: Field, is_complete: bool) -> DataFrame:
    may_lose_precision = (
        f"payload RLIKE '{_LONG_NUMBER_PATTERN}'"
        if schema.has_kind("double", "number")
        else "false"
    )
    payload_sql = (
        f"if({may_lose_precision}, payload, NULL)" if is_complete else "payload"
    )
    metadata_sql = f"struct(topic, partition_nr, record_offset, record_ts, record_key, {payload_sql})"
    row = schema.convert(col("document"))
    return records.select(
        expr(f"{metadata_sql} AS {RECORD_COLUMN}"), inline(array(row))
    )


def _extract_typed_field(schema: Field, path: str, data_type: str) -> Column:
    field, column_sql, subpath = resolve_field_path(schema, path)
    if column_sql and field.kind in PLAIN_TYPES:
        return json_field(subpath, data_type, column_sql)
    if not subpath and field.kind in ("object", "array") and "<" in data_type:
        return json_field(
            "",
            data_type,
            f"to_variant_object(CAST({column_sql} AS {field.ddl(json_names=True)}))",
        )
    if not subpath and (
        field.kind == data_type or (field.kind, data_type) == ("bigint", "double")
    ):
        return expr(f"CAST({column_sql} AS {data_type})")
    return lit(None).cast(data_type)
