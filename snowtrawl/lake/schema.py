"""Lake table schemas as field trees, with schema evolution for reading older rows.

Nesting depth depends on the input, so this module avoids recursion and expressions that grow with depth.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import lit, to_variant_object

from snowtrawl.functions.columns import quoted

RECORD_COLUMN = "_record"

# An observed (path, kind) pair. None in the path denotes array elements.
DiscoveredField = tuple[Sequence[str | None], str]

# Storage types for kinds whose name is not itself a storage type.
_STORED_TYPES = {"void": "string", "number": "variant", "mixed": "variant"}
# Types exposed to readers in place of those variants.
PLAIN_TYPES = {"number": "double", "mixed": "string"}


@dataclass(repr=False, eq=False)
class Field:
    """A schema node holding the value kinds observed at one path, its child fields and its array element."""

    column: str = ""
    kinds: set[str] = field(default_factory=set)
    fields: dict[str, Field] = field(default_factory=dict)
    element: Field | None = None
    _taken_columns: set[str] = field(default_factory=lambda: {RECORD_COLUMN})

    @classmethod
    def tree(cls, discovered_fields: Iterable[DiscoveredField]) -> Field:
        """Build a table's schema tree and return its root. Appending fields never renames an existing column."""
        root = cls(kinds={"object"})
        for path, kind in discovered_fields:
            node = root
            for name in path:
                node = node._child(name)
            node.kinds |= {kind} - {"void"}
        return root

    @property
    def kind(self) -> str:
        """The narrowest kind that can represent all observed values.

        A mix of bigint and double widens to ``number``, and any other mix to ``mixed``. Both are stored as
        variants, which preserve each value's JSON type and full precision.
        """
        if not self.kinds:
            return "void"
        if self.kinds == {"bigint", "double"}:
            return "number"
        kind, *other_kinds = self.kinds
        is_empty_container = (kind == "object" and not self.fields) or (
            kind == "array" and not self.element
        )
        return "mixed" if other_kinds or is_empty_container else kind

    def ddl(self, json_names: bool = False, plain: bool = False) -> str:
        """Return the type as a DDL string, using either column names or original JSON names for struct fields."""
        scalar_types = _STORED_TYPES | PLAIN_TYPES if plain else _STORED_TYPES
        tokens, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                tokens.append(node)
            elif node.kind == "array":
                stack += [">", node.element, "array<"]
            elif node.kind == "object":
                stack.append(">")
                for name, child in reversed(node.fields.items()):
                    stack += [
                        child,
                        f"{quoted(name if json_names else child.column)}: ",
                        ", ",
                    ]
                stack[-1] = "struct<"
            else:
                tokens.append(scalar_types.get(node.kind, node.kind))
        return "".join(tokens)

    def walk(self) -> Iterator[Field]:
        """Yield this field and all its descendants."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += filter(None, [node.element, *node.fields.values()])

    def has_kind(self, *kinds: str) -> bool:
        """Return whether this field or any descendant has one of the given kinds."""
        return any(node.kind in kinds for node in self.walk())

    def convert(self, value: Column) -> Column:
        """Cast a variant or a scalar to this field's type."""
        return value.cast(self.ddl(json_names=True)).cast(self.ddl())

    def upgrade(self, value: Column, old_field: Field | None) -> Column:
        """Cast a value stored under an older version of this field, converting nested types through a variant."""
        if old_field is None or old_field.kind == "void":
            return lit(None).cast(self.ddl())
        if old_field.kind in ("object", "array"):
            value = to_variant_object(value.cast(old_field.ddl(json_names=True)))
        return self.convert(value)

    def only_adds_to(self, old_field: Field) -> bool:
        """Return whether the only changes since ``old_field`` are new struct fields, which Parquet reads as null."""
        stack = [(self, old_field)]
        while stack:
            current, previous = stack.pop()
            if _STORED_TYPES.get(current.kind, current.kind) != _STORED_TYPES.get(
                previous.kind, previous.kind
            ):
                return False
            if current.kind == "array":
                stack.append((current.element, previous.element))
            elif current.kind == "object":
                stack += (
                    (current.fields[name], child)
                    for name, child in previous.fields.items()
                )
        return True

    def _child(self, name: str | None) -> Field:
        if name is None:
            self.element = self.element or Field()
            return self.element
        if name not in self.fields:
            self.fields[name] = Field(self._free_column_name(name))
        return self.fields[name]

    def _free_column_name(self, name: str) -> str:
        """Reserve a sanitised, unique column name, since JSON keys may contain any character or differ only in case."""
        column = re.sub(r"\W", "_", name) or "_"
        while column.casefold() in self._taken_columns:
            column += "_"
        self._taken_columns.add(column.casefold())
        return column
