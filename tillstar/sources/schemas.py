"""Schema inference and evolution for feeds, with state persisted between runs."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Self

from pyspark.sql.types import DataType

from tillstar.functions.json_fields import NESTED
from tillstar.functions.text import INTEGER_TYPES
from tillstar.sources.files import Journal, StorePath
from tillstar.sources.frames import parse_column_types, to_sql_type

NUMERIC_TYPES = (*INTEGER_TYPES, "float", "double")
# A double can represent every integer up to this value exactly.
MAX_EXACT_DOUBLE_INT = 2**53

# Types observed per field, with both fields and types in descending order of frequency.
ObservedTypes = Mapping[str, Sequence[str]]


def widened(known: str, other: str) -> str:
    """Return the common widened type if both types are numeric, otherwise `known`."""
    if known == other or not {known, other} <= set(NUMERIC_TYPES):
        return known
    if {known, other} <= set(INTEGER_TYPES):
        return max(known, other, key=INTEGER_TYPES.index)
    return "double"


def build_lossless_widening_check(
    value_expr: str, known: str | None, other: str | None
) -> str:
    """Build a SQL predicate checking that a value widens losslessly, or `true` if all values do."""
    if known != "bigint" or widened(known, other) != "double":
        return "true"
    return f"{value_expr} BETWEEN -{MAX_EXACT_DOUBLE_INT} AND {MAX_EXACT_DOUBLE_INT}"


@dataclass(frozen=True)
class TrackedField:
    """A field's observed types (`seen`) and resolved column type (`takes`).

    The type is inferred from the first values. It widens from integer to floating point if no
    stored value loses precision. Unexpected strings are rescued instead of changing the type.
    """

    seen: Sequence[str] = ()
    takes: str | None = None
    is_hinted: bool = False
    has_column: bool = True

    @property
    def column_type(self) -> str:
        """The column's SQL type. Nested JSON values are stored as strings."""
        return "string" if self.takes in (None, NESTED) else self.takes

    def meeting(self, observed_types: Sequence[str]) -> Self:
        """Return a copy with the observed types merged in, widening its type unless hinted."""
        seen = sorted({*self.seen, *observed_types})
        if self.is_hinted or not observed_types:
            return replace(self, seen=seen)
        return replace(
            self,
            seen=seen,
            takes=reduce(widened, observed_types, self.takes or observed_types[0]),
        )


@dataclass(frozen=True)
class TrackedSchema:
    """All known fields, keyed by case-sensitive name. Fields are never removed."""

    fields: Mapping[str, TrackedField] = field(default_factory=dict)

    @classmethod
    def declared(cls, schema: str | None) -> Self:
        """Create a schema from an explicit DDL string instead of inferring it."""
        column_types = parse_column_types(schema) if schema else {}
        return cls(
            {
                name: TrackedField(takes=data_type)
                for name, data_type in column_types.items()
            }
        )

    @property
    def columns(self) -> dict[str, TrackedField]:
        """The fields that are stored as columns."""
        return {
            name: tracked for name, tracked in self.fields.items() if tracked.has_column
        }

    @property
    def has_values(self) -> bool:
        """Whether any values have been observed, which schema inference requires."""
        return any(tracked.seen for tracked in self.fields.values())

    def pinned(self, hints: Mapping[str, str]) -> Self:
        """Return a copy with schema hints applied, overriding any inferred types."""
        fields = dict(self.fields)
        for name, hint in hints.items():
            hinted_type = to_sql_type(DataType.fromDDL(hint))
            fields[name] = replace(
                fields.get(name, TrackedField()), takes=hinted_type, is_hinted=True
            )
        return replace(self, fields=fields)

    def taking(self, name: str, data_type: str) -> Self:
        """Return a copy with the given column's type set to `data_type`."""
        updated_field = replace(self.fields[name], takes=data_type)
        return replace(self, fields={**self.fields, name: updated_field})

    def extended(
        self, observed_types: ObservedTypes, reserved_names: Collection[str] = ()
    ) -> Self:
        """Return the schema evolved to include newly observed fields and types.

        A field is tracked without a column, and its values are rescued, if its name collides
        case-insensitively with a column or one of `reserved_names` (Spark column names are
        case-insensitive), or if it would trigger Spark SQL variable substitution.
        """
        fields = dict(self.fields)
        disallowed_names = {name.lower() for name in ("", *reserved_names)}
        column_names = {name.lower() for name in self.columns}
        for name, types in observed_types.items():
            if name not in fields:
                is_available = (
                    name.lower() not in disallowed_names
                    and name.lower() not in column_names
                )
                has_column = is_available and "${" not in name
                fields[name] = TrackedField(has_column=has_column)
                if has_column:
                    column_names.add(name.lower())
            fields[name] = fields[name].meeting(types)
        return replace(self, fields=fields)


class SchemaStore:
    """File-based store for a feed's schema version history."""

    def __init__(self, folder: StorePath):
        self._journal = Journal(folder)

    def current(self) -> TrackedSchema | None:
        """Return the latest stored schema, or None before the first run."""
        version = self._journal.last_number()
        return self._read(version) if version else None

    def save(self, schema: TrackedSchema) -> None:
        self._journal.write(self._journal.last_number() + 1, asdict(schema))

    def _read(self, version: int) -> TrackedSchema:
        fields = self._journal.read(version)["fields"]
        return TrackedSchema(
            {name: TrackedField(**state) for name, state in fields.items()}
        )
