"""Version metadata, stored with each commit's files, that describes the resulting table state."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self

from tillstar.functions.sql import quote_literal, quoted

# Maps each input's name to its last processed offset: a batch id or a version number.
Progress = Mapping[str, int]

# A table's directory levels, outermost first. Plain Spark reads them as partition columns.
SEGMENT = "_segment"
BATCH = "_batch"
SIDE = "_side"
PARTITION_COLUMNS = (SEGMENT, BATCH, SIDE)
# Batch number reserved for rewritten rows. Incremental readers skip it.
REWRITTEN = 0


class Segment(NamedTuple):
    """A folder of batches that share one schema, numbered by the version that created it."""

    number: int
    schema: str
    has_files: bool = False
    has_side: bool = False

    @property
    def name(self) -> str:
        return f"{SEGMENT}={self.number}"


@dataclass(frozen=True)
class Version:
    """The state of a table after commit `number`.

    `replaced` pairs partition values, as strings, with the batch that last overwrote them.
    `is_corrected` indicates whether rows in the side partition may supersede other rows.
    """

    number: int = 0
    schema: str | None = None
    partition_by: str | None = None
    keys: Sequence[str] = ()
    awaiting: Sequence[str] = ()
    segments: Sequence[Segment] = ()
    replaced: Sequence[tuple[str | None, int]] = ()
    is_corrected: bool = False
    progress: Progress = field(default_factory=dict)

    @classmethod
    def from_json(cls, data: dict) -> Self:
        return cls(
            **{**data, "segments": [Segment(*values) for values in data["segments"]]}
        )

    def covers(self, progress: Progress | None) -> bool:
        """Return whether this version already includes every offset in `progress`."""
        return bool(progress) and all(
            name in self.progress and offset <= self.progress[name]
            for name, offset in progress.items()
        )

    def live_folders_sql(self) -> str:
        """Build a predicate on partition columns only, so Spark prunes folders that aren't live."""
        predicates = [f"{BATCH} <= {self.number}"]
        for value, batch in self.replaced:
            literal = "NULL" if value is None else quote_literal(value)
            partition = f"CAST({quoted(self.partition_by)} AS string)"
            predicates.append(
                f"({BATCH} >= {batch} OR {partition} IS DISTINCT FROM {literal})"
            )
        return " AND ".join(predicates)

    def superseded_sql(self) -> str:
        """Build the join condition matching a `stored` row to a newer `correction` of its key."""
        key_conditions = (
            f"stored.{quoted(key)} <=> correction.{quoted(key)}" for key in self.keys
        )
        return " AND ".join([*key_conditions, f"stored.{BATCH} < correction.{BATCH}"])
