"""Parquet-backed tables with atomic commits.

Spark writes each batch to a hidden staging folder. A single rename then commits it under its
batch number, together with version metadata that records the input progress:

    orders/_segment=1/_batch=1/year=2024/part-0.parquet
    orders/_segment=1/_batch=2/year=2024/part-0.parquet

An append-only table, such as bronze, is therefore an ordinary Parquet folder. An overwrite
starts a new segment and leaves the old one in place for in-flight queries. Committed files are
never modified or deleted.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from itertools import pairwise
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.sql import column, quoted
from tillstar.sources import catalog
from tillstar.sources.files import StorePath, escape_glob, find_last_consecutive_number
from tillstar.sources.frames import (
    align_to_schema,
    parse_column_types,
    create_empty_df,
    union_all,
)
from tillstar.sources.schemas import (
    NUMERIC_TYPES,
    build_lossless_widening_check,
    widened,
)
from tillstar.sources.versions import (
    BATCH,
    REWRITTEN,
    SEGMENT,
    SIDE,
    Progress,
    Segment,
    Version,
)
from tillstar.sources.writing import write_parquet

VERSION_METADATA_FILE = "_version.json"
STAGING_FOLDER = "_drafts"

DataFrameFilter = Callable[[DataFrame], DataFrame]

logger = logging.getLogger(__name__)


class Table:
    """A table stored in a folder, with an optional catalog `name` and partition column.

    With a declared `schema`, the table reads as empty before its first write. Writes commit the
    `progress` of their input together with the data, so replaying such a write is a no-op.

    A table with `keys` supports merge-on-read updates. Corrections go to a small side partition,
    and readers exclude older rows with the same keys. Pending rows, which are non-null in any of
    the `awaiting` columns, are stored there too, so they can be found without a full table scan.
    """

    def __init__(
        self,
        path: StorePath,
        name: str | None = None,
        partition_by: str | None = None,
        schema: str | None = None,
        keys: Sequence[str] = (),
        awaiting: Sequence[str] = (),
    ):
        self.spark = path.spark
        self.path = path
        self.name = name
        self.partition_by = partition_by
        self.keys = list(keys)
        self._unwritten = Version(0, schema, partition_by, self.keys, list(awaiting))

    @classmethod
    def by_path(cls, spark: SparkSession, path: str, name: str | None = None) -> Self:
        """Open the table at `path`, using its stored partitioning and keys."""
        folder = StorePath(spark, path).resolve()
        metadata = cls(folder)._note()
        if not metadata.number:
            raise FileNotFoundError(f"there is no table in {path}")
        return cls(
            folder, name, metadata.partition_by, None, metadata.keys, metadata.awaiting
        )

    @classmethod
    def by_name(cls, spark: SparkSession, name: str) -> Self:
        """Open a writable table by its catalog name."""
        return cls.by_path(spark, catalog.get_table_folder(spark, name), name)

    @property
    def label(self) -> str:
        """This table's key in downstream tables' progress. It is stable if the lake is moved."""
        return "/".join(str(self.path).split("/")[-2:])

    def exists(self) -> bool:
        return bool(self._segment_numbers())

    def version(self) -> Version:
        """Return the latest version, validating its partitioning and keys."""
        version = self._note()
        if version.partition_by != self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {version.partition_by or 'no column'}"
            )
        if version.keys != self.keys:
            raise ValueError(f"{self.path} has the keys {version.keys}")
        return version

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot at `version` (the latest by default), unaffected by later writes."""
        return self._rows(version or self.version())

    def read_narrowed(
        self, narrow: DataFrameFilter, version: Version | None = None
    ) -> DataFrame:
        """Like `narrow(read())`, but apply `narrow` before the anti-join with corrections.

        `narrow` must operate row by row and preserve the keys and the added `BATCH` column.
        """
        return self._rows(version or self.version(), narrow=narrow)

    def read_uncorrected(self, version: Version | None = None) -> DataFrame:
        """Read current and superseded rows with a plain scan, so skew is cheap to measure."""
        return self._rows(replace(version or self.version(), is_corrected=False))

    def read_side(self, version: Version) -> DataFrame:
        """Read only the side partition, which includes all pending rows."""
        return self._rows(version, side_only=True)

    def read_loads(self, after_version: int, version: Version) -> DataFrame | None:
        """Read rows loaded after `after_version`, even if since replaced; None if no new loads."""
        scans = []
        for start, end in pairwise([*self._segment_numbers(), version.number + 1]):
            folder = self.path / f"{SEGMENT}={start}"
            unread = range(max(start, after_version + 1), min(end, version.number + 1))
            if batches := [
                f"{BATCH}={n}" for n in unread if (folder / f"{BATCH}={n}").exists()
            ]:
                scans.append(
                    self._scan(self._note(start).segments[-1], batches, version.schema)
                )
        return union_all(scans) if scans else None

    def stream_loads(self) -> DataFrame:
        """Read loaded rows as a Spark file stream. Rewritten rows are not emitted again."""
        schema = self.version().schema
        root = str(self.path)
        reader = self.spark.readStream.schema(f"{self._on_disk(schema)}, {SEGMENT} int")
        batch_glob = f"{escape_glob(root)}/{SEGMENT}=*/{BATCH}=[1-9]*"
        return align_to_schema(
            reader.option("basePath", root).parquet(batch_glob), schema
        )

    def read_by_name(self) -> DataFrame:
        """Read the table through the catalog, as SQL users see it."""
        self.register()
        return self.spark.table(self.name)

    def unused_folders(self, keep: int = 1) -> list[StorePath]:
        """List segments unreferenced by the latest `keep` versions, and orphaned staging folders.

        They are safe to delete while no job is writing and no reader needs an older version.
        """
        oldest_retained = self._note(self.version().number - keep + 1)
        first_used = oldest_retained.segments[0].number if oldest_retained.number else 0
        unused = [f"{SEGMENT}={n}" for n in self._segment_numbers() if n < first_used]
        unused += [
            f"{STAGING_FOLDER}/{name}" for name in (self.path / STAGING_FOLDER).names()
        ]
        return [self.path / name for name in unused]

    def create(self, df: DataFrame) -> None:
        """Create the table from `df`, failing if it already exists."""
        if self.exists():
            raise FileExistsError(f"table {self.name or self.path} exists already")
        self.amend(self._unwritten, df)

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append rows. Repeated appends never trigger a read or rewrite of existing rows."""
        if base := self.begin(progress):
            self.amend(base, df, progress)

    def overwrite(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        rewritten_df: DataFrame | None = None,
    ) -> None:
        """Replace all rows with `df` and `rewritten_df`.

        Incremental readers receive only `df`, as they have already consumed `rewritten_df`.
        """
        base = self.version()
        batches = {base.number + 1: df} | (
            {} if rewritten_df is None else {REWRITTEN: rewritten_df}
        )
        self._publish(self._emptied(base), batches, progress)

    def overwrite_partition(self, value: object, df: DataFrame) -> None:
        """Overwrite one partition with the matching rows of `df`, leaving the others intact."""
        base = self.without_partition(self.version(), value)
        self.amend(base, df.where(F.col(self.partition_by).eqNullSafe(value)))

    def begin(self, progress: Progress | None = None) -> Version | None:
        """Return the base version for the next write, or None if `progress` is already committed.

        A replay still syncs the catalog, as the previous run may have stopped before doing so.
        """
        base = self.version()
        if not base.covers(progress):
            return base
        self.register(base)
        return None

    def without_partition(self, base: Version, value: object) -> Version:
        """Return a copy of `base` with one partition marked as replaced by the next write."""
        if not self.partition_by:
            raise ValueError(f"table {self.name or self.path} is not partitioned")
        text = (
            value
            if value is None
            else str(value).lower() if type(value) is bool else str(value)
        )
        return replace(
            base, replaced=list((dict(base.replaced) | {text: base.number + 1}).items())
        )

    def amend(
        self, base: Version, df: DataFrame, progress: Progress | None = None
    ) -> None:
        """Append rows on top of `base`. Rows where `SIDE` is true are upserted by key.

        Like `rewrite`, this fails if another write has been committed since `base`.
        """
        self._publish(base, {base.number + 1: df}, progress)

    def rewrite(
        self, base: Version, df: DataFrame, progress: Progress | None = None
    ) -> None:
        """Replace all rows of `base` with `df`, without emitting them to incremental readers."""
        self._publish(self._emptied(base), {REWRITTEN: df}, progress)

    def register(self, version: Version | None = None) -> None:
        """Create or update the catalog entry to point at `version` (the latest by default)."""
        version = version or self.version()
        if self.name and version.number:
            catalog.register_version(self.name, self.path, version)

    def _publish(
        self, base: Version, batches: Mapping[int, DataFrame], progress: Progress | None
    ) -> None:
        if not base.number and self.name and self.spark.catalog.tableExists(self.name):
            raise FileExistsError(
                f"the name {self.name} belongs to a table in another folder"
            )
        number = base.number + 1
        staging = self.path / STAGING_FOLDER / uuid4().hex[:12]
        batch_schema = (
            next(iter(batches.values())).drop(SIDE).schema.toNullable().toDDL()
        )
        schema = self._widened(base, batch_schema) if base.segments else batch_schema
        *prior_segments, segment = *base.segments, Segment(number, batch_schema)
        if prior_segments and parse_column_types(
            prior_segments[-1].schema
        ) == parse_column_types(batch_schema):
            segment = prior_segments.pop()

        entries, is_new = set(), segment.number == number
        for batch, df in batches.items():
            entries.update(
                self._write(
                    df, staging / f"{BATCH}={batch}" if is_new else staging, base
                )
            )
        has_side = f"{SIDE}=true" in entries
        segment = segment._replace(
            has_files=segment.has_files or bool(entries),
            has_side=segment.has_side or has_side,
        )
        version = replace(
            base,
            number=number,
            schema=schema,
            segments=[*prior_segments, segment],
            is_corrected=base.is_corrected or has_side and bool(base.segments),
            progress={**base.progress, **(progress or {})},
        )
        target = self.path / (
            segment.name if is_new else f"{segment.name}/{BATCH}={number}"
        )
        (staging / VERSION_METADATA_FILE).write_new(json.dumps(asdict(version)))
        if self.version().number != base.number:
            raise FileExistsError(
                f"another job has written version {number} of {self.label}"
            )
        staging.move_to(target)
        logger.info(
            "%s: version %d, %d bytes written", self.label, number, target.size()
        )
        self.register(version)

    def _write(self, df: DataFrame, folder: StorePath, base: Version) -> list[str]:
        """Write one batch, and return the entries of its folder."""
        partition_cols = [self.partition_by] if self.partition_by else []
        path = folder
        side_conditions = [
            f"{quoted(name)} IS NOT NULL"
            for name in base.awaiting
            if name in df.columns
        ]
        side_conditions += [f"{SIDE} IS TRUE"] if SIDE in df.columns else []
        if side_conditions and not self.keys:
            raise ValueError(
                f"{self.label} has no keys, so its rows cannot be corrected"
            )
        if side_conditions:
            df, partition_cols = df.withColumn(
                SIDE, F.expr(" OR ".join(side_conditions))
            ), [SIDE, *partition_cols]
        elif self.keys:
            path = folder / f"{SIDE}=false"
        write_parquet(df, path, partition_cols)
        return path.names()

    def _widened(self, base: Version, batch_schema: str) -> str:
        """Merge the table and batch schemas, allowing a type change only if it is lossless."""
        types = parse_column_types(base.schema)
        for name, new_type in parse_column_types(batch_schema).items():
            old_type = types.setdefault(name, new_type)
            both_numeric = {old_type, new_type} <= set(NUMERIC_TYPES)
            types[name] = widened(old_type, new_type) if both_numeric else new_type
            if types[name] != old_type:
                lossless_sql = (
                    build_lossless_widening_check(quoted(name), old_type, new_type)
                    if both_numeric
                    else "false"
                )
                lossy_df = self.read(base).where(
                    column(name).isNotNull() & ~F.expr(lossless_sql)
                )
                if not lossy_df.isEmpty():
                    raise ValueError(
                        f"{self.label} holds {name} as {old_type}; it cannot take {new_type}"
                    )
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in types.items()
        )

    def _rows(
        self,
        version: Version,
        side_only: bool = False,
        narrow: DataFrameFilter | None = None,
    ) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(
                f"table {self.name or self.path} has not been written yet"
            )
        scan_schema = f"{version.schema}, {BATCH} int"

        def scan_live_folders(side: bool) -> DataFrame:
            folders = [f"{BATCH}=*/{SIDE}=true" if side else ""]
            nonempty_segments = [
                s for s in version.segments if (s.has_side if side else s.has_files)
            ]
            if not nonempty_segments:
                return create_empty_df(self.spark, scan_schema)
            scans = (
                self._scan(segment, folders, scan_schema)
                for segment in nonempty_segments
            )
            return union_all(scans).where(version.live_folders_sql())

        df = (
            narrow(scan_live_folders(side_only))
            if narrow
            else scan_live_folders(side_only)
        )
        if version.is_corrected:
            stored_df = df.alias("stored")
            corrections_df = scan_live_folders(side=True).alias("correction")
            df = stored_df.join(
                corrections_df, F.expr(version.superseded_sql()), "left_anti"
            )
        return df.drop(BATCH)

    def _scan(self, segment: Segment, folders: Sequence[str], schema: str) -> DataFrame:
        root = str(self.path / segment.name)
        reader = self.spark.read.schema(self._on_disk(segment.schema)).option(
            "basePath", root
        )
        paths = [f"{escape_glob(root)}/{name}" for name in folders]
        return align_to_schema(reader.parquet(*paths), schema)

    def _on_disk(self, schema: str) -> str:
        return f"{schema}, {BATCH} int" + (f", {SIDE} boolean" if self.keys else "")

    def _emptied(self, base: Version) -> Version:
        return replace(base, segments=[], replaced=[], is_corrected=False)

    def _segment_numbers(self) -> list[int]:
        name_parts = (name.partition("=") for name in self.path.names())
        return sorted(
            int(number) for prefix, _, number in name_parts if prefix == SEGMENT
        )

    def _note(self, number: int | None = None) -> Version:
        """Read a version's metadata (the latest by default) from the folder its commit renamed."""
        segment_starts = [
            start
            for start in self._segment_numbers()
            if number is None or start <= number
        ]
        if not segment_starts:
            return self._unwritten
        folder = self.path / f"{SEGMENT}={segment_starts[-1]}"
        number = number or find_last_consecutive_number(
            lambda n: folder / f"{BATCH}={n}", after=segment_starts[-1]
        )
        commit_folder = (
            folder if number == segment_starts[-1] else folder / f"{BATCH}={number}"
        )
        return Version.from_json(
            json.loads((commit_folder / VERSION_METADATA_FILE).read_text())
        )
