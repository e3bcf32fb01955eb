"""Folder layout and catalog naming for a data lake."""

import re
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession

from tillstar.sources import catalog
from tillstar.sources.files import StorePath
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.table import Table


def validate_name(name: str) -> str:
    """Validate that a name is safe in paths and SQL. An empty name would target a whole layer."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"a name must be a letter followed by letters, digits or _: {name!r}"
        )
    return name


class Lake:
    """A data lake with `source`, `bronze`, `silver`, `gold` and `state` folders under one root.

    The tables of a layer are registered in the catalog schema `<name>_<layer>`.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "lake"):
        self.spark = spark
        self.root = StorePath(spark, root).resolve()
        self.name = validate_name(name)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake with unique catalog names, kept until the application exits."""
        return cls(
            spark, str(new_scratch_path(spark, "lake")), f"lake_{uuid4().hex[:12]}"
        )

    def source(self, dataset: str) -> StorePath:
        """Return the landing folder for a dataset's input files."""
        return self.folder("source", dataset)

    def state(self, job_name: str) -> StorePath:
        """Return the folder that stores a job's checkpoint and schema."""
        return self.folder("state", job_name)

    def folder(self, layer: str, name: str) -> StorePath:
        return self.root / layer / validate_name(name)

    def catalog_name(self, layer: str, name: str) -> str:
        return f"{self.name}_{layer}.{validate_name(name)}"

    def bronze(self, dataset: str) -> Table:
        """Return a dataset's bronze table. It is append-only, so Spark can read it directly."""
        return Table(self.folder("bronze", dataset))

    def table(
        self, layer: str, name: str, partition_by: str | None = None, **table_options
    ) -> Table:
        """Return a table in the given layer. It is registered in the catalog on first write."""
        folder = self.folder(layer, name)
        return Table(
            folder, self.catalog_name(layer, name), partition_by, **table_options
        )

    def catalog_schema(self, layer: str) -> str:
        """Return the name of a layer's catalog schema, creating the schema if needed."""
        catalog.create_schema(
            self.spark, f"{self.name}_{layer}", str(self.root / layer)
        )
        return f"{self.name}_{layer}"

    def attach(self, layer: str, name: str, path: str) -> str:
        """Register Parquet data in place as an external table in a layer and return its name."""
        self.catalog_schema(layer)
        location = str(StorePath(self.spark, path).resolve())
        catalog.register_folder(self.spark, self.catalog_name(layer, name), location)
        return self.catalog_name(layer, name)
