"""Read sources that store their tables as versioned snapshots.

A version is a small manifest, `_versions/<number>.json`, that points to the stored copy of each master table and each
day partition of the fact tables. Copies are immutable, so reads are reproducible, and writing the manifest commits the
version atomically. The source `<folder>@v<number>` refers to that version, and `<folder>` to the latest.
"""

import json
import re
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shortfall.sources import storage
from shortfall.sources.partitioned import create_empty_df
from shortfall.sources.schemas import DAY_PARTITION, FACT_TABLES, SCHEMAS, SourceError

# Manifest keys for the single part of a master table, and for the partition of fact rows with a null timestamp.
WHOLE = "whole"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


class VersionPart(NamedTuple):
    copy: str
    fingerprint: str


@dataclass(frozen=True)
class Version:
    """A snapshot that lists the parts of each table. Version 0 has no tables and represents an unversioned folder."""

    spark: SparkSession
    folder: str
    number: int
    tables: dict[str, dict[str, VersionPart]]

    @property
    def source(self) -> str:
        """The source string pinned to this version, unaffected by later commits."""
        return f"{self.folder}@v{self.number}" if self.number else self.folder

    def copy_path(self, name: str, copy_id: str) -> str:
        return f"{self._table_path(name)}/copy={copy_id}"

    def read(self, name: str) -> DataFrame:
        """Read a table. Fact tables include their day partition column, which enables partition pruning in reports."""
        schema = stored_schema_ddl(name)
        part_paths = [
            self.copy_path(name, part.copy)
            + ("" if day == WHOLE else f"/{DAY_PARTITION}={day}")
            for day, part in self.tables[name].items()
        ]
        if not part_paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._table_path(name))
            .parquet(*part_paths)
            .drop("copy")
        )

    def differing_from(self, other: "Version") -> "Version":
        """Return this version without the parts whose fingerprints match in `other`. Compares only the manifests."""

        def get_changed_parts(name: str) -> dict[str, VersionPart]:
            other_fingerprints = {
                day: part.fingerprint
                for day, part in other.tables.get(name, {}).items()
            }
            return {
                day: part
                for day, part in self.tables[name].items()
                if part.fingerprint != other_fingerprints.get(day)
            }

        return replace(
            self, tables={name: get_changed_parts(name) for name in self.tables}
        )

    def record(self) -> None:
        """Commit this version by writing its manifest, making it the current one."""
        manifest = json.dumps(self.tables, sort_keys=True)
        storage.write_note(
            self.spark, _manifest_path(self.folder, self.number), manifest
        )

    def _table_path(self, name: str) -> str:
        return f"{self.folder}/copies/{name}"


def stored_schema_ddl(name: str) -> str:
    return SCHEMAS[name].toDDL() + (
        f", {DAY_PARTITION} date" if name in FACT_TABLES else ""
    )


def parse_source_version(source: str) -> tuple[str, int | None]:
    """Split a source into its folder and version number, which is None if the source is not pinned."""
    match = re.fullmatch(r"(.*)@v(\d+)", str(source))
    return (match[1], int(match[2])) if match else (str(source), None)


def open_version(
    spark: SparkSession, source: str, number: int | None = None
) -> Version:
    """Load version `number`, defaulting to the version pinned in `source`, or else to the latest."""
    folder, pinned_number = parse_source_version(source)
    number = pinned_number if number is None else number
    manifest_matches = (
        re.fullmatch(r"(\d+)\.json", name)
        for name in storage.list_folder(spark, f"{folder}/_versions")
    )
    committed_versions = {int(match[1]) for match in manifest_matches if match}
    if number is not None and number not in committed_versions:
        hint = (
            f"the latest complete one is {max(committed_versions)}"
            if committed_versions
            else "there is no complete one"
        )
        raise SourceError(
            f"version {number} of {folder} is unknown or unfinished; {hint}"
        )
    if not committed_versions:
        return Version(spark, folder, 0, {})
    number = number or max(committed_versions)
    manifest = json.loads(storage.read_text_file(spark, _manifest_path(folder, number)))
    tables = {
        name: {day: VersionPart(*part) for day, part in parts.items()}
        for name, parts in manifest.items()
    }
    return Version(spark, folder, number, tables)


def _manifest_path(folder: str, number: int) -> str:
    return f"{folder}/_versions/{number}.json"
