"""Versioned storage for job outputs, shared between pipeline stages."""

import json
import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldsafe.errors import InputError
from foldsafe.sources import files
from foldsafe.sources.scratch import materialize, new_scratch_path

logger = logging.getLogger(__name__)

COMPLETION_MARKER = "_COMPLETE"
SOURCES = "sources"
MAX_EMBEDDED_ROWS = 10_000

_VERSION_PATTERN = re.compile(r"v\d{6}")
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as "". The reader can only distinguish
# them if nullValue is set to a non-empty string.
_CSV_READ_OPTIONS = {"multiLine": True, "nullValue": "\0"}


class Workspace:
    """Named, versioned outputs under a root directory (`<name>/v000001`).

    Each write creates a new version and adds a completion marker last. Reads use the latest
    complete version, so an interrupted job never corrupts an output. Nothing is ever deleted.
    The root defaults to a new directory under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "run")

    def path(self, name: str) -> str:
        """Return the full path of `name` under the root."""
        return f"{self.root}/{name}"

    def names(self, directory: str) -> list[str]:
        """List the entries of a directory under the root."""
        return files.list_names(self.spark, self.path(directory))

    def _versions(self, name: str) -> list[str]:
        return [
            entry for entry in self.names(name) if _VERSION_PATTERN.fullmatch(entry)
        ]

    def history(self, name: str) -> Iterator[str]:
        """Yield the directories of an output's complete versions, latest first."""
        for version in reversed(self._versions(name)):
            version_dir = self.path(f"{name}/{version}")
            if files.exists(self.spark, f"{version_dir}/{COMPLETION_MARKER}"):
                yield version_dir

    def latest(self, name: str) -> str | None:
        """Return the directory of an output's latest complete version, or None."""
        return next(self.history(name), None)

    def has(self, *names: str) -> bool:
        """Return whether every named output has a complete version."""
        return all(self.latest(name) for name in names)

    def require(self, name: str) -> str:
        """Return the directory of an output's latest complete version, or raise `InputError`."""
        version_dir = self.latest(name)
        if version_dir is None:
            raise InputError(f"{self.root} holds no complete output named {name}")
        return version_dir

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield a new version directory and mark it complete if the block succeeds."""
        next_version = (
            max((int(version[1:]) for version in self._versions(name)), default=0) + 1
        )
        version_dir = self.path(f"{name}/v{next_version:06d}")
        yield version_dir
        files.write_text(self.spark, f"{version_dir}/{COMPLETION_MARKER}", "")
        logger.info("Wrote %s", version_dir)

    def write_table(self, name: str, frame: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        with self.new_version(name) as version_dir:
            frame.write.parquet(version_dir)
        return self.spark.read.schema(frame.schema).parquet(version_dir)

    def read_table(self, name: str) -> DataFrame:
        """Read a Parquet table."""
        return self.spark.read.parquet(self.require(name))

    def write_csv(self, name: str, frame: DataFrame) -> str:
        """Write CSV part files, each with a header, and return their directory."""
        with self.new_version(name) as version_dir:
            frame.write.options(**_CSV_OPTIONS).csv(version_dir)
        return version_dir

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read `write_csv` output, preserving whitespace, quotes, line breaks and nulls."""
        return self.read_csv_folders([self.require(name)], schema)

    def read_csv_folders(self, paths: list[str], schema: StructType | str) -> DataFrame:
        """Read multiple `write_csv` output directories in a single scan."""
        return (
            self.spark.read.schema(schema)
            .options(**_CSV_OPTIONS, **_CSV_READ_OPTIONS)
            .csv(paths)
        )

    def write_json_lines(self, name: str, frame: DataFrame) -> str:
        """Write JSON Lines files, including null fields, and return their directory."""
        with self.new_version(name) as version_dir:
            frame.write.json(version_dir, ignoreNullFields=False)
        return version_dir

    def write_text(self, name: str, text: str, file_name: str = "report.txt") -> None:
        """Write a small text file."""
        with self.new_version(name) as version_dir:
            files.write_text(self.spark, f"{version_dir}/{file_name}", text)

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON document."""
        text = json.dumps(document, indent=2, ensure_ascii=False)
        self.write_text(name, text, "document.json")

    def read_json(self, name: str, default: Any = None) -> Any:
        """Read a JSON document, returning `default` if it is missing or malformed."""
        version_dir = self.latest(name)
        if version_dir is None or not files.exists(
            self.spark, f"{version_dir}/document.json"
        ):
            return default
        try:
            return json.loads(
                files.read_text(self.spark, f"{version_dir}/document.json")
            )
        except ValueError:
            logger.warning("%s is not readable JSON; using the default", version_dir)
            return default

    def require_json(self, name: str) -> Any:
        """Read a JSON document, raising `InputError` if it is missing, malformed or null."""
        if (document := self.read_json(name)) is None:
            raise InputError(f"{self.root} holds no readable document named {name}")
        return document

    def merge_json(self, name: str, updates: dict[str, Any]) -> None:
        """Shallow-merge `updates` into a stored JSON object, preserving its other keys."""
        existing = self.read_json(name)
        self.write_json(
            name, (existing if isinstance(existing, dict) else {}) | updates
        )

    def embed(self, name: str, frame: DataFrame) -> dict[str, Any]:
        """Write the full table under `name` and return a summary to embed in a JSON report.

        The summary has the same keys regardless of table size: `path`, `n_rows` and `rows`,
        which holds up to the first `MAX_EMBEDDED_ROWS` rows.
        """
        materialized_df = materialize(frame)
        rows = [
            row.asDict() for row in materialized_df.limit(MAX_EMBEDDED_ROWS).collect()
        ]
        n_rows = len(rows) if len(rows) < MAX_EMBEDDED_ROWS else materialized_df.count()
        return {
            "path": self.write_json_lines(name, materialized_df),
            "n_rows": n_rows,
            "rows": rows,
        }

    def is_made_from(self, name: str, source: Any) -> bool:
        """Return whether the lineage recorded for `name` matches the JSON value `source`."""
        return self.read_json(f"{SOURCES}/{name}") == {
            "source": json.loads(json.dumps(source))
        }

    @contextmanager
    def making_from(self, name: str, source: Any) -> Iterator[None]:
        """Clear the lineage for `name`, then record `source` once the block rewrites the outputs."""
        self.write_json(f"{SOURCES}/{name}", None)
        yield
        self.write_json(f"{SOURCES}/{name}", {"source": source})
