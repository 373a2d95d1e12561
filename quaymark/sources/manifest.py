"""Manifest of the files ingested by a load, stored alongside the load's marker files."""

import json
import re
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import unix_millis

from quaymark.sources import storage

FILE_NAME = "files.json"


@dataclass(frozen=True)
class Manifest:
    """A source folder and each file's size and modification time, keyed by relative path."""

    source: str
    files: dict[str, list[int]]

    @classmethod
    def of_folder(cls, spark: SparkSession, source: str) -> "Manifest":
        """List the files that Spark would read from a folder or file, without opening them."""
        listing = spark.read.load(source, "binaryFile", recursiveFileLookup=True)
        rows = listing.select(
            "path", "length", unix_millis("modificationTime")
        ).collect()
        files = {path: metadata for path, *metadata in rows}
        source = storage.qualify_path(spark, source)
        folder = source.rpartition("/")[0] if source in files else source
        return cls(
            folder,
            {path.removeprefix(f"{folder}/"): files[path] for path in sorted(files)},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest | None":
        """Load the manifest from a folder, or return None if it does not exist."""
        path = f"{folder}/{FILE_NAME}"
        if not storage.exists(spark, path):
            return None
        return cls(**json.loads(storage.read_bytes(spark, path)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the manifest to a folder that does not already contain one."""
        storage.write_bytes(
            spark, f"{folder}/{FILE_NAME}", json.dumps(asdict(self)).encode()
        )

    @property
    def paths(self) -> list[str]:
        """Full file paths, with glob characters escaped so Spark readers match them literally."""
        return [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", f"{self.source}/{name}")
            for name in self.files
        ]
