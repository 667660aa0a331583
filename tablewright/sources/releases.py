"""Atomic publishing of multiple datasets, so readers never see a mix of two runs.

Each run writes to a new folder under `releases`, then commits by adding a small manifest to
`published` that points to that folder. Only the manifest is renamed into place, so a commit never
moves data or overwrites files that a reader may be using.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.sources.files import Folder
from tablewright.sources.sinks import Output


def _record_name(number: int) -> str:
    return f"{number:012d}.json"


@dataclass(frozen=True)
class Release(Output):
    """The output folder of a single run. Tracks the schema of each dataset, keyed by path."""

    number: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)

    def write(
        self, df: DataFrame, name: str, per: str | None = None, small: bool = False
    ) -> DataFrame:
        """Write the dataset `name` to this release and return a DataFrame that reads it back."""
        self.schemas[self.folder(name).path] = df.schema.jsonValue()
        return super().write(df, name, per, small)

    def has(self, name: str) -> bool:
        """Return whether this release contains the dataset `name`."""
        return self.folder(name).path in self.schemas

    def schema(self, name: str) -> StructType:
        """Return the schema that the dataset `name` was written with."""
        return StructType.fromJson(self.schemas[self.folder(name).path])

    def dataset(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a dataset, such as `Profile/head`, with its types, even from CSV files."""
        return self.read(spark, name, self.schema(name))


class Releases:
    """Manages the numbered releases in the `output` folder."""

    def __init__(self, spark: SparkSession, output: Output) -> None:
        self._spark, self._output = spark, output
        self._published = Folder(spark, output.folder("published").path)
        self._root = output.folder("releases").path

    def numbers(self) -> list[int]:
        """Return the published release numbers in ascending order."""
        return sorted(
            int(name.removesuffix(".json")) for name in self._published.names()
        )

    def get(self, number: int) -> Release:
        """Load the published release with the given number."""
        manifest = json.loads(self._published.read_text(_record_name(number)))
        path = f"{self._root}/{manifest['folder']}"
        schemas = {
            f"{path}/{name}": schema for name, schema in manifest["datasets"].items()
        }
        return Release(path, manifest["format"], number, schemas)

    def current(self) -> Release:
        """Return the latest release. Read all datasets from it to get a consistent snapshot."""
        if not (numbers := self.numbers()):
            raise FileNotFoundError(f"Nothing is published at {self._output.path}")
        return self.get(numbers[-1])

    def superseded(self) -> list[str]:
        """List the folders of earlier runs, published or killed. Cleanup is left to their owner."""
        current = self.current()
        names = Folder(self._spark, self._root).names()
        paths = (
            f"{self._root}/{n}"
            for n in names
            if int(n.rpartition("-")[0]) <= current.number
        )
        return [path for path in paths if path != current.path]

    def restore(self, number: int) -> Release:
        """Republish an earlier release under the next number, without copying or deleting data.

        Fails without making changes if any of its datasets has since been deleted.
        """
        if number not in (numbers := self.numbers()):
            raise FileNotFoundError(
                f"There is no release {number} at {self._output.path}"
            )
        missing = [
            path
            for path in self.get(number).schemas
            if not Folder(self._spark, path).names()
        ]
        if missing:
            raise FileNotFoundError(
                f"Release {number} has lost {', '.join(sorted(missing))}"
            )
        manifest_json = self._published.read_text(_record_name(number))
        self._published.publish_text(_record_name(numbers[-1] + 1), manifest_json)
        return self.get(numbers[-1] + 1)

    @contextmanager
    def staging(self, number: int | None = None) -> Iterator[Release]:
        """Stage a new release and publish it if the `with` block succeeds.

        `number` defaults to the next release number. If the block raises, the staged data is
        deleted. If two runs use the same number, the one that finishes last fails.
        """
        number = max(self.numbers(), default=0) + 1 if number is None else number
        root_folder = Folder(self._spark, self._root)
        name = root_folder.new_name(f"{number:06d}-")
        release = Release(f"{self._root}/{name}", self._output.file_format, number)
        try:
            yield release
        except Exception:
            root_folder.remove_own(keep=())
            raise
        prefix = f"{release.path}/"
        datasets = {
            path.removeprefix(prefix): schema
            for path, schema in release.schemas.items()
        }
        manifest = {"folder": name, "format": release.file_format, "datasets": datasets}
        self._published.publish_text(_record_name(number), json.dumps(manifest))
