"""The warehouse commit log. Each numbered commit is a small file that records a version of every table.

A job's writes become visible atomically when its commit file is created.
"""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from lockstep.sources import files


@dataclass(frozen=True)
class Commit:
    """A committed snapshot of the warehouse. Commit 0 is the empty warehouse.

    Attributes:
        note: Description of the operation that created the commit.
        committed_at: Commit timestamp in UTC.
        tables: Version number of each table, keyed by `layer.name`. The next write starts from these versions.
        served: Versions visible to readers. Same as `tables` unless a job replaced only some of a build's tables,
            e.g. a load without a build. Readers then see the last complete build until the rest are updated.
        rules: Settings used to build the served marts.
    """

    number: int = 0
    note: str = ""
    committed_at: str = ""
    tables: dict[str, int] = field(default_factory=dict)
    served: dict[str, int] = field(default_factory=dict)
    rules: dict = field(default_factory=dict)


class AppendOnlyLog:
    """A directory of immutable records, numbered consecutively from 1. `kind` is the record dataclass."""

    def __init__(self, spark: SparkSession, folder: str, kind: type):
        self._spark = spark
        self._folder = folder
        self._kind = kind
        self._last_read = self._latest = kind()

    def read(self, number: int):
        """Return the record with the given number, or an empty record for 0."""
        record = self._last_read
        if record.number != number:
            if number and not files.exists(self._spark, self._file(number)):
                raise FileNotFoundError(self._file(number))
            fields = (
                json.loads(files.read_text(self._spark, self._file(number)))
                if number
                else {}
            )
            record = self._last_read = self._kind(**fields)
        return record

    def latest(self):
        """Return the latest record. The log grows with every micro-batch, so it is listed only if it has new records."""
        record = self._latest
        if files.exists(self._spark, self._file(record.number + 1)):
            file_names = [
                name
                for name in files.list_names(self._spark, self._folder)
                if name.endswith(".json")
            ]
            record = self._latest = self.read(int(file_names[-1].removesuffix(".json")))
        return record

    def add(self, record) -> None:
        """Append a record. Raise FileExistsError if its number is already in use."""
        files.publish_text(
            self._spark, self._file(record.number), json.dumps(asdict(record))
        )
        self._last_read = self._latest = record

    def _file(self, number: int) -> str:
        return f"{self._folder}/{number:08d}.json"
