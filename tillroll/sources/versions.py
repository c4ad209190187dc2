"""Result tables that change by committed versions.

A write puts its rows into a folder of its own, with as many tasks as the rows
need, and then adds one record to the table's commits.  Readers look at the
commits first, so rows of an unfinished write are never seen and the version
before it stays in force.  Nothing is changed in place or deleted.

Every write has a name.  Repeating a committed write does nothing, so a job or a
stream that restarts can simply run its last step again.  One job at a time may
write to a table; any number may read.
"""

from __future__ import annotations

import functools
import operator
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

COMMITS = "number long, name string, folder string, parts array<string>"


class VersionedTable:
    """A table in parts, such as months, under `path`.

    `columns` is the schema as SQL writes it, and `part` names the text column that tells a row's part.
    Parts are few, as calendar months are, since each commit lists those it wrote.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, part: str):
        self._spark, self._path, self._part = spark, path.rstrip("/"), part
        schema = StructType.fromDDL(columns)
        self._columns = schema.fieldNames()
        stored = [f for f in schema.fields if f.name != part]
        self._schema = StructType([*stored, StructField("written", StringType()), StructField(part, StringType())])

    def commits(self) -> list:
        """The commits so far, oldest first."""
        try:
            found = self._spark.read.schema(COMMITS).parquet(f"{self._path}/commits")
        except AnalysisException:  # nothing was committed yet
            return []
        return found.orderBy("number").collect()

    def parts_of(self, name: str) -> list[str] | None:
        """The parts that the version `name` holds, or None if it isn't committed."""
        return next((c.parts for c in self.commits() if c.name == name), None)

    def write(self, rows: DataFrame, name: str, parts: list[str] | None = None) -> list[str]:
        """Commit rows as the version `name`, and return the parts it holds.

        The version holds `parts`, also those without rows here; by default, the
        parts of the rows.  A name that is committed already changes nothing.
        """
        written = self.parts_of(name)
        if written is not None:
            return written
        folder = f"written={uuid.uuid4().hex}"
        # Large parts are dealt to several tasks, and small ones share a task.
        even = rows.select(*self._columns).hint("rebalance", self._part)
        even.write.partitionBy(self._part).parquet(f"{self._path}/rows/{folder}")
        if parts is None:
            parts = [r[0] for r in self._rows([folder]).select(self._part).distinct().collect()]
        self._commit(len(self.commits()), name, folder, sorted(parts))
        return sorted(parts)

    def _commit(self, number: int, name: str, folder: str, parts: list[str]) -> None:
        record = self._spark.createDataFrame([(number, name, folder, parts)], COMMITS)
        record.coalesce(1).write.mode("append").parquet(f"{self._path}/commits")

    def _rows(self, folders: list[str]) -> DataFrame:
        where = [f"{self._path}/rows/{f}" for f in folders]
        return self._spark.read.schema(self._schema).option("basePath", f"{self._path}/rows").parquet(*where)

    def _none(self) -> DataFrame:
        return self._spark.createDataFrame([], self._schema).select(*self._columns)

    def read(self, until: str | None = None) -> DataFrame:
        """The newest version of every part; with `until`, as it was after the version of that name."""
        newest: dict[str, str] = {}
        for commit in self._until(until):
            newest |= dict.fromkeys(commit.parts, commit.folder)
        folders = sorted(set(newest.values()))
        if not folders:
            return self._none()
        wanted = [
            (F.col("written") == folder.removeprefix("written=")) & F.col(self._part).isin([p for p, f in newest.items() if f == folder])
            for folder in folders
        ]
        return self._rows(folders).where(functools.reduce(operator.or_, wanted)).select(*self._columns)

    def read_all(self, until: str | None = None) -> DataFrame:
        """The rows of all versions together, for tables that only grow."""
        folders = [c.folder for c in self._until(until)]
        return self._rows(folders).select(*self._columns) if folders else self._none()

    def read_version(self, name: str) -> DataFrame:
        """The rows that the version `name` wrote."""
        return self._rows([self._until(name)[-1].folder]).select(*self._columns)

    def _until(self, name: str | None) -> list:
        commits = self.commits()
        if name is None:
            return commits
        for place, commit in enumerate(commits):
            if commit.name == name:
                return commits[: place + 1]
        raise LookupError(f"no version {name!r} in {self._path}")
