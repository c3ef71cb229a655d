"""Write rows to CSV files of exact names, one file for each name.

    spark.dataSource.register(NamedCsv)
    (df.repartition("sweep").sortWithinPartitions("sweep").write.format("named_csv")
     .mode("append").option("name_column", "sweep").save(folder))

All rows of a name must lie together in one partition. Tasks write under hidden
names, and the files get their own names once every task has finished. So readers
see whole files only, a task that runs again adds nothing, and writing the same
names again replaces the files. Strings are quoted, missing values are empty.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

from pyarrow import fs
from pyspark.sql import Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType


@dataclass
class WrittenFiles(WriterCommitMessage):
    """Hidden names of a task's files by their final names."""
    names: dict[str, str]


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class NamedCsvWriter(DataSourceWriter):
    def __init__(self, folder: str, name_column: str, schema: StructType):
        self.folder, self.name_column = folder, name_column
        self.columns = [name for name in schema.names if name != name_column]

    def write(self, iterator: Iterator[Row]) -> WrittenFiles:
        files, folder = _open_folder(self.folder)
        files.create_dir(folder, recursive=True)
        attempt, written = uuid.uuid4().hex, WrittenFiles({})
        try:
            for name, rows in groupby(iterator, key=lambda row: row[self.name_column]):
                if name in written.names:
                    raise ValueError(f"rows of {name} do not lie together; sort each partition by {self.name_column}")
                hidden = f".{name}.{attempt}"
                with io.TextIOWrapper(files.open_output_stream(f"{folder}/{hidden}"), "utf-8", newline="") as out:
                    written.names[name] = hidden
                    lines = csv.writer(out, quoting=csv.QUOTE_STRINGS, lineterminator="\n")
                    lines.writerow(self.columns)
                    lines.writerows([row[column] for column in self.columns] for row in rows)
        except Exception:
            self.abort([written])
            raise
        return written

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        written = [item for message in messages if message for item in message.names.items()]
        if len(dict(written)) < len(written):
            self.abort(messages)
            raise ValueError(f"rows of one file lie in several partitions; repartition by {self.name_column}")
        files, folder = _open_folder(self.folder)
        for name, hidden in written:
            files.move(f"{folder}/{hidden}", f"{folder}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        files, folder = _open_folder(self.folder)
        for message in messages:
            for hidden in message.names.values() if message else ():
                files.delete_file(f"{folder}/{hidden}")


class NamedCsv(DataSource):
    """Sink ``named_csv``; option ``name_column`` tells which column holds the file names."""

    @classmethod
    def name(cls) -> str:
        return "named_csv"

    def writer(self, schema: StructType, overwrite: bool) -> NamedCsvWriter:
        if overwrite:
            raise ValueError("named_csv replaces files of the same names only; use mode append")
        return NamedCsvWriter(self.options["path"], self.options["name_column"], schema)
