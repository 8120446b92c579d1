"""One text file per group of rows, for groups by the thousand.

Spark's own writer lays out folders the same way, but spends far longer on opening, securing and committing a small
file than on its text, and its last step handles all files one after the other.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from telemetron.session import qualified_path
from telemetron.sinks.delivery import file_system

#: Characters that can't stand in the name of a partition's folder.
_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
FILE_NAME = "part-0.txt"


def _folder(columns: list[str], values: tuple[str | None, ...]) -> str:
    named = (_ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", v) if v else "__HIVE_DEFAULT_PARTITION__" for v in values)
    return "/".join(f"{column}={value}" for column, value in zip(columns, named))


def write_text_files(rows: DataFrame, text: str, by: list[str], order: list[str], folder: str) -> None:
    """Write the column ``text`` of each group ``by`` into a file of its own, in the order of ``order``; replaces ``folder``.

    Files lie in partition folders (``column=value``), so Spark reads them back with their groups.  A file gets its name
    once it is complete, and a repeated task replaces the same file.
    """
    texts = rows.select(*[rows[c].cast("string").alias(c) for c in by], *[c for c in order if c not in by], text)
    emptied = texts.select(*by, text).limit(0).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    emptied.partitionBy(*by).text(folder)
    target = qualified_path(rows.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(target)
        found = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in [*by, text]]))
        for group, own in groupby(found, key=lambda row: row[:-1]):
            place = f"{root}/{_folder(by, group)}"
            files.create_dir(place, recursive=True)
            partial = f"{place}/.{uuid.uuid4().hex}"
            with files.open_output_stream(partial) as out:
                for row in own:
                    out.write(row[-1].encode())
            files.move(partial, f"{place}/{FILE_NAME}")
            yield pa.RecordBatch.from_pydict({"file": [place]})

    ordered = texts.repartition(*by).sortWithinPartitions(*by, *order)
    ordered.select(*by, text).mapInArrow(run, "file string").write.format("noop").mode("overwrite").save()
