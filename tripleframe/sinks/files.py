"""Writing one file per row, at a path that the row gives."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_files(rows: DataFrame, root: str, path_col: str, text_col: str) -> int:
    """Write each row's text as UTF-8 to ``root``/path and return the number of files.

    ``root`` is a shared folder, as a URI or an absolute path. Tasks write their own
    rows, one at a time. A repeated task writes the same files again. Files of two
    rows must not share a path.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = "file://" + root[5:] if root.startswith("file:/") and not root.startswith("file://") else root
        store, folder = fs.FileSystem.from_uri(uri)
        made: set[str] = set()
        for batch in batches:
            for path, text in zip(batch.column(0), batch.column(1)):
                target = f"{folder}/{path.as_py()}"
                parent = target.rsplit("/", 1)[0]
                if parent not in made:
                    store.create_dir(parent, recursive=True)
                    made.add(parent)
                with store.open_output_stream(target) as out:
                    out.write(text.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["files"])

    known = rows.select(path_col, text_col).where(F.col(path_col).isNotNull() & F.col(text_col).isNotNull())
    return known.mapInArrow(write, "files long").agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]
