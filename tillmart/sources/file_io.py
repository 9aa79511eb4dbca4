"""Write column values as individual files, which Spark's built-in sinks do not support.

The task function is nested and uses only Arrow and the standard library, so it is serialized with
the job and this package does not need to be installed on the executors.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from tillmart.sources.storage import make_folder, qualify_path


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to the file ``name`` in ``folder``, byte for byte.

    Each file is written to a temporary path and renamed once complete, so streaming readers and retried
    tasks never see a partial file.
    """
    make_folder(files_df.sparkSession, folder)
    uri = re.sub(
        "^s3a:", "s3:", quote(qualify_path(files_df.sparkSession, folder), safe=":/@")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(row["content"])
                fs.move(temp_path, f"{path}/{row['name']}")
            yield batch.select(["name"])

    files_df.select("name", "content").mapInArrow(
        write_partition, "name string"
    ).write.format("noop").mode("append").save()
