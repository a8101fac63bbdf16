"""Writing all rows of a table as one JSON document."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors.exceptions.captured import UnsupportedOperationException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.session import scratch_dir, ship_package


def _listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    mark = ""
    for frame in frames:
        if len(frame):
            yield pd.DataFrame({"value": [mark + frame["value"].iloc[0], *("," + frame["value"].iloc[1:])]})
            mark = ","


def write_json_document(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new file ``path``, one JSON array of all its rows.

    Tasks write pieces of the array side by side. The file system then joins
    them: by their block lists where it can, as HDFS does, else by copying
    one after the other, a buffer at a time. Raises if ``path`` exists.
    """
    spark = df.sparkSession
    ship_package(spark)
    pieces = scratch_dir(spark, "json_pieces")
    lines = df.select(F.to_json(F.struct(*df.columns)).alias("value"))
    lines.mapInPandas(_listed, "value string").write.text(pieces)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)

    def write(to, text: str):
        out = fs.create(to, False)
        out.write(text.encode())
        return out

    found = [f.getPath() for f in fs.listStatus(hadoop.fs.Path(pieces))
             if f.getPath().getName().startswith("part-") and f.getLen()]
    parts = []
    for i, part in enumerate(sorted(found, key=lambda p: p.getName())):
        if i:
            parts.append(hadoop.fs.Path(f"{pieces}/comma-{i}"))
            write(parts[-1], ",").close()
        parts.append(part)
    parts.append(hadoop.fs.Path(f"{pieces}/end"))
    write(parts[-1], "]").close()
    out = write(target, "[")
    try:
        out.close()
        array = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(parts))
        for i, part in enumerate(parts):
            array[i] = part
        fs.concat(target, array)
    except UnsupportedOperationException:
        out = fs.create(target, True)
        out.write(b"[")
        for part in parts:
            piece = fs.open(part)
            hadoop.io.IOUtils.copyBytes(piece, out, 1 << 20, False)
            piece.close()
        out.close()
