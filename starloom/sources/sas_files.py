"""SAS datasets read as one table, the files spread over Spark tasks.

Spark has no SAS reader.  The files are listed by Spark (``binaryFile`` with the
content column pruned, so no file is read on the Spark driver), spread over tasks, and
each task decodes its files in chunks with pandas (``read_sas``: SAS transport
"xport" files and ``sas7bdat`` datasets).  The paths must be readable by pandas on
the executors: local or mounted file systems, or any scheme pandas supports.

SAS stores text padded with blanks and has no separate empty value, so trailing
blanks are removed and empty text becomes NULL; a missing number becomes NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import prepare

# Rows decoded at a time within one file.
CHUNK_ROWS = 50_000


def _local_path(uri: str) -> str:
    parsed = urlparse(uri)
    return unquote(parsed.path) if parsed.scheme in ("", "file") else uri


def _conform(chunk: pd.DataFrame, schema: T.StructType) -> pd.DataFrame:
    by_name = {c.lower(): c for c in chunk.columns}
    out = {}
    for field in schema.fields:
        source = by_name.get(field.name.lower())
        values = chunk[source] if source is not None else pd.Series([None] * len(chunk), dtype=object)
        if isinstance(field.dataType, T.StringType):
            text = values.map(lambda v: v.decode("utf-8") if isinstance(v, bytes) else v)
            text = text.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v).rstrip())
            out[field.name] = text.map(lambda v: v if v else None)
        else:
            numbers = pd.to_numeric(values, errors="coerce").astype("float64")
            out[field.name] = numbers.where(numbers.notna(), None)
    return pd.DataFrame(out, columns=[f.name for f in schema.fields])


def read_sas_files(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.xpt", fmt: str = "xport") -> DataFrame:
    """Every SAS file matching ``glob`` below ``folder`` (any depth) as one DataFrame with ``schema``.

    Columns are matched to the files' variables by name, ignoring case; numbers are read
    as doubles and text as strings.
    """
    prepare(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path")
    )
    files = files.repartition(F.col("path"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["path"]:
                reader = pd.read_sas(_local_path(uri), format=fmt, chunksize=CHUNK_ROWS)
                with reader:
                    for chunk in reader:
                        yield _conform(chunk, schema)

    return files.mapInPandas(decode, schema)
