"""Helpers for running this package's Python code in Spark tasks on bounded slices of rows."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from footfall.session import get_shared_folder
from footfall.sinks.folders import Folder

# Sized so that the arrays derived from one slice of text fit in a core's CPU cache.
SLICE_BYTES = 1 << 20

_LIBRARY_ARCHIVE = "footfall-library.zip"


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    sc = spark.sparkContext
    if any(path.endswith(_LIBRARY_ARCHIVE) for path in sc.listFiles):
        return
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, get_shared_folder(spark))
    folder.write_bytes(_LIBRARY_ARCHIVE, buffer.getvalue())
    sc.addPyFile(folder.path_of(_LIBRARY_ARCHIVE))


def slice_batch(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into slices of about `SLICE_BYTES`, keeping each text intact."""
    sizes = pc.binary_length(texts).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a vectorized function to a text column in slices, passing nulls as empty strings."""
    ship_library(SparkSession.active())

    @arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slice_batch(batch))

    return map_batches(coalesce(text, lit("")))
