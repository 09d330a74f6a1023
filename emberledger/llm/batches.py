"""Run NumPy code on size-bounded Arrow batches inside Spark tasks."""

import functools
import sys
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import emberledger

SLICE_BYTES = 1 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per-row overhead, so that slices of empty values are also bounded.
_ROW_BYTES = 512


def make_batch_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to strings or lists in slices of about ``slice_bytes``.

    Also lowers the session's Arrow batch size limit unless it is already configured. Each batch is held in several
    off-heap copies, and these UDFs do not benefit from large batches.
    """
    ship_library(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * SLICE_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(batch_fn, split_by_bytes(batch, slice_bytes))

    return F.arrow_udf(process_batches, return_type)


def sanitize_utf8(text_col: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, so the text is safe for NumPy code."""
    return F.make_valid_utf8(F.coalesce(text_col, F.lit("")))


def split_by_bytes(values: pa.Array, slice_bytes: int) -> list[pa.Array]:
    """Split an array into contiguous slices of whole values, each exceeding ``slice_bytes`` by at most its last value."""
    byte_offsets = value_offsets(values)[:-1] + _ROW_BYTES * np.arange(len(values))
    starts = np.flatnonzero(np.diff(byte_offsets // slice_bytes, prepend=-1))
    return [values[start:end] for start, end in zip(starts, [*starts[1:], len(values)])]


@functools.lru_cache(maxsize=1)
def ship_library(sc: SparkContext) -> None:
    """Distribute this package to Spark's Python workers, which may not have it installed.

    The archive is written under the SparkFiles root directory, so Spark serves it and cleans it up on shutdown.
    """
    package_dir = Path(emberledger.__file__).parent
    if not package_dir.is_dir():
        return  # The package was imported from an archive submitted with the application.
    archive_path = (
        Path(tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()))
        / f"{package_dir.name}-tasks.zip"
    )
    with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
        for source_file in sorted(package_dir.rglob("*.py")):
            zip_file.write(source_file, source_file.relative_to(package_dir.parent))
    sc.addPyFile(str(archive_path))


def value_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string, binary or list value in the array's storage, plus the final end offset."""
    data_type = values.type
    is_large_type = (
        pa.types.is_large_string(data_type)
        or pa.types.is_large_binary(data_type)
        or pa.types.is_large_list(data_type)
    )
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's concatenated bytes, and the value offsets into it."""
    offsets = value_offsets(values)
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def all_characters() -> pa.Array:
    """Return every code point as a string, in order, for building lookup tables. Surrogates are replaced with ``?``."""
    text = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    data = np.frombuffer(text.encode(errors="replace"), np.uint8)
    return unflatten_bytes(data, code_point_offsets(data)).cast(pa.string())


def code_point_offsets(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each code point in UTF-8 bytes, plus the final end offset."""
    return np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
