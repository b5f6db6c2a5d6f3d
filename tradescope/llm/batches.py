"""Arrow batches of texts for operators whose work on one text is plain Python."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame

ROWS_PER_SLICE = 512
_sent_to: set[str] = set()


def send_package(context: SparkContext) -> None:
    """Give this package to the Python workers, once per application, so that it need not be installed on them."""
    if context.applicationId in _sent_to:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix=f"{package.name}-"), package.name)
    context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
    _sent_to.add(context.applicationId)


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS_PER_SLICE) -> Iterator[pa.RecordBatch]:
    """Small zero-copy cuts, so Python objects exist for few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_slices(rows: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema,
               size: int = ROWS_PER_SLICE) -> DataFrame:
    """Apply ``work`` to every small batch of ``rows``, without a shuffle."""
    send_package(rows.sparkSession.sparkContext)

    def run(batches):
        for piece in slices(batches, size):
            yield work(piece)
    return rows.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; a missing text is the empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]
