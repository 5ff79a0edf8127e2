"""Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch, at most ``limit`` bytes of text at a time (or one longer row)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def giving_back(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run``, a function for ``mapInArrow``, after which the worker gives back the memory that Arrow keeps for reuse.

    Python workers stay alive after their tasks, beside whatever the executor does next.
    """
    def run_and_give_back(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return run_and_give_back


def with_text_columns(df: DataFrame, text: str, added: str, prepare: Callable[[], Callable],
                      keep: list[str] | None = None, limit: int = SLICE_BYTES) -> DataFrame:
    """``df`` with columns computed from a text column inside the tasks, without a shuffle.

    ``added`` is a DDL list of the new columns. ``prepare`` runs once in every
    task and returns a function from an Arrow array of texts to the new
    columns as Arrow arrays. ``keep`` names the input columns to return (all
    by default). An input column with the name of a new one is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    out = StructType([*(df.schema[c] for c in kept), *new.fields])

    def run(batches):
        compute = prepare()
        for batch in batches:
            for part in text_slices(batch, text, limit):
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *compute(part[text])], names=out.names)

    return df.select(*dict.fromkeys([*kept, text])).mapInArrow(giving_back(run), out)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and the offset at which each begins (and the last ends)."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    joined = b"".join(x.as_buffer() for x in texts.cast(pa.binary()) if x.is_valid)
    return np.frombuffer(joined, np.uint8), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def sample_texts(docs: DataFrame, known: DataFrame, rows: int, text_column: str = "text") -> DataFrame:
    """(label, h, text): up to ``rows`` different texts of ``docs`` for each label, chosen by their hash.

    ``known`` holds the label and the hash (``xxhash64``) of each labelled text, which may repeat. Texts are
    fetched only once chosen, so that no others are moved.
    """
    order = Window.partitionBy("label").orderBy("h")
    chosen = (known.select("label", "h").distinct().withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= rows).select("label", "h"))
    texts = docs.select(F.xxhash64(text_column).alias("h"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), "h").groupBy("label", "h").agg(F.any_value("text").alias("text"))
