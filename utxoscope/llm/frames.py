"""Shared plumbing: stored intermediate tables and Arrow text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from utxoscope.session import run_folder

SLICE_BYTES = 1 << 20


def store(df: DataFrame, name: str, **options: object) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and reads it back, so
    that later stages neither recompute it nor depend on one executor.
    ``options`` are those of the writer."""
    path = run_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row(df: DataFrame, **columns: Column) -> DataFrame:
    """The given columns plus ``row``, a number unique to each input row. It is
    only stable once the result is stored."""
    return df.select(F.monotonically_increasing_id().alias("row"),
                     *[c.alias(k) for k, c in columns.items()])


def sliced(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows holding about ``limit`` bytes of text (a
    longer single text stays whole), which bounds a task's working memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start = held = 0
        for i, n in enumerate(sizes):
            if held and held + n > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < len(sizes):
            yield batch.slice(start)


def map_text(df: DataFrame, text: str, schema: str,
             work: Callable[[pa.RecordBatch], dict[str, object]], keep: tuple[str, ...],
             limit: int = SLICE_BYTES) -> DataFrame:
    """Runs ``work`` on slices of ``df`` of about ``limit`` bytes of text; the result
    has the ``keep`` columns unchanged followed by the columns ``work`` returns."""
    full = StructType([*df.select(*keep).schema.fields, *StructType.fromDDL(schema).fields])
    arrow = to_arrow_schema(full)

    def run(batches):
        for part in sliced(batches, text, limit):
            made = work(part)
            cols = [part.column(k) if k in keep else made[k] for k in arrow.names]
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c, f.type)
                 for c, f in zip(cols, arrow)], schema=arrow)

    return df.mapInArrow(run, full)
