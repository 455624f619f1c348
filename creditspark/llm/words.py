"""Words of whole texts as NumPy arrays, for operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\v\f\r"
SLICE_BYTES = 3 << 20


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return (F.crc32(F.col(doc_id).cast("string")) % folds).cast("int")


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", nbytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``nbytes`` of text, or one longer text. Nulls become empty texts."""
    for batch in batches:
        at = batch.schema.get_field_index(text)
        batch = batch.set_column(at, text, pc.fill_null(batch.column(at), ""))
        group = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False), dtype=np.int64) // nbytes
        cuts = np.flatnonzero(np.diff(group, prepend=-1)) if len(group) else np.array([], int)
        for a, b in zip(cuts, [*cuts[1:], batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Per word of all texts: the position of its text and its code; and the distinct words by code."""
    lists = pc.ascii_split_whitespace(texts)
    doc, flat = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    if not pc.all(full).as_py():
        doc, flat = doc[full.to_numpy(zero_copy_only=False)], flat.filter(full)
    coded = flat.dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    return doc, coded.indices.to_numpy(), coded.dictionary


def map_texts(
    docs: DataFrame,
    columns: str,
    compute: Callable[[pa.RecordBatch], dict[str, object]],
    keep: list[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Add columns computed from whole texts, slice by slice, without a shuffle.

    ``columns`` is the DDL of the new columns and ``compute`` returns their values for a slice. ``keep`` names the
    columns of ``docs`` to return (all by default); one that clashes with a new column is replaced by it.
    """
    new = T.StructType.fromDDL(columns)
    kept = [f for f in docs.schema.fields if (keep is None or f.name in keep) and f.name not in new.names]
    schema = T.StructType([*kept, *new])
    sent = docs if keep is None else docs.select(*dict.fromkeys([*keep, text]))
    arrow = to_arrow_schema(schema)
    names = [f.name for f in kept]

    def run(batches):
        for part in slices(batches, text):
            made = compute(part)
            arrays = [part.column(part.schema.get_field_index(n)) for n in names]
            arrays += [v if isinstance(v := made[f.name], pa.Array) else pa.array(v, arrow.field(f.name).type, from_pandas=True) for f in new]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, arrow, strict=True)], schema=arrow)

    return sent.mapInArrow(run, schema)


def gather(flat: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Concatenate the runs numbered ``wanted`` of ``flat``, which holds runs of ``sizes`` one after another."""
    size = sizes[wanted]
    ends = np.cumsum(size)
    starts = (np.cumsum(sizes) - sizes)[wanted]
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - size), size)]
