"""Run Python functions over Arrow batches of text in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20


def iter_slices(texts: pa.Array, *other_columns: pa.Array) -> Iterator[list[list]]:
    """Yield columns as Python lists, about `SLICE_BYTES` of text at a time. No text is split."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(byte_lengths) // SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        yield [column[start:end].to_pylist() for column in (texts, *other_columns)]


def text_udf(func: Callable[..., Sequence], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF from `func(texts, *other_columns)`, which returns one value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(*column_lists), arrow_type)
            for column_lists in iter_slices(*columns)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply, spark_type)
