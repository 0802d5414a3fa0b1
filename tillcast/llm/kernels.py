"""Run vectorized NumPy and Arrow kernels over a text column in bounded-size chunks.

Task memory usage depends on the chunk size and the longest single text, not on the partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Iterator, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_SIZE = 2**19
CHUNK_ROWS = 2**10

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 2**20

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

T = TypeVar("T")
Kernel = Callable[[pa.Array], Mapping[str, object]]


def sanitize_text(text_col: str) -> Column:
    """Prepare text for kernels by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices covering about ``CHUNK_SIZE`` bytes of text or list items. An oversized value gets its own chunk."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + CHUNK_SIZE, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit the byte size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default suits narrow rows. With documents it allows batches of dozens of megabytes, which both the JVM and
    the Python worker buffer several times in off-heap memory.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def with_kernel_columns(
    df: DataFrame, input_expr: Column, kernel: Kernel, schema_ddl: str
) -> DataFrame:
    """Add the columns that ``kernel`` computes from chunks of ``input_expr``, overwriting any with the same names.

    Only ``input_expr`` is serialized to Python, and no shuffle is required.
    """
    limit_arrow_batch_bytes(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch):
                outputs = kernel(batch[chunk_slice])
                yield pa.StructArray.from_arrays(
                    [pa.array(outputs[f.name], f.type) for f in arrow_fields],
                    fields=arrow_fields,
                )

    temp_col = "_" * (1 + max(map(len, df.columns)))
    result_df = df.withColumn(temp_col, arrow_udf(apply_kernel, schema)(input_expr))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def broadcast_with_worker_cache(spark: SparkSession, obj: T) -> Callable[[], T]:
    """Broadcast a bounded-size object so each Python worker reuses one instance, and its caches, across tasks."""
    broadcast_var = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(obj)})

    def get_instance() -> T:
        if "tool" not in broadcast_var.value:
            broadcast_var.value["tool"] = cloudpickle.loads(
                broadcast_var.value["pickled"]
            )
        return broadcast_var.value["tool"]

    return get_instance


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis, which the segments must fully cover. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=0)
    return sums


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers where every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def map_characters(text: str, encode_char: Callable[[str], int]) -> np.ndarray:
    """Map each character of ``text`` to an integer, calling ``encode_char`` once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(distinct_code_points.max(initial=0) + 1, np.uint32)
    lookup_table[distinct_code_points] = [
        encode_char(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table[code_points]


@dataclass(frozen=True)
class TextParts:
    """Dictionary-encoded words or lines of a batch of texts, in their original order.

    For each part, ``owner`` is the index of its source text and ``code`` is its index in ``distinct``.
    """

    owner: np.ndarray
    code: np.ndarray
    distinct: pa.Array

    @classmethod
    def words(cls, texts: pa.Array) -> TextParts:
        """Split texts into words on space, tab, line feed, vertical tab, form feed and carriage return."""
        return cls._without_blanks(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> TextParts:
        """Split texts on line feeds, dropping blank lines."""
        return cls._without_blanks(pc.split_pattern(texts, "\n"))

    @classmethod
    def _without_blanks(cls, part_lists: pa.Array) -> TextParts:
        encoded = part_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        text_idx = np.repeat(
            np.arange(len(part_lists)), part_lists.value_lengths().to_numpy()
        )
        is_nonblank = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )[codes]
        return cls(text_idx[is_nonblank], codes[is_nonblank], encoded.dictionary)

    def per_text(self, n_texts: int, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the parts in each text, or sum their ``weights`` (one per distinct part) if given."""
        return np.bincount(
            self.owner, None if weights is None else weights[self.code], n_texts
        ).astype(np.int64)

    def once_per_text(self) -> tuple[TextParts, np.ndarray]:
        """Deduplicate the parts within each text and return them with their per-text occurrence counts."""
        pairs, counts = np.unique(self.owner << 32 | self.code, return_counts=True)
        return TextParts(pairs >> 32, pairs & 0xFFFFFFFF, self.distinct), counts
