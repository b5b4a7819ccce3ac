"""Helpers for applying Arrow UDFs to document text and filtering documents by key."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wickline
from wickline.llm.arrays import BLOCK_BYTES, iter_text_blocks
from wickline.operators.joins import lookup_join
from wickline.storage import Location, new_run_dir

# A columnar result: one Arrow array, NumPy array or list per column.
Columns = Sequence[Sequence]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Just under two blocks, so that a batch doesn't end with a tiny third block.
_BATCH_BYTES = 2 * BLOCK_BYTES * 15 // 16
_ARCHIVE = "wickline-tasks.zip"
_archive_lock = threading.Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless already configured.

    Batches are kept small because each is copied several times in untracked off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    package_dir = Path(wickline.__file__).parent
    sc = spark.sparkContext
    with _archive_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        target = Location(spark, new_run_dir(spark)) / _ARCHIVE
        target.create_bytes(buffer.getvalue())
        sc.addPyFile(target.uri())


def sanitize_text(column: Column | str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def document_key() -> Column:
    """Build a join key from the id and text hash. It is never null, so null ids also match."""
    return F.struct("doc_id", F.xxhash64(sanitize_text()).alias("digest")).alias(
        "document"
    )


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields the columns of ``schema``."""
    prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(func(batches), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def annotate(
    df: DataFrame,
    schema: str,
    func: Callable[[pa.Array], Columns],
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` by applying ``func`` to each block of texts.

    Only the text column is sent to Python, and there is no shuffle. All rows and columns are
    preserved, except that new columns replace existing ones with the same name.
    """
    prepare_executors(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    @F.arrow_udf(result_schema)
    def annotate_texts(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        results = (func(texts[block]) for block in iter_text_blocks(texts, block_bytes))
        return pa.concat_arrays(
            [
                batch.to_struct_array()
                for batch in _to_record_batches(results, arrow_schema)
            ]
        )

    temp_names = {
        f"{name}_{uuid.uuid4().hex[:8]}": name for name in result_schema.names
    }
    # The generator blocks predicate pushdown, which would evaluate the UDF a second time.
    result_cols = F.inline(F.array(annotate_texts(sanitize_text(column)))).alias(
        *temp_names
    )
    return (
        df.select("*", result_cols)
        .drop(*result_schema.names)
        .withColumnsRenamed(temp_names)
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the document key, nesting the original columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def exclude_by_key(keyed_docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join the output of `with_document_key` against ``excluded_docs`` on the document key.

    ``excluded_docs`` is evaluated more than once, so it should be cheap to read.
    """
    keys = excluded_docs.select("document")
    return lookup_join(keyed_docs, keys, ["document"], keys.count(), "left_anti")


def _to_record_batches(
    results: Iterator[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert each result to a record batch, releasing unused Arrow memory to the OS.

    Otherwise Arrow's pool would retain memory that NumPy can't use, in a worker that is reused
    for later jobs.
    """
    for columns in results:
        pa.default_memory_pool().release_unused()
        yield pa.RecordBatch.from_arrays(list(columns), schema=schema)
