"""Read a folder of CV files using a caller-supplied PDF decoder.

Ingestion is driven by a listing of ``cv_id``, ``file_name`` and optionally ``uploaded_at``, and each task
opens its own files. A resumed run therefore reads only the remaining files, and empty or missing files
still produce a row, which they would not with a ``binaryFile`` scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import accumulate, batched, chain, groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, date_trunc, inline, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitaweave.operators.extraction import extract_texts, is_pdf
from vitaweave.session import materialize, stage
from vitaweave.sources.schemas import TABLE_SCHEMAS, to_ddl
from vitaweave.sources.store import is_folder, glob_paths

FILES_PER_TASK = 2_000
_BYTES_PER_BATCH = 1 << 20
_ROWS_PER_CHUNK = 2_048

# Target table for each part of a decoded PDF.
_PART_TO_TABLE = {"pages": "cv_pages", "words": "cv_words", "raster": "cv_raster"}
_DECODED_SCHEMA = {
    "cv_id": "bigint",
    "file_path": "string",
    "uploaded_at": "timestamp",
    "content": "binary",
    "decode_error": "string",
    **{
        part: f"array<struct<{to_ddl(TABLE_SCHEMAS[table], ['cv_id'])}>>"
        for part, table in _PART_TO_TABLE.items()
    },
}

Rows = Iterable[Mapping[str, Any] | pa.StructArray]


class DecodedPdf(NamedTuple):
    """A PDF's rows for ``cv_pages``, ``cv_words`` and ``cv_raster``, without the ``cv_id`` column.

    Each part yields dicts or struct arrays, and is written incrementally in chunks.
    """

    pages: Rows
    words: Rows = ()
    raster: Rows = ()


PdfDecoder = Callable[[bytes], DecodedPdf]


def list_folder(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """List a single file, or a folder recursively, and return the listing and the root it is relative to.

    Folders are listed breadth-first on the executors because Spark's own listing skips empty and hidden
    files. ``uploaded_at`` is the file's modification time, and ``cv_id`` is a hash of that and its path.
    IDs are therefore stable across runs, and a modified file counts as a new upload.
    """
    root, start_path = _qualify_path(spark, path), ""
    if not is_folder(spark, root):
        root, _, start_path = root.rpartition("/")
    schema = StructType.fromDDL(
        "file_name string, is_folder boolean, uploaded_at timestamp"
    )
    arrow_schema = to_arrow_schema(schema)

    def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_location(root)
        root_fs = fs.SubTreeFileSystem(base_path, file_system)
        for name in chain.from_iterable(
            batch["file_name"].to_pylist() for batch in batches
        ):
            for infos in batched(
                root_fs.get_file_info(
                    [start_path] if start_path else fs.FileSelector(name)
                ),
                FILES_PER_TASK,
            ):
                entries = (
                    (info.path, info.type == fs.FileType.Directory, info.mtime)
                    for info in infos
                )
                yield pa.record_batch(
                    list(map(list, zip(*entries))), schema=arrow_schema
                )

    folders_df = spark.range(1, numPartitions=1).select(
        lit(start_path).alias("file_name")
    )
    level_dfs = []
    while folder_count := folders_df.count():
        num_partitions = min(folder_count, spark.sparkContext.defaultParallelism)
        level_dfs.append(
            materialize(
                folders_df.repartition(num_partitions, "file_name").mapInArrow(
                    list_level, schema
                )
            )
        )
        folders_df = level_dfs[-1].filter("is_folder").select("file_name")
    files_df = reduce(DataFrame.union, level_dfs).filter("NOT is_folder")
    cv_id = xxhash64(
        concat(lit(f"{root}/"), "file_name"), date_trunc("millisecond", "uploaded_at")
    )
    return files_df.select(cv_id.alias("cv_id"), "file_name", "uploaded_at"), root


def decode_files(listing_df: DataFrame, folder: str, decoder: PdfDecoder) -> DataFrame:
    """Decode each listed file into a row with its ``file_path`` and, for non-PDF files, its ``content``.

    A PDF's row is preceded by chunk rows holding its decoded parts. A missing, inaccessible or
    undecodable file gets a ``decode_error`` and never fails the run. Infrastructure errors, such as
    a storage outage or a missing package, fail the task instead, so they are retried rather than
    recorded. Persist the result before calling :func:`split_decoded_tables` so each PDF is decoded once.
    """
    spark = listing_df.sparkSession
    root = _qualify_path(spark, folder)
    schema = StructType.fromDDL(to_ddl(_DECODED_SCHEMA))
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _FolderReader(root, decoder, arrow_schema)
        buffer, buffer_bytes = [], 0
        for row in (
            row
            for batch in batches
            for entry in batch.to_pylist()
            for row in reader.rows_of(**entry)
        ):
            buffer.append(row)
            if (
                buffer_bytes := buffer_bytes
                + sum(map(_estimate_size_bytes, row.values()))
            ) >= _BYTES_PER_BATCH:
                yield _to_record_batch(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield _to_record_batch(buffer, arrow_schema)

    num_partitions = max(
        spark.sparkContext.defaultParallelism, listing_df.count() // FILES_PER_TASK
    )
    available_columns = [
        name
        for name in ("cv_id", "file_name", "uploaded_at")
        if name in listing_df.columns
    ]
    entries_df = listing_df.select(
        *available_columns, is_pdf(col("file_name")).alias("pdf")
    )
    return entries_df.repartition(num_partitions, "cv_id").mapInArrow(
        decode_partition, schema
    )


def split_decoded_tables(decoded_df: DataFrame) -> dict[str, DataFrame]:
    """Split the output of :func:`decode_files` into text, page, word, raster, path and error tables."""
    files_df = decoded_df.filter("file_path IS NOT NULL")
    failed_df = files_df.filter("decode_error IS NOT NULL").select("cv_id")
    chunks_df = decoded_df.filter("file_path IS NULL")
    # Few PDFs fail after emitting a chunk. Staging their IDs gives the planner their size, so it can avoid shuffling chunks.
    valid_df = decoded_df.join(
        stage(failed_df.join(chunks_df, "cv_id", "left_semi")), "cv_id", "left_anti"
    )
    tables = {
        table: valid_df.select("cv_id", inline(part))
        for part, table in _PART_TO_TABLE.items()
    }
    return {
        **tables,
        "cv_texts": extract_texts(files_df, tables["cv_pages"]),
        "cv_paths": files_df.select("cv_id", "file_path", "uploaded_at"),
        "ingest_errors": files_df.selectExpr(
            "cv_id", "file_path", "decode_error AS reason"
        ).dropna(),
    }


def resolve_arrow_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Spark URI."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


class _FolderReader:
    """Reads one task's files into row dicts, with each PDF chunk held as a struct array."""

    def __init__(self, folder_uri: str, decoder: PdfDecoder, schema: pa.Schema):
        self._file_system, self._root = resolve_arrow_location(folder_uri)
        self._decoder = decoder
        self._schema = schema

    def rows_of(
        self, cv_id: int, file_name: str, pdf: bool, **metadata: Any
    ) -> Iterator[dict[str, Any]]:
        """Yield a PDF's chunk rows up to the first decode error, if any, followed by the file-level row."""
        file_row = {"cv_id": cv_id, "file_path": file_name, **metadata}

        def build_error_row(error: Exception) -> dict[str, Any]:
            return {**file_row, "decode_error": f"{type(error).__name__}: {error}"}

        try:
            content = self._read(file_name)
        except (FileNotFoundError, PermissionError) as error:
            yield build_error_row(error)
            return
        try:
            if pdf:
                yield from self._pieces(cv_id, self._decoder(content))
            yield {**file_row, "content": None if pdf else content}
        except ImportError:
            raise
        except Exception as error:
            yield build_error_row(error)

    def _read(self, file_name: str) -> bytes:
        path = f"{self._root}/{file_name}"
        if (
            ".." in file_name.split("/")
            or not self._file_system.get_file_info(path).is_file
        ):
            raise FileNotFoundError(f"{file_name} is not in the folder")
        with self._file_system.open_input_file(path) as stream:
            return stream.read()

    def _pieces(self, cv_id: int, pdf: DecodedPdf) -> Iterator[dict[str, Any]]:
        """Yield each part in bounded chunks so that a large PDF does not produce an oversized row."""
        for part, rows in pdf._asdict().items():
            struct_type = self._schema.field(part).type.value_type
            chunk = None
            for chunk in _iter_chunks(rows, struct_type):
                yield {
                    "cv_id": cv_id,
                    part: (
                        chunk if chunk.type == struct_type else chunk.cast(struct_type)
                    ),
                }
            if part == "pages" and chunk is None:
                raise ValueError("the PDF has no pages")


def _estimate_size_bytes(value: Any) -> int:
    if isinstance(value, pa.Array):
        return value.nbytes
    return len(value) if isinstance(value, bytes | str) else 8


def _to_record_batch(rows: list[dict[str, Any]], schema: pa.Schema) -> pa.RecordBatch:
    """Convert rows in bulk, since the per-batch overhead of this nested schema outweighs a small file's data."""

    def build_column(field: pa.Field) -> pa.Array:
        values = [row.get(field.name) for row in rows]
        chunks = [value for value in values if isinstance(value, pa.Array)]
        if not chunks:
            return pa.array(values, field.type)
        offsets = list(
            accumulate(
                (0 if value is None else len(value) for value in values), initial=0
            )
        )
        null_mask = pa.array([value is None for value in values])
        return pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(chunks), field.type, mask=null_mask
        )

    return pa.record_batch(list(map(build_column, schema)), schema=schema)


def _iter_chunks(rows: Rows, struct_type: pa.DataType) -> Iterator[pa.StructArray]:
    for is_array, group in groupby(rows, lambda row: isinstance(row, pa.Array)):
        for structs in (
            group
            if is_array
            else (
                pa.array(dicts, struct_type)
                for dicts in batched(group, _ROWS_PER_CHUNK)
            )
        ):
            yield from (
                structs.slice(offset, _ROWS_PER_CHUNK)
                for offset in range(0, len(structs), _ROWS_PER_CHUNK)
            )


def _qualify_path(spark: SparkSession, path: str) -> str:
    matches = glob_paths(spark, path)
    if len(matches) != 1:
        raise FileNotFoundError(f"{path} does not exist, or names more than one path")
    return matches[0]
