"""Retry-safe external stores written from the executors.

The caller says how to reach the store: a :class:`Store` holds a ``connect`` function, which every
partition calls once, empty partitions included. The connection takes the partition's rows, returns
a receipt from ``commit`` and is closed before the task reports success, so an error on closing
fails the task and the partition is sent again.

Receipts travel by Spark's write commit protocol: only those of the successful attempt of every
partition reach ``publish``, once, after the last partition. A store that shows nothing before
``publish`` names it therefore holds every row exactly once; one that writes by key may do without.

* :func:`send_rows` hands rows to the connection one at a time.
* :func:`send_partitions` hands over Arrow batches, never building Python row objects.

:func:`line_files` and :func:`parquet_files` are stores that keep a folder of files.
"""

from __future__ import annotations

import base64
import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceWriter, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Connection(Protocol):
    """One partition's connection to a store."""

    def send(self, rows: Row | pa.RecordBatch) -> None: ...

    def commit(self) -> object:
        """Finish what was sent and return a receipt for it."""

    def close(self) -> None:
        """Called once, after success and failure alike."""


def _nothing(receipts: list[object]) -> None:
    pass


@dataclass(frozen=True)
class Store:
    """``publish`` gets the receipts of a finished job, ``discard`` those known of a failed one."""

    connect: Callable[[], Connection]
    publish: Callable[[list[object]], None] = _nothing
    discard: Callable[[list[object]], None] = _nothing


@dataclass
class _Delivered(WriterCommitMessage):
    receipt: object


class _StoreWriter:
    def __init__(self, store: Store) -> None:
        self.store = store

    def write(self, iterator: Iterator[Row] | Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        connection = self.store.connect()
        try:
            for rows in iterator:
                connection.send(rows)
            receipt = connection.commit()
        finally:
            connection.close()
        return _Delivered(receipt)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        self.store.publish([m.receipt for m in messages if m is not None])

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self.store.discard([m.receipt for m in messages if m is not None])


class _RowWriter(_StoreWriter, DataSourceWriter):
    pass


class _PartitionWriter(_StoreWriter, DataSourceArrowWriter):
    pass


class RowSink(DataSource):
    """Hands a store single rows."""

    @classmethod
    def name(cls) -> str:
        return "keelson_row_sink"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return _RowWriter(_unpacked(self.options["store"]))


class PartitionSink(DataSource):
    """Hands a store Arrow batches."""

    @classmethod
    def name(cls) -> str:
        return "keelson_partition_sink"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return _PartitionWriter(_unpacked(self.options["store"]))


def _unpacked(store: str) -> Store:
    return cloudpickle.loads(base64.b64decode(store))


def _send(df: DataFrame, source: type[DataSource], store: Store) -> None:
    # Options of a data source are strings, so the store's functions travel as one.
    packed = base64.b64encode(cloudpickle.dumps(store)).decode("ascii")
    df.sparkSession.dataSource.register(source)
    df.write.format(source.name()).option("store", packed).mode("append").save()


def send_rows(df: DataFrame, store: Store) -> None:
    """Hand every row of ``df`` to ``store`` from the executors, one at a time."""
    _send(df, RowSink, store)


def send_partitions(df: DataFrame, store: Store) -> None:
    """Hand ``df`` to ``store`` from the executors as Arrow batches."""
    _send(df, PartitionSink, store)


def full_uri(spark: SparkSession, folder: str) -> str:
    """The folder as Spark itself would resolve it, with its scheme and host."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")


def _filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for a full URI, and the path in it."""
    scheme, rest = uri.split(":", 1)
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pafs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}")


def save_object(uri: str, value: object) -> None:
    """Keep a small Python object in a file of its own."""
    fs, path = _filesystem(uri)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(cloudpickle.dumps(value))


def load_object(uri: str) -> object:
    """What :func:`save_object` kept; only for files that this library wrote."""
    fs, path = _filesystem(uri)
    with fs.open_input_stream(path) as file:
        return cloudpickle.loads(file.read())


def stored_batches(uri: str, rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of a folder of Parquet files, at most ``rows`` at a time, for tasks that read a second table.

    One row group is held at a time, so write the folder with small ones.
    """
    fs, path = _filesystem(uri)
    for name in sorted(f.path for f in fs.get_file_info(pafs.FileSelector(path)) if f.path.endswith(".parquet")):
        with fs.open_input_file(name) as file:
            yield from pq.ParquetFile(file).iter_batches(batch_size=rows, use_threads=False)


class _File:
    """A new file of the folder; its name is the receipt."""

    def __init__(self, folder: str, suffix: str) -> None:
        self.name = f"{folder}/data/{uuid.uuid4().hex}.{suffix}"
        fs, path = _filesystem(self.name)
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.stream = fs.open_output_stream(path)

    def commit(self) -> str:
        self.stream.close()
        return self.name

    def close(self) -> None:
        self.stream.close()


class _LineFile(_File):
    def __init__(self, folder: str) -> None:
        super().__init__(folder, "jsonl")

    def send(self, row: Row) -> None:
        values = {k: v.isoformat() if hasattr(v, "isoformat") else v for k, v in row.asDict().items()}
        self.stream.write((json.dumps(values) + "\n").encode("utf-8"))


class _ParquetFile(_File):
    def __init__(self, folder: str, schema: pa.Schema) -> None:
        super().__init__(folder, "parquet")
        self.writer = pq.ParquetWriter(self.stream, schema)

    def send(self, batch: pa.RecordBatch) -> None:
        self.writer.write_batch(batch)

    def commit(self) -> str:
        self.writer.close()
        return super().commit()


def _list_files(folder: str, files: list[str]) -> None:
    """Readers see a file once a manifest lists it, so those of failed attempts are never read."""
    fs, path = _filesystem(f"{folder}/_manifests/{uuid.uuid4().hex}.json")
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(json.dumps({"files": sorted(files)}).encode("utf-8"))


def _delete_files(files: list[str]) -> None:
    for name in files:
        fs, path = _filesystem(name)
        fs.delete_file(path)


def line_files(spark: SparkSession, folder: str) -> Store:
    """A folder of JSON lines, for :func:`send_rows`."""
    uri = full_uri(spark, folder)
    return Store(partial(_LineFile, uri), partial(_list_files, uri), _delete_files)


def parquet_files(spark: SparkSession, folder: str, schema: StructType) -> Store:
    """A folder of Parquet files, for :func:`send_partitions`."""
    uri = full_uri(spark, folder)
    return Store(partial(_ParquetFile, uri, to_arrow_schema(schema)), partial(_list_files, uri), _delete_files)


def committed_files(spark: SparkSession, folder: str) -> list[str]:
    """Files that finished jobs left in the folder (one small manifest per job)."""
    fs, base = _filesystem(f"{full_uri(spark, folder)}/_manifests")
    files: list[str] = []
    for entry in fs.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
        with fs.open_input_stream(entry.path) as f:
            files.extend(json.loads(f.read().decode("utf-8"))["files"])
    return files


def read_line_files(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Every row that finished jobs sent to :func:`line_files`, read with ``schema``."""
    files = committed_files(spark, folder)
    return spark.read.schema(schema).json(files) if files else spark.createDataFrame([], schema)


def read_parquet_files(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Every row that finished jobs sent to :func:`parquet_files`."""
    files = committed_files(spark, folder)
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
