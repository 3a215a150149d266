"""The Spark data source ``warc``, for ``.warc`` and ``.warc.gz`` files.

The reader bin-packs whole files into partitions by size. Filters on the file name prune files at
planning time. Filters on the other header columns are evaluated as soon as a header is parsed, and
the block of a non-matching record is skipped: it is neither decoded nor sent to Spark.
"""

import operator
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gridpanel.executors import Batches, locate, ship_package
from gridpanel.llm.tasks import SLICE_BYTES
from gridpanel.llm.warc_records import (
    decode_block,
    format_record,
    open_archive,
    scan_headers,
)
from gridpanel.storage import files

PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

# Maps column names to their WARC header fields.
FIELD_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
HEADER_COLUMNS = {
    "file": pa.string(),
    "offset": pa.int64(),
    **dict.fromkeys(FIELD_COLUMNS, pa.string()),
    "content_length": pa.int64(),
}
RECORD_SCHEMA = pa.schema(
    {
        **HEADER_COLUMNS,
        "headers": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "payload": pa.binary(),
    }
)

FILE_BYTES = 256 << 20
PARTITION_BYTES = 128 << 20
_SUFFIXES = (".warc", ".warc.gz")
_RECORDS_PER_BATCH = 4096

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
    source.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}


def _filter_column(predicate: source.Filter) -> str | None:
    """Return the filter's header column, or None if `_evaluate_filter` does not support it."""
    if isinstance(predicate, source.Not):
        return _filter_column(predicate.child)
    supported_types = (
        *_COMPARISONS,
        source.IsNull,
        source.IsNotNull,
        source.EqualNullSafe,
    )
    if (
        isinstance(predicate, supported_types)
        and predicate.attribute[0] in HEADER_COLUMNS
    ):
        return predicate.attribute[0]
    return None


def _evaluate_filter(predicate: source.Filter, row: Mapping) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, source.Not):
        result = _evaluate_filter(predicate.child, row)
        return None if result is None else not result
    value = row[predicate.attribute[0]]
    if type(predicate) in _COMPARISONS:
        return (
            None
            if value is None
            else _COMPARISONS[type(predicate)](value, predicate.value)
        )
    if isinstance(predicate, source.EqualNullSafe):
        return value == predicate.value
    return (value is None) == isinstance(predicate, source.IsNull)


class WarcReader(source.DataSourceReader):
    """Reads archives at or below ``path``, skipping files whose name starts with ``_`` or ``.``.

    Other options are ``payloads`` (``false`` skips all record blocks), ``partitionBytes`` and
    ``minPartitions``.
    """

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._conditions: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        self._conditions = [
            predicate for predicate in filters if _filter_column(predicate)
        ]
        return [predicate for predicate in filters if not _filter_column(predicate)]

    def partitions(self) -> list[source.InputPartition]:
        fs, path = locate(self._path)
        archives = [fs.get_file_info(path)]
        if not archives[0].is_file:
            archives = [
                file
                for file in fs.get_file_info(FileSelector(path, recursive=True))
                if file.is_file
                and file.path.endswith(_SUFFIXES)
                and file.base_name[0] not in "_."
            ]
        file_filters = [p for p in self._conditions if _filter_column(p) == "file"]
        archives = [
            file
            for file in archives
            if all(_evaluate_filter(p, {"file": file.path}) for p in file_filters)
        ]

        max_bytes = min(
            self._partition_bytes,
            sum(file.size for file in archives) / self._min_partitions,
        )
        groups, group_bytes = [[]], 0
        for file in sorted(archives, key=lambda file: (-file.size, file.path)):
            if groups[-1] and group_bytes + file.size > max_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [source.InputPartition(group) for group in groups]

    def read(self, partition: source.InputPartition) -> Batches:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._wanted_records, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= SLICE_BYTES or len(rows) >= _RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    def _wanted_records(self, name: str) -> Iterator[dict]:
        fs, _ = locate(self._path)
        columns = [(column, field.lower()) for column, field in FIELD_COLUMNS.items()]
        with fs.open_input_file(name) as file, open_archive(file, name) as stream:
            try:
                for offset, fields in scan_headers(stream):
                    length = int(fields["content-length"])
                    row = {column: fields.get(field) for column, field in columns}
                    row.update(
                        file=name, offset=offset, content_length=length, headers=fields
                    )
                    if all(
                        _evaluate_filter(predicate, row)
                        for predicate in self._conditions
                    ):
                        if self._payloads:
                            block = stream.read(length)
                            row["http_status"], row["payload"] = decode_block(
                                fields, block
                            )
                        yield row
            except (ValueError, EOFError, zlib.error) as exc:
                raise ValueError(f"{name} is damaged: {exc}") from exc


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Appends ``.warc.gz`` files to the directory ``path``, with one gzip member per record.

    Each row has a ``block``, any of `FIELD_COLUMNS`, and an optional map of extra ``headers``.
    Tasks write hidden staging files, and only those of committed attempts are renamed on job
    commit. Other options are ``fileBytes`` and ``compressionLevel``.
    """

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._file_bytes = int(options.get("fileBytes", FILE_BYTES))
        self._level = int(options.get("compressionLevel", 1))

    def _member(self, row: Mapping) -> bytes:
        fields = {field: row.get(column) for column, field in FIELD_COLUMNS.items()}
        record = format_record(
            fields | dict(row.get("headers") or ()), row["block"] or b""
        )
        return zlib.compress(record, self._level, zlib.MAX_WBITS | 16)

    def write(self, iterator: Batches) -> _WarcCommitMessage:
        fs, folder = locate(self._path)
        fs.create_dir(folder)
        chunks = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        members = (self._member(row) for chunk in chunks for row in chunk.to_pylist())
        file_names = []
        for first_member in members:
            file_names.append(f"{uuid4().hex}.warc.gz")
            staging_path = f"{folder}/_{file_names[-1]}"
            bytes_written = 0
            with fs.open_output_stream(
                staging_path, compression=None, buffer_size=1 << 20
            ) as file:
                for member in chain([first_member], members):
                    bytes_written += file.write(member)
                    if bytes_written >= self._file_bytes:
                        break
        return _WarcCommitMessage(file_names)

    def commit(self, messages: Sequence[_WarcCommitMessage]) -> None:
        fs, folder = locate(self._path)
        fs.create_dir(folder)
        for name in chain.from_iterable(message.names for message in messages):
            fs.move(f"{folder}/_{name}", f"{folder}/{name}")


class WarcSource(source.DataSource):
    """The ``warc`` data source. See `WarcReader` and `WarcWriter` for the options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to a folder")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Register the data source with a session and enable the filter pushdown it requires."""
    ship_package(spark)
    spark.conf.set(PUSHDOWN_SETTING, "true")
    spark.dataSource.register(WarcSource)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read one row per WARC record, with `RECORD_SCHEMA`. Offsets are in uncompressed bytes.

    A corrupt archive fails the job with an error that names the file. Spark caches pushed filters
    with the scan, so call this once for each set of filters used in the same query.
    """
    register(spark)
    reader = spark.read.format("warc").options(
        payloads=payloads, minPartitions=spark.sparkContext.defaultParallelism
    )
    # Push a no-op filter so that an unfiltered query does not inherit the previous query's filters.
    return reader.load(files.qualify_path(spark, path)).where("`offset` IS NOT NULL")


def write_warc(records: DataFrame, folder: str, **options: int) -> None:
    """Append records to a directory of archives. See `WarcWriter` for the input schema."""
    register(records.sparkSession)
    writer = records.write.format("warc").options(**options).mode("append")
    writer.save(files.qualify_path(records.sparkSession, folder))
