"""Write web pages to WARC archives, and read archives in parallel byte-range splits.

A task that starts in the middle of a file cannot distinguish a record from a payload that looks like one, such as a
nested archive. Tasks therefore first emit every candidate record with the offset of its successor. The actual records
are those reachable from offset 0, which pointer jumping finds in a logarithmic number of passes.

Archives are opened with `pyarrow.fs`, so a folder must be a ``file``, ``hdfs``, ``s3`` or ``gs`` URI that all executors
can access.
"""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    sequence,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.folders import materialize
from fareloom.llm import warc_records
from fareloom.llm.arrays import split_batches
from fareloom.llm.buckets import repartition_for_compute
from fareloom.llm.corpus import deduplicate_by_id, stored
from fareloom.llm.warc_records import InvalidRecordError
from fareloom.operators.sizes import broadcast_if_small
from fareloom.sources.tables import create_dataframe

RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, target_uri string, refers_to string, "
    "fields map<string, string>, payload binary, payload_digest string"
)
WARC_SUFFIXES = (".warc", ".warc.gz")
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_BATCH = 128


def _encode_page_record(
    page: dict, namespace: uuid.UUID, date: str, gzip_level: int | None
) -> bytes:
    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(namespace, str(page_id)).urn}>"

    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or f"urn:page:{page['page_id']}", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha1:{warc_records.digest(payload)}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["refers_to"]),
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_records.encode(
        fields, http_header.encode() + (b"" if is_revisit else payload), gzip_level
    )


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``refers_to``, which points duplicate pages to the smallest ``page_id`` with the same payload.

    Duplicates are found by shuffling only digests, not payloads.
    """
    large_pages = pages.where(length("payload") >= min_bytes)
    digests = stored(
        large_pages.select("page_id", unhex(sha2("payload", 256)).alias("digest")),
        "digests",
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("pages")
    )
    revisits = digests.join(
        stored(originals.where("pages > 1"), "originals"), "digest"
    ).where("page_id != refers_to")
    revisits = stored(revisits.select("page_id", "refers_to"), "revisits")
    return pages.join(broadcast_if_small(revisits), "page_id", "left")


def _list_archives(file_system: FileSystem, path: str) -> list[tuple[str, int]]:
    entries = file_system.get_file_info(FileSelector(path, recursive=True))
    return [
        (entry.path, entry.size)
        for entry in entries
        if entry.is_file and entry.path.endswith(WARC_SUFFIXES)
    ]


def write_archives(
    pages: DataFrame,
    folder: str,
    gzip_level: int | None = 1,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, with one file per task.

    Returns a manifest with ``file`` and ``records`` columns. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the smallest id is written as a response record and the rest as revisit records. Null HTML
    becomes an empty payload, a missing URL becomes ``urn:page:ID``, and empty input produces no files. The `corpus`
    input rules apply with ``page_id`` as the id. Each file is renamed to its final path only once it is complete, and
    a retried task overwrites its own file. The folder must not already contain archives.
    """
    file_system, path = FileSystem.from_uri(folder)
    file_system.create_dir(path)
    if _list_archives(file_system, path):
        raise FileExistsError(f"{folder} already holds archives")
    timestamp = (date or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    encode_record = partial(
        _encode_page_record,
        namespace=uuid.uuid4(),
        date=timestamp,
        gzip_level=gzip_level,
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, "payload")
        if (first_chunk := next(chunks, None)) is None:
            return
        final_path = f"{path}/pages-{TaskContext.get().partitionId():06}.warc" + (
            "" if gzip_level is None else ".gz"
        )
        temp_path = f"{final_path}.{uuid.uuid4().hex}.draft"
        record_count = 0
        with file_system.open_output_stream(temp_path) as archive:
            for chunk in chain([first_chunk], chunks):
                archive.write(b"".join(map(encode_record, chunk.to_pylist())))
                record_count += len(chunk)
        file_system.move(temp_path, final_path)
        yield pa.record_batch({"file": [final_path], "records": [record_count]})

    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    unique_pages = deduplicate_by_id(pages, "page_id", "html").select(
        "page_id", "url", payload
    )
    manifest = _mark_revisits(unique_pages, min_revisit_bytes).mapInArrow(
        write_partition, "file string, records long"
    )
    return materialize(manifest, "manifest")


def _open_splits(
    batches: Iterator[pa.RecordBatch], file_system: FileSystem
) -> Iterator[tuple[dict, io.BufferedReader]]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with io.BufferedReader(
            file_system.open_input_file(split["file"]), 2**20
        ) as stream:
            yield split, stream


def _find_split_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Use pointer jumping to find where each candidate's chain leaves the split or reaches a non-candidate offset."""
    exits = successors.copy()
    while (is_candidate := np.isin(exits, offsets)).any():
        exits[is_candidate] = exits[np.searchsorted(offsets, exits[is_candidate])]
    return exits


def _scan_splits(
    batches: Iterator[pa.RecordBatch], file_system: FileSystem
) -> Iterator[pa.RecordBatch]:
    for split, stream in _open_splits(batches, file_system):
        start, end = split["start"], split["end"]
        stream.seek(start)
        data = stream.read(end - start + len(warc_records.PLAIN_MAGIC))
        successor_by_offset = {}
        for magic in (warc_records.PLAIN_MAGIC, warc_records.GZIP_MAGIC):
            for match in re.finditer(re.escape(magic), data):
                if (offset := start + match.start()) < end:
                    with suppress(InvalidRecordError):
                        successor_by_offset[offset] = warc_records.next_record_offset(
                            stream, offset, split["size"]
                        )
        if successor_by_offset:
            offsets, successors = np.array(sorted(successor_by_offset.items())).T
            columns = {
                "offset": offsets,
                "successor": successors,
                "exit": _find_split_exits(offsets, successors),
            }
            yield pa.record_batch(
                {"file": [split["file"]] * len(successor_by_offset), **columns}
            )


def _find_split_entry_offsets(
    candidates: DataFrame, files: DataFrame, max_chain_length: int
) -> DataFrame:
    """Return the ``file`` and ``offset`` at which the record chain from offset 0 enters each split it visits.

    Each pass marks the targets of reachable entries as reachable, then doubles the jump distance of every pointer.
    """
    entries = (
        candidates.selectExpr("file", "exit AS offset")
        .union(files.selectExpr("file", "0L"))
        .distinct()
    )
    pointers = entries.join(candidates, ["file", "offset"], "left")
    pointers = pointers.selectExpr(
        "file", "offset", "exit AS target", "offset = 0 AS reached"
    )
    for _ in range((max_chain_length - 1).bit_length()):
        pointers = stored(pointers, "pointers")
        reached_targets = pointers.where("reached").selectExpr(
            "file", "target AS offset", "true AS marked"
        )
        next_hops = pointers.selectExpr("file", "offset AS target", "target AS further")
        pointers = (
            pointers.join(reached_targets, ["file", "offset"], "left")
            .join(next_hops, ["file", "target"], "left")
            .selectExpr(
                "file",
                "offset",
                "further AS target",
                "reached OR marked IS NOT NULL AS reached",
            )
        )
    return pointers.where("reached").select("file", "offset")


def _record_to_row(file: str, offset: int, record: warc_records.WarcRecord) -> dict:
    return {
        "file": file,
        "offset": offset,
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "target_uri": record.fields.get("warc-target-uri"),
        "refers_to": record.fields.get("warc-refers-to"),
        "fields": record.fields,
        "payload": record.payload,
        "payload_digest": warc_records.digest(record.payload),
    }


def _read_splits(
    batches: Iterator[pa.RecordBatch],
    file_system: FileSystem,
    schema: pa.Schema,
    strict: bool,
) -> Iterator[pa.RecordBatch]:
    rows = []
    for split, stream in _open_splits(batches, file_system):
        offset = split["offset"]
        try:
            while offset < split["end"]:
                records = warc_records.read_records_at(stream, offset, split["size"])
                rows += [
                    _record_to_row(split["file"], offset, record) for record in records
                ]
                offset = stream.tell()
                if len(rows) >= RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
        except InvalidRecordError as error:
            if strict:
                raise OSError(
                    f"{split['file']} is damaged at offset {offset}: {error}"
                ) from error
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 2**22, strict: bool = True
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a folder into a DataFrame with `RECORD_SCHEMA`.

    ``payload_digest`` is computed from the bytes read. A corrupt record raises an error unless ``strict`` is false,
    in which case the file yields only the records before it. Empty files and folders produce no rows, and a missing
    folder raises an error.
    """
    file_system, path = FileSystem.from_uri(folder)
    archives = [
        (name, size) for name, size in _list_archives(file_system, path) if size
    ]
    files = create_dataframe(spark, archives, "file string, size long")

    def with_split_end(df: DataFrame, offset_col: str) -> DataFrame:
        splits = df.withColumn(
            "end",
            expr(f"least(({offset_col} DIV {split_bytes} + 1) * {split_bytes}, size)"),
        )
        return repartition_for_compute(splits, "file", "end")

    split_starts = files.withColumn(
        "start", explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    )
    candidates = with_split_end(split_starts, "start").mapInArrow(
        partial(_scan_splits, file_system=file_system),
        "file string, offset long, successor long, exit long",
    )
    max_splits_per_file = max(
        (-(-size // split_bytes) for _, size in archives), default=1
    )
    entries = _find_split_entry_offsets(
        materialize(candidates, "candidates"), files, max_splits_per_file
    ).join(files, "file")
    schema = StructType.fromDDL(RECORD_SCHEMA)
    read_partition = partial(
        _read_splits,
        file_system=file_system,
        schema=to_arrow_schema(schema),
        strict=strict,
    )
    return with_split_end(entries.where("offset < size"), "offset").mapInArrow(
        read_partition, schema
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index with one row per record written by `write_archives`.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and the referenced page id as
    ``refers_to``. A revisit record gets the size and digest of the response that it references.
    """
    page_id = col("fields")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id")
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    index = records.select(
        page_id,
        payload_bytes,
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    index = materialize(index, "index")
    responses = index.where("record_type = 'response'")
    response_lookup = responses.selectExpr(
        "record_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = index.where("record_type = 'revisit'").selectExpr(
        "page_id", "record_type", "refers_to AS record_id"
    )
    resolved_revisits = revisits.join(response_lookup, "record_id", "left")
    return (
        responses.drop("refers_to")
        .unionByName(resolved_revisits, allowMissingColumns=True)
        .drop("record_id")
    )
