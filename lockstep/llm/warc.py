"""Read and write web pages as WARC archives. Tasks stream the files, which can be on any filesystem Arrow supports."""

from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lockstep.llm.corpus import deduplicate_by_id, materialize_and_free_shuffle
from lockstep.llm.tasks import Rows, map_partition_rows
from lockstep.llm.warc_records import (
    CorruptArchiveError,
    WarcRecord,
    digest,
    encode_record,
    read_records,
)
from lockstep.operators.partitioning import salted_join
from lockstep.session import get_shuffle_partitions
from lockstep.sources.files import list_names, qualify_path
from lockstep.sources.scratch import materialize

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PAGE_URN_PREFIX = "<urn:lockstep:page:"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 1 << 20
_RECORD_SCHEMA = (
    "path string, offset long, stored_bytes long, record_type string, record_id string, page_id long, url string, "
    "refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def _encode_page_record(
    page_id: int, url: str | None, payload: bytes, response_id: int, fetched_at: str
) -> bytes:
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"{_PAGE_URN_PREFIX}{page_id}>",
        "WARC-Date": fetched_at,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if response_id == page_id:
        return encode_record(headers, http_head.encode() + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE_URI,
        "WARC-Refers-To": f"{_PAGE_URN_PREFIX}{response_id}>",
    }
    return encode_record(headers, http_head.encode())


def _write_archive(rows: Rows, folder: str, fetched_at: str) -> Rows:
    """Write a partition atomically as one archive. Task retries produce identical bytes."""
    if (first_row := next(rows, None)) is None:
        return
    filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    fs, output_dir = _resolve_filesystem(folder)
    fs.create_dir(output_dir)
    temp_path = f"{output_dir}/.{filename}.{uuid4().hex}"
    n_records = 0
    n_bytes = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for row in chain([first_row], rows):
            n_bytes += stream.write(_encode_page_record(*row, fetched_at))
            n_records += 1
    fs.move(temp_path, f"{output_dir}/{filename}")
    yield f"{folder}/{filename}", n_records, n_bytes


def write_warc(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: str = "1970-01-01T00:00:00Z",
    archive_bytes: int = 128 << 20,
) -> DataFrame:
    """Write `page_id, url, html` as WARC archives to an empty folder and return `path, n_records, n_bytes` per file.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest page id gets the response record
    and the others get revisit records. Each archive holds up to roughly `archive_bytes` of payload. Null html is
    treated as empty, a null URL becomes about:blank, and invalid URL characters are percent-encoded. Each page is one
    record regardless of size. Null and duplicate ids are handled by `deduplicate_by_id`, other columns are ignored,
    and empty input writes no files.
    """
    spark = pages_df.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    columns = (
        "CAST(page_id AS long) AS page_id",
        "url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    )
    pages_df = deduplicate_by_id(pages_df.selectExpr(*columns), "page_id", "payload")
    digest_columns = (
        "page_id",
        "length(payload) AS size",
        "unhex(sha2(payload, 256)) AS sha256",
    )
    digests_df = materialize(pages_df.selectExpr(*digest_columns))
    duplicate_groups_df = (
        digests_df.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    duplicates_df = salted_join(
        digests_df,
        materialize(duplicate_groups_df),
        ["sha256"],
        "page_id",
        size="n_pages",
    )
    response_ids_df = duplicates_df.select("page_id", "response_id")
    n_archives = max(
        get_shuffle_partitions(spark),
        (digests_df.agg(F.sum("size")).first()[0] or 0) // archive_bytes + 1,
    )
    # Attach response ids in the shuffle that partitions pages into archives, so each payload is shuffled only once.
    partitioned_df = (
        pages_df.unionByName(response_ids_df, allowMissingColumns=True)
        .repartition(n_archives, "page_id")
        .withColumn(
            "response_id", F.max("response_id").over(Window.partitionBy("page_id"))
        )
        .filter("payload IS NOT NULL")
        .sortWithinPartitions("page_id")
        .selectExpr("page_id", "url", "payload", "coalesce(response_id, page_id)")
    )
    write_partition = partial(
        _write_archive, folder=qualify_path(spark, folder), fetched_at=fetched_at
    )
    return materialize_and_free_shuffle(
        map_partition_rows(
            partitioned_df, write_partition, "path string, n_records long, n_bytes long"
        )
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every archive under `folder`."""
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    ).selectExpr("url_decode(replace(path, '+', '%2B')) AS path")


def _parse_page_id(record_id: str | None) -> int | None:
    return (
        int(record_id[len(_PAGE_URN_PREFIX) : -1])
        if record_id and record_id.startswith(_PAGE_URN_PREFIX)
        else None
    )


def _record_to_row(path: str, record: WarcRecord, with_payloads: bool) -> tuple:
    get_header = record.headers.get
    payload = record.payload
    size = len(record.payload)
    if get_header("warc-type") == "revisit":
        content_length = record.http_headers.get("content-length", "")
        payload = None
        size = int(content_length) if content_length.isdigit() else None
    return (
        path,
        record.offset,
        record.stored_bytes,
        get_header("warc-type"),
        get_header("warc-record-id"),
        _parse_page_id(get_header("warc-record-id")),
        get_header("warc-target-uri"),
        _parse_page_id(get_header("warc-refers-to")),
        size,
        get_header("warc-payload-digest", "").partition(":")[2] or None,
        payload if with_payloads else None,
    )


def _read_archives(rows: Rows, with_payloads: bool) -> Rows:
    for (path,) in rows:
        fs, fs_path = _resolve_filesystem(path)
        with fs.open_input_stream(
            fs_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            try:
                yield from (
                    _record_to_row(path, record, with_payloads)
                    for record in read_records(stream)
                )
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}, {error}") from error


def read_warc(archives_df: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the archives in the `path` column, one row per record. A corrupt record fails the read with its location.

    `offset` and `stored_bytes` locate the record in its file. A revisit record has a null `payload` but reports the
    size and digest of the original. `page_id` and `refers_to` are null for records not written by `write_warc`.
    Null paths are skipped, duplicate paths are read once, other columns are ignored, and empty input returns no rows.
    """
    paths_df = archives_df.select("path").filter("path IS NOT NULL").distinct()
    partitioned_df = paths_df.repartition(max(1, paths_df.count()))
    return map_partition_rows(
        partitioned_df,
        partial(_read_archives, with_payloads=with_payloads),
        _RECORD_SCHEMA,
    )
