"""Test WARC round trips, revisit records and corruption handling."""

import base64
import gzip
import hashlib
from io import BytesIO
from pathlib import Path

import pytest

from lockstep.llm import queries
from lockstep.llm.corpus import SCHEMAS, read_table
from lockstep.llm.warc import list_archives, read_warc, write_warc
from lockstep.llm.warc_records import (
    CorruptArchiveError,
    digest,
    encode_record,
    read_records,
)
from lockstep.session import setting
from tests.llm.texts import collect_by_id, random_text


def test_records_are_length_delimited_and_readable_by_offset(rng):
    blocks = [b"", b"\r\n\r\nWARC/1.1\r\n\r\n", rng.randbytes(200_000), b"last"]
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    records = list(read_records(BytesIO(archive)))
    assert [record.payload for record in records] == blocks
    for record in records:
        member = gzip.decompress(
            archive[record.offset : record.offset + record.stored_bytes]
        )
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            record.payload + b"\r\n\r\n"
        )


# The records below are intentionally corrupted.
@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda member: member[:-9], "ends inside"),
        (lambda member: member + b"not gzip", "record at byte [1-9]"),
        (
            lambda member: gzip.compress(
                gzip.decompress(member).replace(b"hello", b"jello")
            ),
            "block-digest",
        ),
        (
            lambda member: gzip.compress(
                gzip.decompress(member).replace(b"Length: 5", b"Length: 4")
            ),
            "Content-Length",
        ),
        (lambda member: gzip.compress(b"plain text"), "no WARC header"),
        (
            lambda member: encode_record(
                {"WARC-Payload-Digest": digest(b"other")}, b"hello"
            ),
            "payload-digest",
        ),
    ],
)
def test_corrupt_archive_raises_error(damage, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        list(
            read_records(
                BytesIO(damage(encode_record({"WARC-Type": "resource"}, b"hello")))
            )
        )


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, rng, tmp_path):
    long_text = random_text(rng, 200_000)
    # The first URL is a synthetic header injection attempt.
    pages = [(1, "http://a.example/é\r\nWARC-Type: x", long_text), (2, None, long_text)]
    pages += [(3, "", None), (4, "u", ""), (-5, "u", "é")]
    dirty_pages = [*pages, pages[0], (None, "u", "no id")]
    output_dir = str(tmp_path / "a b+c")
    pages_df = spark.createDataFrame(dirty_pages, SCHEMAS["pages"]).selectExpr(
        "*", "1 AS payload"
    )
    write_warc(pages_df, output_dir, min_revisit_bytes=1)
    records_df = read_warc(list_archives(spark, output_dir))
    assert collect_by_id(
        records_df.select("page_id", "refers_to", "payload"), "refers_to", "payload"
    ) == {
        1: (2, None),
        2: (None, long_text.encode()),
        3: (None, b""),
        4: (None, b""),
        -5: (None, "é".encode()),
    }
    revisit = records_df.filter("record_type = 'revisit'").first()
    assert (revisit.payload_bytes, revisit.url) == (
        len(long_text.encode()),
        "http://a.example/%C3%A9%0D%0AWARC-Type:%20x",
    )
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame(pages, SCHEMAS["pages"]), output_dir)


def test_write_warc_is_deterministic(spark, tiny, tmp_path):
    pages_df = read_table(spark, tiny, "pages")
    write_warc(pages_df, str(tmp_path / "one"))
    write_warc(pages_df.repartition(3), str(tmp_path / "two"))
    first_run, second_run = (
        {file.name: file.read_bytes() for file in Path(tmp_path, name).iterdir()}
        for name in ("one", "two")
    )
    assert first_run == second_run


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_warc(
            write_warc(spark.createDataFrame([], SCHEMAS["pages"]), str(tmp_path))
        ).collect()
        == []
    )


def test_round_trip_job_returns_every_page(spark, small):
    payloads = {
        page_id: html.encode()
        for page_id, html in collect_by_id(
            read_table(spark, small, "pages"), "html"
        ).items()
    }
    max_page_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    records_df = queries.warc_round_trip(spark, small)
    assert collect_by_id(
        records_df, "payload_bytes", "payload_digest", "record_type", "refers_to"
    ) == {
        page_id: (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_page_ids[payload] == page_id
            else ("revisit", max_page_ids[payload])
        )
        for page_id, payload in payloads.items()
    }


def test_skewed_payload_is_deduplicated_to_one_response(spark, tmp_path):
    pages_df = spark.range(9000).selectExpr(
        "id AS page_id", "'u' AS url", "IF(id % 3 = 0, 'gone', string(id)) AS html"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        archives = write_warc(pages_df, str(tmp_path))
    record_counts = (
        read_warc(archives).groupBy("record_type", "refers_to").count().collect()
    )
    assert sorted(map(tuple, record_counts)) == [
        ("response", None, 6001),
        ("revisit", 8997, 2999),
    ]
