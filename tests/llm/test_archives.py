"""Tests for WARC round trips and for payloads that look like WARC records."""

import gzip

import pytest
from pyspark.errors import PythonException

from fareloom.llm import warc, warc_records
from tests.llm.prose import Writer


def encode_resource_record(
    record_id: str, block: bytes, gzip_level: int | None
) -> bytes:
    return warc_records.encode(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, gzip_level
    )


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, gzip_level):
    document = Writer(1).document()
    # This payload and the URL containing CRLF are synthetic inputs that try to break the record framing.
    forged_payload = (
        "\r\n\r\n" + encode_resource_record("forged", b"not a page", None).decode()
    )
    pages = [
        (5, "http://a.example/é x\r\nWARC-Type: evil", document),
        (2, None, document),
        (9, "", forged_payload),
    ]
    pages += [
        (3, "http://b.example/", "tiny"),
        (4, "http://c.example/", "tiny"),
        (7, "http://d.example/", None),
    ]
    pages_df = spark.createDataFrame(
        pages, "page_id long, url string, html string"
    ).coalesce(2)
    manifest = warc.write_archives(
        pages_df, str(tmp_path), gzip_level, min_revisit_bytes=5
    )
    assert sorted(row.file for row in manifest.collect()) == sorted(
        map(str, tmp_path.iterdir())
    )

    records = warc.read_archives(spark, str(tmp_path), split_bytes=900)
    by_page = {int(record.fields["page-id"]): record for record in records.collect()}
    payloads = {page_id: record.payload.decode() for page_id, record in by_page.items()}
    assert payloads == {
        2: document,
        3: "tiny",
        4: "tiny",
        5: "",
        7: "",
        9: forged_payload,
    }
    assert [
        page_id
        for page_id, record in by_page.items()
        if record.record_type != "response"
    ] == [5]
    assert (
        by_page[5].refers_to == by_page[2].record_id
        and by_page[2].target_uri == "urn:page:2"
    )
    revisit = warc.build_page_index(records).where("page_id = 5").collect()
    assert revisit == [
        (
            5,
            len(document.encode()),
            warc_records.digest(document.encode()),
            "revisit",
            2,
        )
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))


def test_ignores_records_nested_in_payloads(spark, tmp_path):
    expected = []
    for suffix, gzip_level in (("warc", None), ("warc.gz", 0)):
        # Synthetic sequences of valid records, embedded in payloads that span many splits.
        nested = b"".join(
            encode_resource_record("inner", bytes(n), gzip_level) for n in range(12)
        )
        blocks = [
            b"",
            nested,
            b"WARC/1.0\r\n" * 50,
            nested[:-4],
            b"\x1f\x8b\x08" * 9,
            *[bytes(range(256))] * 8,
        ]
        archive = b"".join(
            encode_resource_record(f"{suffix}{n:02}", block, gzip_level)
            for n, block in enumerate(blocks)
        )
        (tmp_path / f"crawl.{suffix}").write_bytes(archive)
        expected += [(f"{suffix}{n:02}", block) for n, block in enumerate(blocks)]
    (tmp_path / "empty.warc").touch()
    records = warc.read_archives(spark, str(tmp_path), split_bytes=331)
    assert sorted(records.select("record_id", "payload").collect()) == sorted(expected)


def test_corrupt_archive_raises_if_strict_else_returns_valid_prefix(spark, tmp_path):
    first, second, third = (
        encode_resource_record(record_id, bytes(300), None) for record_id in "abc"
    )
    # The second record is deliberately truncated.
    (tmp_path / "damaged.warc").write_bytes(first + second[:-50] + third)
    with pytest.raises(PythonException, match=f"damaged at offset {len(first)}"):
        warc.read_archives(spark, str(tmp_path)).collect()
    lenient_df = warc.read_archives(
        spark, str(tmp_path), split_bytes=len(first), strict=False
    )
    assert [record.record_id for record in lenient_df.collect()] == ["a"]


def test_compressed_records_are_standard_gzip_members():
    assert (
        gzip.decompress(encode_resource_record("a", b"x", 1) * 2)
        == encode_resource_record("a", b"x", None) * 2
    )
