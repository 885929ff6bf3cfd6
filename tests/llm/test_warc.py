import base64
import gzip
import hashlib
import json
import zlib

import pytest
from pyspark.errors import PySparkException
from eventweir.llm.warc import (
    list_archives,
    normalise_archives,
    read_records,
    write_archives,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
    sample,
)


def compute_expected_records(pages, min_revisit_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            (
                n
                for n, _, other_html in pages
                if n is not None and (other_html or "") == (html or "")
            ),
            default=None,
        )
        type_and_ref = (
            ("response", None)
            if original_id == page_id or len(payload) < min_revisit_bytes
            else ("revisit", original_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def make_warc_record(block, extra_headers=b""):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\n%scontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (extra_headers, len(block), block)
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    htmls = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 400_000),
        "\r\n\r\n" + make_warc_record(b"inner").decode(),
    ]
    urls = [None, "", "http://example.org/é a\r\nWARC-Type: forged"]
    pages = [(n, urls[n % 3], html) for n, html in enumerate(htmls * 2)]
    pages += [
        pages[5],
        pages[-1],
        (None, None, "one"),
        (None, None, "alone"),
        (20, None, "same id"),
    ]
    pages_df = create_df(spark, pages, "pages").selectExpr(
        "*", "1 AS sha1", "2 AS refers_to"
    )
    archives_df = write_archives(
        pages_df, str(tmp_path / "with space"), min_revisit_bytes
    )
    records_df = read_records(
        normalise_archives(archives_df, str(tmp_path / "seekable")), split_bytes=200_000
    )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert collect_sorted_rows(records_df, *columns) == sort_rows(
        compute_expected_records(pages, min_revisit_bytes)
    )


@pytest.mark.parametrize(
    "pack",
    [
        gzip.compress,
        bytes,
        lambda data: gzip.compress(data[:50]) + gzip.compress(data[50:]),
    ],
)
def test_each_record_becomes_gzip_member_indexed_in_sidecar(spark, tmp_path, pack):
    blocks = [b"", make_warc_record(b"nested"), bytes(range(256)) * 12_000]
    records = [make_warc_record(block, b"X-Folded: a\r\n b\r\n") for block in blocks]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/old.warc.gz").write_bytes(pack(b"".join(records)))
    archives_df = list_archives(spark, str(tmp_path / "crawl"))
    index_df = normalise_archives(
        archives_df.union(archives_df).union(spark.sql("SELECT string(NULL)")),
        str(tmp_path / "out"),
    )

    [archive], [sidecar] = (tmp_path / "out").glob("*.warc.gz"), (
        tmp_path / "out"
    ).glob("*.idx")
    data = archive.read_bytes()
    entries = list(map(json.loads, sidecar.read_text().splitlines()))
    assert gzip.decompress(data) == b"".join(records)
    assert [
        zlib.decompress(data[entry["offset"] :][: entry["length"]], 31)
        for entry in entries
    ] == records
    assert collect_sorted_rows(
        read_records(index_df.where("offset > 0")), "payload"
    ) == sort_rows((block,) for block in blocks[1:])


# Synthetic archives, deliberately corrupted for the test.
@pytest.mark.parametrize(
    "data",
    [
        gzip.compress(make_warc_record(b"cut"))[:-12],
        gzip.compress(make_warc_record(b"long")[:-6]),
        b"junk",
    ],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, data
):
    (tmp_path / "bad.warc.gz").write_bytes(data)
    with pytest.raises(PySparkException, match="bad.warc.gz is damaged"):
        normalise_archives(list_archives(spark, str(tmp_path)), str(tmp_path / "out"))
    assert not [path for path in (tmp_path / "out").rglob("*") if path.is_file()]
