"""Tests for WARC archives: round trips, third-party files, filter pushdown and corrupt input."""

import base64
import gzip
import hashlib
import io
import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, with_conflicting_columns
from tests.support import assert_rows, assert_same_table, get_physical_plan
from trackmill.llm import queries
from trackmill.llm.warc import records
from trackmill.llm.warc.pages import archive_pages, list_archived_pages
from trackmill.llm.warc.source import HEADER_COLUMNS, WarcReader, WarcWriter, read_warc
from trackmill.sources.tables import create_small_table

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTTP_RESPONSE_HEADERS = {
    "WARC-Type": "response",
    "Content-Type": "application/http; msgtype=response",
}

COMPRESSION_VARIANTS = {
    "plain": b"".join,
    "members": lambda parts: b"".join(map(gzip.compress, parts)),
    "sized members": lambda parts: b"".join(
        records.encode_gzip_member(part, 3) for part in parts
    ),
    "one member": lambda parts: gzip.compress(b"".join(parts)),
}


def build_expected_listing(pages, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page_id, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )


def read_without_spark(path, columns, filters=(), **options):
    reader = WarcReader(StructType.fromDDL(columns), {"path": str(path), **options})
    assert not reader.pushFilters(list(filters))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


class CountingFile(io.BytesIO):
    n_read = 0

    def readinto(self, buffer):
        self.n_read += (n := super().readinto(buffer))
        return n


def test_query_lists_all_pages_from_background_thread(spark, medium_dir):
    expected = build_expected_listing(
        read_table_rows(medium_dir, "pages", "page_id", "html")
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: queries.archived_pages(spark, medium_dir).drop("url").toArrow()
        )
    assert_rows(future.result(), expected)


@pytest.mark.parametrize(("min_revisit_bytes", "gzip_level"), [(0, 3), (4, 0)])
def test_edge_case_pages_round_trip(
    spark, many_tasks, tmp_path, min_revisit_bytes, gzip_level
):
    htmls = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"] * 2 + [
        "a hot page"
    ] * 40
    pages = [
        *enumerate(htmls, start=-2),
        (None, "one"),
        (None, "no id"),
        (90, "twice"),
        (90, "twice"),
    ]
    urls = [None, "http://example.com/é\r\nWARC-Type: forged"]
    rows = [(page_id, urls[n % 2], html) for n, (page_id, html) in enumerate(pages)]
    pages_df = with_conflicting_columns(create_small_table(spark, rows, PAGE_SCHEMA))
    archive_pages(
        pages_df,
        str(tmp_path),
        min_revisit_bytes,
        gzip_level=gzip_level,
        file_bytes=2000,
    )
    assert_rows(
        list_archived_pages(spark, str(tmp_path)).drop("url"),
        build_expected_listing(pages, min_revisit_bytes),
    )

    stored = read_without_spark(
        tmp_path,
        "page_id bigint, warc_record_id string, warc_refers_to string, payload binary",
    )
    payloads = {record_id: payload for _, record_id, _, payload in stored}
    restored = {
        (page_id, payloads[refers_to or record_id].decode())
        for page_id, record_id, refers_to, _ in stored
    }
    assert restored == {(page_id, html or "") for page_id, html in pages}
    assert not any(payload for _, _, refers_to, payload in stored if refers_to)
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.glob("*.gz")
    )


@pytest.mark.parametrize("packing", COMPRESSION_VARIANTS)
def test_reads_selected_records_for_each_compression_variant(packing):
    blocks = [
        random.Random(n).randbytes(size)
        for n, size in enumerate([0, 1, 900, 1000, 1024, 300_000, 5, 0, 70_000])
    ]
    content = COMPRESSION_VARIANTS[packing](
        [records.encode_record({"N": n}, block) for n, block in enumerate(blocks)]
    )
    for selected in ({0, 2, 4, 6, 8}, {1, 3, 5, 7}, set()):
        file = CountingFile(content)
        actual = records.read_records(
            io.BufferedReader(file, 1024),
            lambda h: int(h["n"]) in selected,
            with_blocks=True,
        )
        assert [record.block for record in actual] == [
            blocks[n] for n in sorted(selected)
        ]
    assert (file.n_read < len(content) / 2) == (packing in ("plain", "sized members"))


@pytest.mark.parametrize("packing", COMPRESSION_VARIANTS)
@pytest.mark.parametrize("columns", ["n bigint", "n bigint, payload binary"])
def test_truncated_file_raises_unless_skip_damaged_is_set(
    spark, tmp_path, packing, columns
):
    content = COMPRESSION_VARIANTS[packing](
        [
            records.encode_record({"N": n}, random.Random(n).randbytes(9000))
            for n in range(3)
        ]
    )
    (tmp_path / "cut.warc").write_bytes(content[:-3000])
    with pytest.raises(records.WarcError, match="cut.warc"):
        read_without_spark(tmp_path, columns)
    assert [
        row[0] for row in read_without_spark(tmp_path, columns, skip_damaged="true")
    ] == [0, 1]


def test_reads_third_party_folded_headers_and_encoded_bodies(spark, tmp_path):
    compressed = gzip.compress(b"<p>hello</p>")
    body = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:5], compressed[5:], b"")
    )
    http_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    warcinfo = b"WARC/1.0\r\nwarc-type:warcinfo\r\nNote: two\r\n\tlines\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(
        warcinfo + records.encode_record(HTTP_RESPONSE_HEADERS, http_headers + body)
    )
    rows = read_without_spark(
        tmp_path / "a.warc",
        "offset bigint, warc_type string, note string, payload binary",
    )
    assert rows == [
        (0, "warcinfo", "two lines", b"hi"),
        (len(warcinfo), "response", None, b"<p>hello</p>"),
    ]


def test_verifies_digests_only_for_selected_records(spark, tmp_path):
    # The first record has a fake, deliberately incorrect digest.
    corrupt = records.encode_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": "sha1:" + "A" * 32}, b"changed"
    )
    (tmp_path / "a.warc").write_bytes(
        corrupt + records.encode_record({"WARC-Type": "metadata"}, b"fine")
    )
    filters = [ds.EqualTo(("warc_type",), "metadata")]
    columns = "warc_type string, payload binary"
    assert read_without_spark(tmp_path, columns, filters, verify_digests="true") == [
        ("metadata", b"fine")
    ]
    with pytest.raises(records.WarcError, match="digest"):
        read_without_spark(tmp_path, columns, verify_digests="true")


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    warc_types = ("request", "response", "metadata")
    targets = [
        {"WARC-Target-URI": f"http://{n}.org"} if n % 4 else {} for n in range(24)
    ]
    headers = [
        {"WARC-Type": warc_types[n % 3], **target} for n, target in enumerate(targets)
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            records.encode_record(header, b"x" * n) for n, header in enumerate(headers)
        )
    )
    read_archive = partial(
        read_warc, spark, str(tmp_path), f"{HEADER_COLUMNS}, payload binary"
    )
    archive_df = read_archive()
    reference_df = spark.createDataFrame(archive_df.toArrow())
    conditions = (
        "warc_type IN ('response', 'request') AND content_length > 5 AND warc_target_uri LIKE 'http://1%'",
        "warc_target_uri != 'http://1.org' AND length(payload) < 9",
        "warc_target_uri IS NULL",
        "warc_type = 'metadata' OR content_length = 0",
    )
    for condition in conditions:
        assert_same_table(read_archive(where=condition), reference_df.filter(condition))
    requests, responses = (
        archive_df.filter(f"warc_type = '{warc_type}'") for warc_type in warc_types[:2]
    )
    assert_same_table(
        requests.union(responses), reference_df.filter("warc_type != 'metadata'")
    )
    assert "Filter (" not in get_physical_plan(
        read_archive(where=conditions[0])
    ) and "Filter (" in get_physical_plan(responses)


def test_assigns_files_to_partitions_by_size(tmp_path):
    sizes = {
        "a.warc": 90,
        "b.warc.gz": 50,
        "c.warc": 40,
        "d.warc": 10,
        ".e.warc": 10,
        "notes.txt": 10,
    }
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(b"x" * size)
    partitions = WarcReader(
        StructType(), {"path": str(tmp_path), "partition_bytes": "100"}
    ).partitions()
    assert [
        [path.rpartition("/")[2][0] for path in part.paths] for part in partitions
    ] == [["a"], ["b", "c", "d"]]


def test_ignores_files_from_uncommitted_task_attempts(spark, tmp_path):
    batches = (
        create_small_table(
            spark, [("resource", b"once")], "warc_type string, payload binary"
        )
        .toArrow()
        .to_batches()
    )
    writer = WarcWriter({"path": str(tmp_path)})
    _ = writer.write(iter(batches))
    second_attempt = writer.write(iter(batches))
    assert read_without_spark(tmp_path, "payload binary") == []
    writer.commit([second_attempt])
    assert read_without_spark(tmp_path, "payload binary") == [(b"once",)]


def test_body_exceeding_decompression_limit_stays_compressed():
    body = gzip.compress(bytes(100_000))
    headers = {"content-encoding": "gzip"}
    assert records.decode_body(body, headers, max_inflated_bytes=100_000) == bytes(
        100_000
    )
    assert records.decode_body(body, headers, max_inflated_bytes=99_999) == body
    # A deliberately truncated body is also returned unchanged.
    assert records.decode_body(body[:-10], headers) == body[:-10]
