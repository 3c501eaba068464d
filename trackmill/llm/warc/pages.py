"""Archive a table of web pages as WARC files with deduplicated payloads."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.llm.corpus import row_salt
from trackmill.llm.warc.source import read_warc, write_warc
from trackmill.operators.skew import materialize_sizes
from trackmill.sources.storage import release_scratch_tables

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
DEFAULT_URL = "about:blank"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: dt.datetime | None = None,
    **options,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, passing ``options`` to ``write_warc``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest id is written as a response
    and the rest as revisit records that refer to it. Ids are stored in ``Page-ID`` and ``Refers-To-Page-ID``.

    Null HTML is treated as empty, a null URL defaults to ``about:blank``, and line breaks in URLs are
    percent-encoded. Null ids sort last. Rows that tie for a payload's lowest id are all written as responses.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("sha256"),
    )
    payload_counts = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n_pages"))
    )
    duplicates = materialize_sizes(
        payload_counts.filter("n_pages > 1"), "sha256", "n_pages"
    )
    joined = duplicates.hot.join(
        hashed_pages, duplicates.table, row_salt("page_id"), "left"
    )

    is_revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("first_id")
    )
    url = F.replace(
        F.replace(F.coalesce("url", F.lit(DEFAULT_URL)), F.lit("\r"), F.lit("%0D")),
        F.lit("\n"),
        F.lit("%0A"),
    )
    captured_at_utc = (captured_at or dt.datetime.now()).astimezone(dt.UTC)
    columns = {
        "warc_type": F.when(is_revisit, "revisit").otherwise("response"),
        "warc_record_id": _record_id("page_id"),
        "warc_date": F.lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
        "warc_target_uri": F.make_valid_utf8(url),
        "warc_profile": F.when(is_revisit, REVISIT_PROFILE),
        "warc_refers_to": F.when(is_revisit, _record_id("first_id")),
        "content_type": F.lit("application/http; msgtype=response"),
        "page_id": F.col("page_id"),
        "refers_to_page_id": F.when(is_revisit, F.col("first_id")),
        "http_head": F.format_string(HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
            "binary"
        ),
        "payload": F.col("payload"),
    }
    write_warc(
        joined.select(*(column.alias(name) for name, column in columns.items())),
        output_dir,
        **options,
    )
    release_scratch_tables(duplicates.table)


def list_archived_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List each record's ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url``.

    Response payloads are measured and verified against their digests. Revisit records report the size and digest
    of the payload they refer to. Other record types are filtered out by header.
    """
    schema_ddl = """warc_type string, warc_target_uri string, warc_payload_digest string, page_id bigint,
        refers_to_page_id bigint, http_headers map<string, string>, payload binary"""
    records = read_warc(
        spark,
        archive_dir,
        schema_ddl,
        where="warc_type IN ('response', 'revisit')",
        verify_digests=True,
    )
    content_length = F.col("http_headers")["content-length"].cast("bigint")
    return records.select(
        "page_id",
        F.when(F.col("warc_type") == "revisit", content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.substring_index("warc_payload_digest", ":", -1).alias("payload_digest"),
        F.col("warc_type").alias("record_type"),
        F.col("refers_to_page_id").alias("refers_to"),
        F.col("warc_target_uri").alias("url"),
    )


def _record_id(id_column: str) -> Column:
    """Derive a deterministic UUID from the page id and payload hash, so a revisit can reference its response."""
    digest = F.md5(F.concat_ws(":", F.col(id_column).cast("string"), F.hex("sha256")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )
