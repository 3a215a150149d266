"""Convert web pages to WARC records, deduplicating identical payloads with revisit records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    create_map,
    length,
    lit,
    lpad,
    nullif,
    regexp_replace,
    sha1,
    sha2,
    substring,
    translate,
    try_element_at,
    when,
)

from gridpanel.llm.corpus import sanitize_text
from gridpanel.llm.groups import (
    broadcast_if_small,
    aggregate_groups,
    lookup_join,
    salted_join,
)
from gridpanel.llm.warc_source import read_warc
from gridpanel.storage.workspace import materialize

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

# The base-32 alphabet of Spark's conv(), and the RFC 4648 Base32 alphabet.
_BASE32_HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _base32(sha1_col: str) -> Column:
    """Convert a column of 40-character hex digests to 32-character Base32."""
    chunks = (
        lpad(conv(substring(sha1_col, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)
    )
    return translate(concat(*chunks), _BASE32_HEX_DIGITS, _BASE32_DIGITS)


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page ID and ``content``, stable across task retries."""
    md5 = F.md5(concat_ws(":", page_id_col, "content"))
    return regexp_replace(
        md5, "(.{8})(.{4}).(...).(...)(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 0, captured_at: datetime | None = None
) -> DataFrame:
    """Build one `write_warc` record per input row (``page_id``, ``url``, ``html``).

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the largest ID
    becomes a response and the others become revisits without a payload. A null html becomes an
    empty payload, a null url becomes ``about:blank``, and a null ID sorts lowest. Rows with the
    same ID and html produce duplicate records. ``captured_at`` defaults to the current time.
    """
    hashed = pages.select(
        col("page_id").cast("long"),
        coalesce(nullif(sanitize_text("url"), lit("")), lit("about:blank")).alias(
            "url"
        ),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumns({"content": sha2("payload", 256), "sha1": sha1("payload")})
    size = length("payload")
    digests = materialize(
        hashed.where(size >= min_revisit_bytes).select("page_id", "content")
    )
    duplicate_groups = aggregate_groups(
        digests, "content", "n > 1", original=F.max("page_id"), n=count("*")
    )
    duplicates = lookup_join(digests, duplicate_groups, "content", "page_id")
    revisits = duplicates.where("NOT page_id <=> original").select(
        _record_id("page_id").alias("record_id"), col("original")
    )
    joined = hashed.withColumn("record_id", _record_id("page_id")).join(
        broadcast_if_small(materialize(revisits.distinct())), "record_id", "left"
    )

    is_revisit = col("original").isNotNull()
    http_header = concat(lit(_HTTP_HEAD), size.cast("string"), lit("\r\n\r\n")).cast(
        "binary"
    )
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    return joined.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        col("url").alias("target_uri"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        concat(lit("sha1:"), _base32("sha1")).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        create_map(
            *(lit(PAGE_ID_FIELD), col("page_id").cast("string")),
            *(lit("WARC-Profile"), when(is_revisit, REVISIT_PROFILE)),
        ).alias("headers"),
        when(is_revisit, http_header)
        .otherwise(concat(http_header, "payload"))
        .alias("block"),
    )


def list_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List every response and revisit in ``folder`` with the size and SHA-1 of its full payload.

    Both are computed from the stored bytes. A revisit takes them from the response it references,
    with that response's page ID in ``refers_to``. They are null if the referenced response is not
    in these archives.
    """
    page_id = try_element_at("headers", lit(PAGE_ID_FIELD.lower())).try_cast("long")
    responses = read_warc(spark, folder).where("record_type = 'response'")
    responses = materialize(
        responses.withColumn("sha1", sha1("payload")).select(
            page_id.alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            _base32("sha1").alias("payload_digest"),
            "record_id",
        )
    )
    revisits = read_warc(spark, folder, payloads=False).where("record_type = 'revisit'")
    revisits = materialize(
        revisits.select(page_id.alias("page_id"), col("refers_to").alias("record_id"))
    )
    originals = responses.withColumnRenamed("page_id", "refers_to").distinct()
    resolved = salted_join(revisits, originals, "record_id", "page_id", "left")
    return (
        responses.withColumn("record_type", lit("response"))
        .unionByName(
            resolved.withColumn("record_type", lit("revisit")), allowMissingColumns=True
        )
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )
