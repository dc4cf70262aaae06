"""WARC archives of pages: writing them, and reading them back along the chain of their records.

An archive is one long run of records, so it can be read in parallel only by looking for the
mark that begins a record, and a page's own text may hold that mark too.  Each task therefore
reports candidates: where a mark stands, and where its record would end by its declared length.
Pointer jumping from the start of the file then finds the candidates on the true chain, in as many
rounds as the chain's length has binary digits, and the others are read as part of the record around them.

Records hold the bytes of an HTTP response.  A page whose payload equals that of a page with a
smaller id is a revisit record, which names that page and has no payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.session import checkpoint_root, scratch_path

MARK = "WARC/1.0\r\n"
#: The profile of revisit records whose payload is that of an earlier record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
GAP = "\r\n\r\n"
CANDIDATES_PER_TASK = 500_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 digest in upper-case base 32: eight groups of five hexadecimal digits, four characters each."""

    def group(digest: Column, i: Column) -> Column:
        bits = F.conv(F.substr(digest, i * 5 + 1, F.lit(5)), 16, 10).cast("int")
        return F.concat(*(F.substr(F.lit(BASE32), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)))

    def text(digest: Column) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: group(digest, i)), "")

    # As an element of an array the digest is computed once, not for every group.
    return F.transform(F.array(F.sha1(data)), text)[0]


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a record per row of ``pages`` (page_id, url, html) to archive files in the new folder ``path``.

    A null page is an empty payload, and a null address or id an empty one.  Other values of ``page_id`` are unique.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", sha1_base32(payload.cast("binary")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = digests.join(first, "digest").where("page_id != refers_to").select("page_id", "refers_to")
    stored = scratch_path(spark, "revisits")
    again.write.parquet(stored)

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + GAP), F.when(revisit, "").otherwise(payload))
    record = F.concat(
        F.lit(f"{MARK}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", ""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), sha1_base32(payload.cast("binary")),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("http").cast("string"),
        F.lit(GAP), F.col("http"),
    )
    joined = pages.select("page_id", "url", "html").join(spark.read.parquet(stored), "page_id", "left")
    joined.withColumn("http", http).select(record).write.option("lineSep", GAP).text(path)


def _field(header: Column, name: str, value: str) -> Column:
    return F.regexp_extract(header, rf"(?i)(?:^|\r\n){name}:[ \t]*{value}", 1)


def _between_marks(spark: SparkSession, path: str) -> DataFrame:
    """What follows each mark (and what comes before the first), with its place among the lines of its file."""
    return spark.read.option("lineSep", MARK).text(path).select(
        F.monotonically_increasing_id().alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value"),
        F.substring_index("value", GAP, 1).alias("header"),
    )


def candidates(lines: DataFrame) -> DataFrame:
    """``file, line, at, end, next``: where each mark stands, where the next one does, and where its record would end."""
    thin = lines.select(
        "line", "file", "block", F.octet_length("value").cast("long").alias("size"),
        (F.octet_length("header") + _field(F.col("header"), "Content-Length", r"(\d{1,15})").try_cast("long")).alias("needs"),
    )
    step = F.col("size") + len(MARK)
    blocks = thin.groupBy("file", "block").agg(F.sum(step).alias("bytes"))
    up_to = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("bytes").over(up_to), F.lit(0)).alias("from"))
    inside = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    placed = thin.withColumn("inside", F.coalesce(F.sum(step).over(inside), F.lit(0))).join(blocks, ["file", "block"])
    at = F.col("from") + F.col("inside") - len(MARK)
    return placed.select(
        "file", "line", at.alias("at"), (at + step).alias("end"), (at + len(MARK) + F.col("needs") + 2 * len(GAP)).alias("next")
    ).where("at >= 0")


def chained(found: DataFrame) -> DataFrame:
    """The ``file, at`` of candidates that are reached from the start of their file, by pointer jumping."""
    # These rows are a few numbers each, so a task takes many.
    tasks = 1 + found.count() // CANDIDATES_PER_TASK
    reached = found.where("at = 0").select("file", "at")
    jumps = found.where("next is not null").select("file", "at", F.col("next").alias("to")).coalesce(tasks).checkpoint()
    while True:
        landed = reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))
        reached = reached.union(landed).coalesce(tasks).checkpoint()
        ahead = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        jumps = jumps.join(ahead, ["file", "to"]).select("file", "at", F.col("beyond").alias("to")).coalesce(tasks).checkpoint()
        if jumps.isEmpty():
            # No chain goes on for another jump, so the last ones made have reached its end.
            return reached.join(found, ["file", "at"], "left_semi")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files in ``path``: ``page_id, record_type, refers_to, digest, payload``.

    ``digest`` is the declared one, ``payload`` the bytes after the HTTP header.  Bytes that the chain
    of records does not reach, as after damage, are left out.
    """
    checkpoint_root(spark)
    lines = _between_marks(spark, path)
    found = candidates(lines).checkpoint()
    chain = chained(found).withColumn("on_chain", F.lit(True))
    marked = found.join(chain, ["file", "at"], "left")
    # Most records are what stands between two marks.  The others hold marks of their own and are put together.
    odd = marked.where("on_chain is null or next is null or next != end")
    around = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    head = F.last(F.when(F.col("on_chain"), F.struct("line", "next")), ignorenulls=True).over(around)
    odd = odd.withColumn("head", head).select("line", F.when(F.col("at") < F.col("head.next"), F.col("head.line")).alias("head"))
    stored = scratch_path(spark, "odd-lines")
    odd.write.parquet(stored)
    odd = spark.read.parquet(stored)
    whole = lines.join(odd, "line", "left_anti").select(F.col("value").cast("binary").alias("record"))
    parts = F.sort_array(F.collect_list(F.struct("line", F.col("value"))))
    joined = lines.join(odd.where("head is not null"), "line").groupBy("head").agg(parts.alias("parts"))
    records = whole.union(joined.select(F.array_join("parts.value", MARK).cast("binary")))
    return _parsed(records)


def _parsed(records: DataFrame) -> DataFrame:
    header = F.substring_index(F.col("record").cast("string"), GAP, 1)
    block = F.substr("record", F.octet_length("header") + 1 + len(GAP), _field(F.col("header"), "Content-Length", r"(\d+)").cast("int"))
    http = F.octet_length(F.substring_index(F.col("block").cast("string"), GAP, 1))
    page = r"<urn:page:(-?\d+)>"
    return records.withColumn("header", header).withColumn("block", block).where("header != ''").select(
        _field(F.col("header"), "WARC-Record-ID", page).try_cast("long").alias("page_id"),
        _field(F.col("header"), "WARC-Type", r"(\w+)").alias("record_type"),
        _field(F.col("header"), "WARC-Refers-To", page).try_cast("long").alias("refers_to"),
        _field(F.col("header"), "WARC-Payload-Digest", r"sha1:(\w+)").alias("digest"),
        F.substr("block", http + 1 + len(GAP)).alias("payload"),
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archives ``pages`` in the shared scratch folder, reads them back, and sums up each page's record.

    The size and digest of a response are taken from the payload that was read, those of a
    revisit from the record it refers to.
    """
    spark = pages.sparkSession
    path, stored = scratch_path(spark, "archive"), scratch_path(spark, "archived-pages")
    write_archive(pages, path)
    read = read_archive(spark, path)
    read.select(
        "page_id", "record_type", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_digest"),
    ).write.parquet(stored)
    found = spark.read.parquet(stored)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    originals = found.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = found.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    return found.where("record_type = 'response'").select(*columns).union(revisits.join(originals, "refers_to").select(*columns))
