"""Web pages in WARC archives, read back through a verified chain of records.

A record begins with the version line, but a page may hold that line too.  So
every version line is only a candidate: tasks note where its record would end,
which is where the next one must begin, and pointer jumping from the start of
each file keeps the candidates on that chain.  It doubles its stride in each
round, so a file with a million records takes twenty rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwatch.llm.stage import store

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _base32(hexadecimal: Column) -> Column:
    """Base32 of 40 hexadecimal digits: every five of them make four characters."""

    def letter(i: Column) -> Column:
        five = F.conv(F.substr(hexadecimal, F.floor(i / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
        place = F.floor(five / F.pow(F.lit(2), 15 - 5 * (i % 4))).cast("int") % 32
        return F.substr(F.lit(BASE32), place + 1, F.lit(1))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), letter), "")


def write_pages(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0,
    date: str = "2024-01-01T00:00:00Z",
) -> None:
    """Write one record per page to gzip-compressed archives in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest key is stored as a response and the others as revisits of it.
    A null payload is empty, a null address is left out, and rows that repeat
    the smallest key are all responses.  Line breaks in addresses are dropped.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.col(key).cast("string").alias("id"), F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("sha1"),
    )
    firsts = store(rows.groupBy("sha1").agg(F.min("key").alias("first")), "payloads")  # lets the join split hot payloads
    linked = rows.join(firsts, "sha1").withColumn(
        "again", (F.octet_length("payload") >= least_bytes) & F.coalesce(F.col("key") != F.col("first"), F.lit(False))
    )
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"), F.lit(BREAK),
    )
    block = F.concat(http, F.when(F.col("again"), "").otherwise(F.col("payload")))
    address = F.regexp_replace("url", r"[\r\n]", "")
    record = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce("id", F.lit("")), F.lit(f">\r\nWARC-Date: {date}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), address, F.lit("\r\n")), F.lit("")),
        F.when(F.col("again"), F.concat(
            F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(f">\r\nWARC-Profile: {PROFILE}\r\n")
        )).otherwise(""),
        F.lit("WARC-Payload-Digest: sha1:"), _base32(F.col("sha1")),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(BREAK), block,
    )
    linked.select(record.alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def chain(candidates: DataFrame) -> DataFrame:
    """``(file, offset)`` of the candidates that are reached from the start of their file.

    ``candidates`` has ``file``, ``offset`` and ``next``, the offset at which
    the following record must begin.
    """
    now = store(candidates.select("file", "offset", "next", (F.col("offset") == 0).alias("reached")), "jumps")
    count = -1
    while (reached := now.where("reached").count()) != count:
        count = reached
        far = now.select("file", F.col("offset").alias("next"), F.col("next").alias("far"))
        hit = now.where("reached").select("file", F.col("next").alias("offset"), F.lit(True).alias("hit"))
        jumped = now.join(far, ["file", "next"], "left").join(hit, ["file", "offset"], "left")
        now = store(
            jumped.select("file", "offset", F.col("far").alias("next"), F.coalesce("hit", "reached").alias("reached")), "jumps"
        )
    return now.where("reached").select("file", "offset")


def _placed(segments: DataFrame) -> DataFrame:
    """Place of every version line in its file, and where the record after it must end."""
    head = F.substring_index("value", BREAK, 1)
    slim = segments.select(
        "file", "at", F.octet_length("value").alias("size"), F.octet_length(head).alias("head"),
        F.regexp_extract(head, r"(?i)(?:^|\r\n)Content-Length: *(\d{1,15})", 1).alias("block"),
    )
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    # what stands before the first version line of a file has no line of its own
    offset = F.sum(F.col("size") + len(MAGIC)).over(before) - len(MAGIC)
    length = F.when(F.col("block") != "", F.col("block").cast("long"))
    whole = F.col("head") + length + len(MAGIC) + 2 * len(BREAK)
    return slim.withColumn("offset", offset).select("file", "at", "offset", (F.col("offset") + whole).alias("next"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder that ``write_pages`` has filled.

    Columns: ``file`` and ``offset`` (in the uncompressed archive), ``id``,
    ``record_type``, ``refers_to``, ``url``, ``declared_digest`` and ``payload``.
    """
    lines = spark.read.option("lineSep", MAGIC).text(path)
    # one task reads a compressed file from its start, so ``at`` follows the order in the file
    numbered = lines.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"), "value")
    segments = store(numbered, "segments")
    placed = store(_placed(segments), "candidates")
    reached = chain(placed.where("offset IS NOT NULL")).withColumn("real", F.lit(True))
    so_far = Window.partitionBy("file").orderBy("at")
    owned = placed.join(reached, ["file", "offset"], "left").select(
        "file", "at", F.last(F.when(F.col("real"), F.struct("at", "offset")), ignorenulls=True).over(so_far).alias("owner")
    )
    parts = owned.where("owner IS NOT NULL").withColumn("parts", F.count("*").over(Window.partitionBy("file", "owner")))
    texts = segments.join(parts, ["file", "at"])
    whole = texts.where("parts = 1").select("file", "owner", "value")
    pieces = F.array_sort(F.collect_list(F.struct("at", "value")))
    cut = texts.where("parts > 1").groupBy("file", "owner").agg(F.array_join(pieces["value"], MAGIC).alias("value"))
    return _fields(whole.unionByName(cut))


def _fields(records: DataFrame) -> DataFrame:
    def field(name: str, pattern: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}: *{pattern}", 1), F.lit(""))

    def after(text: Column, head: Column) -> Column:
        return F.substr(text, F.length(head) + len(BREAK) + 1)

    split = records.withColumn("head", F.substring_index("value", BREAK, 1)).withColumn("block", after(F.col("value"), F.col("head")))
    body = after(F.col("block"), F.substring_index("block", BREAK, 1))
    return split.select(
        "file", F.col("owner.offset").alias("offset"), field("WARC-Record-ID", "<urn:page:([^>]*)>").alias("id"),
        field("WARC-Type", r"(\w+)").alias("record_type"), field("WARC-Refers-To", "<urn:page:([^>]*)>").alias("refers_to"),
        field("WARC-Target-URI", r"([^\r]*)").alias("url"),
        field("WARC-Payload-Digest", r"sha1:(\w+)").alias("declared_digest"),
        F.substr(body, F.lit(1), F.length(body) - len(BREAK)).alias("payload"),
    )


def payload_facts(records: DataFrame) -> DataFrame:
    """Per record: ``id``, ``record_type``, ``refers_to``, and length and digest of its full payload.

    A revisit takes them from the response it refers to.  A response whose
    payload does not match the digest in its header fails the job.
    """
    digest = _base32(F.sha1(F.col("payload").cast("binary")))
    wrong = F.raise_error(F.concat(F.lit("damaged payload in record "), F.coalesce("id", F.lit("?"))))
    facts = records.select(
        "id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when((F.col("record_type") == "revisit") | (digest == F.col("declared_digest")), digest).otherwise(wrong)
        .alias("payload_digest"),
    )
    facts = store(facts, "payload_facts")
    responses = facts.where("record_type = 'response'")
    sources = responses.select(F.col("id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = facts.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(sources, "refers_to")
    return responses.unionByName(revisits.select(*responses.columns))
