"""Web archives in WARC format: pages written as records, and records read back.

A record announces its length, and the next record begins where it ends.  A reader that starts in
the middle of a large file sees only the magic word ``WARC/1.`` at the start of lines, and a page
may hold such lines as well.  Archives are therefore read in three steps:

1. Tasks read byte ranges of the files, cut them at each magic word, and note where the record that
   begins there would end.
2. Places whose successor is the very next one form segments.  Pointers between segments are
   followed from the start of each file, over twice as many segments each time.  Places that are
   never reached lie inside a payload.
3. Texts that were cut inside a payload are put together again; all others are used as they are.

Only positions and lengths are shuffled, besides the texts that were cut.  Of records with equal
payloads the one with the least key holds the payload, and the others only refer to it.

Defined results: a null page counts as empty; a null key is written as an empty one and read back as
null; rows that repeat the least key of a payload all hold it; other columns are ignored; an empty
table gives archives without records.  What follows a record with a wrong length cannot be found
and is left out, as is a file that does not begin with a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trustgraph.llm.frames import saved
from trustgraph.session import new_work_dir
from trustgraph.sources.text_io import read_numbered_lines

#: Smaller payloads are always stored.
MIN_SHARED_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Number of magic words whose positions one task adds up.
CHUNK = 100_000

_MAGIC = "WARC/1."
_END = "\r\n\r\n"


def _header(*fields: tuple[str, Column]) -> Column:
    """Lines ``Name: value``; fields whose value is null are left out."""
    return F.concat_ws("\r\n", *(F.concat(F.lit(f"{name}: "), value) for name, value in fields))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url",
                   html: str = "html", min_shared_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write one record per page to WARC files in the new folder ``path``.

    The record of a page is named ``<urn:page:KEY>``.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"), F.col(key).alias("key"),
        F.regexp_replace(F.col(url), r"[\x00-\x20\x7F]", "+").alias("url"), payload.alias("payload"),
        F.octet_length(payload).alias("size"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    shared = (rows.where(F.col("size") >= min_shared_bytes).groupBy("digest")
              .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = rows.join(saved(shared, "shared-payloads"), "digest", "left")
    revisit = F.coalesce((F.col("size") >= min_shared_bytes) & ~F.col("key").eqNullSafe(F.col("first"))
                         & F.col("first").isNotNull(), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit(_END), F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(F.lit("WARC/1.1\r\n"), _header(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("name"), F.lit(">"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                    "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">")))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length("http").cast("string"))), F.lit(_END), F.col("http"))
    # Two line ends close a record, so they are what separates the lines of this text file.
    rows.withColumn("http", http).select(record).write.option("lineSep", _END).text(path)


def _head(text: Column) -> Column:
    """The header of the record.  If a magic word follows it at once, its last line feed is cut off."""
    return F.substring_index(text, _END[:-1], 1)


def _field(head: Column, name: str) -> Column:
    """The value of a header line, null if there is none."""
    return F.nullif(F.regexp_extract(head, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives, cut before every magic word at the start of a line: ``file_path, nr, text``.

    ``text`` follows the magic word; it is null if a file does not begin with one.
    """
    lines = read_numbered_lines(spark, path, separator=f"\n{_MAGIC}", file="file_path")
    text = (F.when(F.col("line_no") > 1, F.col("value"))
            .when(F.startswith("value", F.lit(_MAGIC)), F.substring("value", len(_MAGIC) + 1, 2**31 - 1)))
    return lines.select("file_path", F.col("line_no").alias("nr"), text.alias("text"))


def _positions(pieces: DataFrame) -> DataFrame:
    """Where the record of each piece begins, and where its successor would begin.

    ``segment`` is the beginning of the first of a row of pieces that lead to each other.  Positions
    are those behind the magic word.
    """
    head = _head(F.col("text"))
    sizes = saved(pieces.select(
        "file_path", "nr", F.floor(F.col("nr") / CHUNK).alias("chunk"),
        F.octet_length("text").cast("long").alias("size"),
        (F.octet_length(head) + len(_END) + _field(head, "Content-Length").try_cast("long")).alias("needed")),
        "archive-pieces")
    step = F.col("size") + len(_MAGIC) + 1
    chunks = sizes.groupBy("file_path", "chunk").agg(F.sum(step).alias("step"))
    earlier = Window.partitionBy("file_path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("file_path", "chunk", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("skip"))
    in_chunk = Window.partitionBy("file_path", "chunk").orderBy("nr")
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    placed = (sizes.join(chunks, ["file_path", "chunk"])
              .withColumn("begin", F.col("skip") + F.coalesce(F.sum(step).over(before), F.lit(0)) + len(_MAGIC))
              .withColumn("next", F.col("begin") + F.col("needed") + len(_END) + len(_MAGIC)))
    linked = F.lag("next").over(in_chunk).eqNullSafe(F.col("begin"))
    return placed.select(
        "file_path", "nr", "chunk", "begin", "next", (F.col("size") >= F.col("needed")).alias("whole"),
        F.last(F.when(~linked, F.col("begin")), ignorenulls=True).over(in_chunk).alias("segment"))


def _reached_segments(places: DataFrame) -> DataFrame:
    """The segments that the first record of each file leads to, and where each is entered."""
    ends = places.groupBy("file_path", "segment").agg(F.max_by("next", "begin").alias("begin"))
    jumps = saved(ends.join(places.select("file_path", "begin", F.col("segment").alias("to")),
                            ["file_path", "begin"])
                  .select("file_path", "segment", "to", F.col("begin").alias("entry")), "archive-jumps")
    reached = saved(places.where("nr = 1 and next is not null")
                    .select("file_path", "segment", F.col("begin").alias("entry")), "archive-reached")
    while True:
        ahead = saved(reached.drop("entry").join(jumps, ["file_path", "segment"])
                      .select("file_path", F.col("to").alias("segment"), "entry"), "archive-reached")
        if ahead.isEmpty():
            return reached
        reached = reached.union(ahead)
        further = jumps.select("file_path", F.col("segment").alias("to"), F.col("to").alias("far"),
                               F.col("entry").alias("far_entry"))
        jumps = saved(jumps.join(further, ["file_path", "to"])
                      .select("file_path", "segment", F.col("far").alias("to"), F.col("far_entry").alias("entry")),
                      "archive-jumps")


def _cut_records(places: DataFrame) -> DataFrame:
    """``file_path, nr, owner``: pieces that are not one whole record, and the record each is part of.

    ``owner`` is the number of that record's first piece, null for pieces of no record.
    """
    true = F.coalesce(F.col("begin") >= F.col("entry"), F.lit(False)) & F.col("next").isNotNull()
    known = places.join(_reached_segments(places), ["file_path", "segment"], "left").withColumn("true", true)
    record = F.when(F.col("true"), F.struct("nr", "next", "whole"))
    chunks = known.groupBy("file_path", "chunk").agg(F.max(record).alias("last"))
    earlier = Window.partitionBy("file_path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("file_path", "chunk", F.max("last").over(earlier).alias("carried"))
    so_far = Window.partitionBy("file_path", "chunk").orderBy("nr")
    owner = F.coalesce(F.max(record).over(so_far), F.col("carried"))
    return (known.join(chunks, ["file_path", "chunk"]).withColumn("owner", owner)
            .where(~(F.col("true") & F.col("whole")))
            .select("file_path", "nr", F.when(~F.col("owner.whole") & (F.col("begin") < F.col("owner.next")),
                                              F.col("owner.nr")).alias("owner")))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files under ``path``, with the fields of their headers.

    ``http`` holds the HTTP header of a record that has one and ``payload`` the bytes after it.
    Files may be of any size; compressed ones are read by one task each.
    """
    pieces = _pieces(spark, path)
    cut = saved(_cut_records(_positions(pieces)), "archive-cut-records")
    texts = pieces
    if not cut.isEmpty():
        whole = pieces.join(cut, ["file_path", "nr"], "left_anti")
        parts = F.transform(F.sort_array(F.collect_list(F.struct("nr", "text"))), lambda part: part["text"])
        joined = (pieces.join(cut.where("owner is not null"), ["file_path", "nr"])
                  .groupBy("file_path", F.col("owner").alias("nr"))
                  .agg(F.array_join(parts, f"\n{_MAGIC}").alias("text")))
        texts = whole.unionByName(joined)
    texts = texts.select("file_path", "text", _head(F.col("text")).alias("head")).withColumn(
        "block", F.substring(F.col("text").cast("binary"), F.octet_length("head") + len(_END) + 1,
                             _field(F.col("head"), "Content-Length").cast("int")))
    is_http = F.startswith(_field(F.col("head"), "Content-Type"), F.lit("application/http"))
    http = F.when(is_http, F.substring_index(F.col("block").cast("string"), _END, 1))
    return texts.withColumn("http", http).select(
        "file_path", *(_field(F.col("head"), name).alias(column) for name, column in (
            ("WARC-Type", "record_type"), ("WARC-Record-ID", "record_id"), ("WARC-Target-URI", "target_uri"),
            ("WARC-Refers-To", "refers_to"), ("WARC-Payload-Digest", "payload_digest"))), "http",
        F.when(F.col("http").isNull(), F.col("block")).otherwise(
            F.substring(F.col("block"), F.octet_length("http") + len(_END) + 1, 2**31 - 1)).alias("payload"))


def archive_index(records: DataFrame) -> DataFrame:
    """One row per archived page: size and checksum of its payload, and which record holds it.

    Both are taken from the payload itself where the record holds it.
    """
    def page(record: str) -> Column:
        return F.regexp_extract(record, "^<urn:page:(.*)>$", 1).try_cast("long")

    stored = F.col("record_type") == "response"
    announced = F.regexp_extract("http", r"(?i)\r\nContent-Length:[ \t]*([0-9]+)", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(announced).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(
            F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, read the archives back, and report what each record holds."""
    path = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{base}/pages.parquet"), path)
    return archive_index(read_archives(spark, path))
