"""WARC archives: writing pages as records, and reading records back in parallel.

A large archive is read by many tasks, each of which starts at any byte. The
magic line that opens a record may also stand inside a payload, so finding it
proves nothing. Every occurrence is a candidate: from its header follows where
its successor must start. Only candidates that the chain of successors reaches
from the start of the file are records.

Neighbouring candidates mostly continue each other, so the chain is first
contracted to unbroken runs. Pointer jumping over the runs then doubles its
reach every round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.workspace import Workspace, join_small
from quarry.sources.tables import read_table

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"

# Shorter payloads are stored again instead of being referred to.
MIN_SHARED_BYTES = 100


def _line(name: str, value: Column) -> Column:
    """A header line, left out if the value is NULL. Line breaks become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), "[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, folder: str, work: Workspace, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record for each page into WARC files under ``folder``.

    Of equal payloads with at least MIN_SHARED_BYTES bytes, that with the
    smallest id is written as a response; the others become revisit records,
    which refer to it and hold no payload. A NULL payload is empty.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(payload_col, F.lit("")).alias("payload"))
    digest = F.sha2(F.col("payload").cast("binary"), 256)
    digests = work.save("digests", pages.select("id", digest.alias("digest"), F.octet_length("payload").alias("bytes")))
    firsts = digests.filter(F.col("bytes") >= MIN_SHARED_BYTES).groupBy("digest").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest", "first")
    revisits = work.save("revisits", digests.join(firsts, "digest").filter("not id <=> first").select("id", "digest", "first").distinct())
    records = join_small(pages.withColumn("digest", digest), revisits, ["id", "digest"], "left")
    again = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(END))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("payload")))
    name = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    header = F.concat(
        F.lit(MAGIC), _line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", F.coalesce(name(F.col("id")), F.lit("<urn:page:>"))), _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Refers-To", name(F.col("first"))), _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), _line("Content-Length", F.octet_length("block")), F.lit("\r\n"))
    records.withColumn("block", block).select(F.concat(header, F.col("block")).alias("value")).write.option("lineSep", END).text(folder)


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    """What stands between occurrences of the magic line, with its file and an
    increasing number. Another scan may cut files at other places and so give
    other numbers; offsets in the file stay the same."""
    text = spark.read.option("lineSep", MAGIC).text(folder)
    return text.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("number"), "value")


def _offset(length: Column) -> Column:
    """Where the magic line before each segment starts in its file."""
    before = Window.partitionBy("file").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(length.cast("long") + len(MAGIC)).over(before), F.lit(0)) - len(MAGIC)


def _parsed(rows: DataFrame) -> DataFrame:
    """Read the record that ``value`` starts with: ``declared`` is its length in
    bytes after the magic line, or NULL if ``value`` starts with no header."""
    head = F.substring_index("value", END, 1)
    rows = rows.withColumn("head", F.when(F.instr("value", END) > 0, head))
    field = lambda pattern: F.nullif(F.regexp_extract("head", pattern, 1), F.lit(""))
    rows = rows.withColumns({
        "content": field(r"(?i)(?:^|\r\n)Content-Length: *([0-9]{1,18})(?:\r\n|$)").cast("long"),
        "block": F.expr("substring(value, char_length(head) + 5)")})
    http = F.substring_index("block", END, 1)
    payload = F.expr("substring(block, char_length(http) + 5, char_length(block) - char_length(http) - 8)")
    revisit = F.col("record_type") == "revisit"
    return rows.withColumns({
        "declared": F.octet_length("head") + 8 + F.col("content"), "http": http,
        "record_type": field(r"(?:^|\r\n)WARC-Type: *([a-z]+)"),
        "page_id": field(r"WARC-Record-ID: *<urn:page:(-?[0-9]+)>").cast("long"),
        "refers_to": field(r"WARC-Refers-To: *<urn:page:(-?[0-9]+)>").cast("long")}).withColumns({
            "payload_bytes": F.when(revisit, F.regexp_extract("http", r"Content-Length: *([0-9]+)", 1).try_cast("long")).otherwise(
                F.octet_length(payload).cast("long")),
            "payload_digest": F.when(revisit, field(r"WARC-Payload-Digest: *sha256:([0-9a-f]{64})")).otherwise(
                F.sha2(payload.cast("binary"), 256))})


_RECORD = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def read_archives(spark: SparkSession, folder: str, work: Workspace) -> DataFrame:
    """One row per record of the WARC files in ``folder``: ``page_id``,
    ``payload_bytes``, ``payload_digest`` (both of the full payload, also for
    revisits), ``record_type`` and ``refers_to``. Bytes that no chain from the
    start of a file reaches are no records."""
    scanned = _parsed(_segments(spark, folder))
    candidates = scanned.select("file", "number", F.octet_length("value").cast("long").alias("length"), "declared", *_RECORD)
    in_file = Window.partitionBy("file").orderBy("number")
    chained = candidates.withColumn("start", _offset(F.col("length"))).withColumn(
        "successor", F.col("start") + len(MAGIC) + F.col("declared")).withColumn(
        "breaks", F.when(F.lag("successor").over(in_file) == F.col("start"), 0).otherwise(1)).withColumn(
        "run", F.sum("breaks").over(in_file.rowsBetween(Window.unboundedPreceding, 0)))
    chained = work.save("candidates", chained)
    reached = _reachable(chained, work)
    records = chained.join(F.broadcast(reached) if reached.count() <= 1_000_000 else reached, ["file", "run"]).filter(
        "start >= entry and declared is not null")
    whole = records.filter("declared = length")
    cut = work.save("cut", records.filter("declared <> length").select("file", "start", "successor"))
    if cut.isEmpty():
        return whole.select(*_RECORD)
    return whole.select(*_RECORD).union(_assembled(spark, folder, chained, cut, work))


def _reachable(chained: DataFrame, work: Workspace) -> DataFrame:
    """(file, run, entry): runs that the chain from the file's start enters, and
    the offset where it does."""
    reached = work.save("reached", chained.filter("start = 0").select("file", "run", F.col("start").alias("entry")))
    ends = chained.groupBy("file", "run").agg(F.max_by("successor", "start").alias("start"))
    jumps = work.save("jumps", ends.filter("start is not null").join(
        chained.select("file", "start", F.col("run").alias("next")), ["file", "start"]).select(
        "file", "run", "next", F.col("start").alias("entry")))
    while not jumps.isEmpty():
        further = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("next").alias("run"), "entry")
        reached = work.save("reached", reached.union(further).distinct())
        second = jumps.select("file", F.col("run").alias("next"), F.col("next").alias("after"), F.col("entry").alias("later"))
        jumps = work.save("jumps", jumps.join(second, ["file", "next"]).select(
            "file", "run", F.col("after").alias("next"), F.col("later").alias("entry")))
    return reached


def _assembled(spark: SparkSession, folder: str, chained: DataFrame, cut: DataFrame, work: Workspace) -> DataFrame:
    """Records whose payload holds the magic line: join their segments again.
    Segments are found by their offsets, which are counted anew in this scan."""
    parts = work.save("parts", chained.select("file", F.col("start").alias("at")).join(cut, "file").filter(
        "at >= start and at < successor").select("file", "at", "start"))
    placed = join_small(_segments(spark, folder), work.save("cut_files", cut.select("file").distinct()), ["file"], "left_semi").withColumn(
        "at", _offset(F.octet_length("value")))
    joined = join_small(placed, parts, ["file", "at"], "inner").groupBy("file", "start").agg(
        F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
    return _parsed(joined.select(F.array_join(F.col("parts.value"), MAGIC).alias("value"))).select(*_RECORD)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files in the shared folder,
    read them back, and return what the records say."""
    work = Workspace(pages.sparkSession, "warc")
    folder = f"{work.folder}/archives"
    write_archives(pages, folder, work)
    return read_archives(pages.sparkSession, folder, work)


def run(spark: SparkSession, root: str) -> DataFrame:
    """Archive the ``pages`` table and read it back."""
    return archive_pages(read_table(spark, root, "pages"))
