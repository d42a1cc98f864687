"""Write pages to WARC archives and read such archives back.

A reader that looks for the version line at which records begin also finds it
inside payloads. Each such place is therefore only a candidate, with the
offset at which its record would end. Starting from the beginning of each
file, pointer jumping follows these offsets in steps that double in length;
what it never reaches lies inside a payload.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.workspace import new_run_dir, workspace_root

VERSION_LINE = "WARC/1.1\r\n"
_GAP = "\r\n\r\n"
#: Records per file.
FILE_RECORDS = 4096
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LENGTH = re.compile(r"^Content-Length: (\d{1,15})$", re.M)


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in base 32, as archives write it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> None:
    """Write one record per page, with its ``html`` as payload, to gzipped archives in ``folder``.

    Of pages with the same payload, the one with the largest ``page_id`` is
    written whole; the others become revisit records that refer to it. Payloads
    under ``least_revisit_bytes`` are always written whole. A null page is
    empty, a null URL is left out, and line breaks in a URL are percent-encoded.
    """
    page = pages.select("page_id", F.col("url").alias("uri"), F.coalesce("html", F.lit("")).alias("payload"))
    keyed = page.withColumn("same", F.sha2("payload", 256))
    first = keyed.groupBy("same").agg(F.max("page_id").alias("first_id"))
    joined = keyed.join(first, "same")
    size = F.octet_length("payload")
    revisit = (size >= least_revisit_bytes) & (F.col("page_id") < F.col("first_id"))
    uri = F.replace(F.replace("uri", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(VERSION_LINE),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(_field("WARC-Target-URI", uri), F.lit("")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), payload_digest(F.col("payload")))),
        F.when(revisit, F.concat(_field("WARC-Profile", F.lit(_PROFILE)), _field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">"))))).otherwise(""),
        _field("Content-Type", F.lit("text/html; charset=utf-8")),
        F.lit("Content-Length: "),
        F.when(revisit, "0").otherwise(size.cast("string")),
        F.lit(_GAP),
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    # The writer ends every line with the two empty lines that end a record.
    joined.select(record.alias("value")).write.options(lineSep=_GAP, compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(folder)


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every place with a version line: file, offset, where its record would end, and the text up to the next such place."""

    def locate(batches):
        file, at = None, 0
        for batch in batches:
            rows = []
            for path, text in zip(batch["file"].to_pylist(), batch["value"].to_pylist()):
                if path != file:  # what comes before a file's first version line
                    file, at = path, len(text.encode())
                    continue
                head, _, _ = text.partition(_GAP)
                length = _LENGTH.search(head.replace("\r\n", "\n"))
                start = at + len(VERSION_LINE)
                end = start + len(head.encode()) + 2 * len(_GAP) + int(length[1]) if length else None
                rows.append((path, at, end, text))
                at = start + len(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types)], names=names)

    names, types = ["file", "at", "end", "text"], [pa.string(), pa.int64(), pa.int64(), pa.string()]
    lines = spark.read.option("lineSep", VERSION_LINE).text(folder).select("value", F.col("_metadata.file_path").alias("file"))
    return lines.mapInArrow(locate, "file string, at long, end long, text string")


def reachable(at: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of one file's candidates a chain of records from the file's start leads to.

    ``at`` is sorted; ``end`` is -1 where no length is known. Each round
    doubles the length of the jumps and thereby the number of records reached.
    """
    nowhere = len(at)
    jump = np.append(np.searchsorted(at, end), nowhere)
    lands = np.append(at, -2)[jump[:-1]] == end
    jump[:-1][~lands] = nowhere
    reached, before = np.append(at == 0, False), -1
    while (count := int(reached[:-1].sum())) > before:
        reached[jump[reached]] = True
        jump, before = jump[jump], count
    return reached[:-1]


def _cut_records(places: DataFrame) -> DataFrame:
    """The candidates of records that a version line in their payload cuts, with their record's offset as ``first``.

    A file's offsets go to one task, as the whole file did when it was read.
    Candidates before a file's first real record get -1.
    """

    def own(file: pd.DataFrame) -> pd.DataFrame:
        file = file.sort_values("at", ignore_index=True)
        at = file["at"].to_numpy()
        real = reachable(at, file["end"].fillna(-1).to_numpy(dtype="int64"))
        # Every candidate belongs to the last real record at or before it.
        file["first"] = np.maximum.accumulate(np.where(real, at, -1))
        several = file.groupby("first")["at"].transform("size") > 1
        return file.loc[several | (file["first"] < 0), ["file", "at", "first"]]

    return places.groupBy("file").applyInPandas(own, "file string, at long, first long")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: ``header`` and ``payload`` text of each.

    Candidates that no chain of records reaches are part of the payload in
    which they lie. What comes before a file's first record is left out.
    """
    found = _candidates(spark, folder)
    work = new_run_dir(spark, "web-archives")
    _cut_records(found.drop("text")).write.parquet(f"{work}/cut")
    # Few records are cut; all others are whole as found.
    cut = spark.read.parquet(f"{work}/cut")
    texts = F.sort_array(F.collect_list(F.struct("at", "text")))
    mended = found.join(cut.where("first >= 0"), ["file", "at"]).groupBy("file", "first").agg(texts.alias("texts"))
    joined = F.array_join(F.transform("texts", lambda x: x["text"]), VERSION_LINE)
    whole = found.join(cut, ["file", "at"], "left_anti").select("text").unionByName(mended.select(joined.alias("text")))
    header = F.substring_index("text", _GAP, 1)
    gap = len(_GAP)
    body = F.substring(F.col("text"), F.length("header") + gap + 1, F.length("text") - F.length("header") - 2 * gap)
    return whole.withColumn("header", header).select("header", body.alias("payload"))


def _header_value(name: str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract("header", f"(?m)^{name}: {pattern}\r?$", 1), F.lit(""))


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digest of each archived page's payload; a revisit's are those of the page it refers to."""
    records = read_archives(spark, folder).select(
        _header_value("WARC-Record-ID", "<urn:page:(-?\\d+)>").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
        _header_value("WARC-Type", "(\\w+)").alias("record_type"),
        _header_value("WARC-Refers-To", "<urn:page:(-?\\d+)>").cast("long").alias("refers_to"),
    )
    workspace_root(spark)
    records = records.checkpoint()
    responses = records.where("record_type = 'response'")
    originals = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(originals, "refers_to")
    return responses.unionByName(revisits)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and report on the records read back."""
    folder = f"{new_run_dir(spark, 'web-archives')}/archives"
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return page_records(spark, folder)
