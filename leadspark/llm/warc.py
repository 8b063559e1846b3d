"""WARC archives of web pages, with one index in order of URL and time.

Pages are written as WARC 1.1 records, compressed, through Spark's text writer, whose line feed closes each record.
Equal payloads are stored once: the page with the largest id is the response, the others are revisits that refer to
it. Reading parses the archives by the records' own lengths. Each archive gives a run of index entries sorted by URL
key and time; Spark ranges the runs' entries by key, and in every range a loser tree merges the runs, so that the
ranges together list each URL's history in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.session import checkpoint_dir, materialize

ARCHIVE_BYTES = 32 << 20  # payload bytes of an archive, about
RANGE_ENTRIES = 50_000  # index entries that one task merges, about
PAGE = "urn:page:"
ENTRY = ("url_key string, captured string, page_id long, url string, record_type string, refers_to long, "
         "payload_digest string, payload_bytes long, archive string, offset long")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str) -> str:
    """The URL with its host's parts turned round, so that a site's pages sort together."""
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
        return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()
    except ValueError:
        return url.strip().lower()


def by_key(row: tuple) -> tuple:
    """An index entry's place in order: URL key, time and page id, null ids first."""
    return (*row[:2], row[2] is not None, row[2] or 0)


def record(page_id: str | None, url: str | None, captured: str, html: str | None, refers_to: str | None) -> str:
    """One WARC record. A revisit has the response's headers only, and so still tells the payload's length."""
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"{PAGE}{page_id}"
    payload = (html or "").encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = refers_to is not None
    body = http if revisit else http + payload.decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {captured}",
             f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{PAGE}{refers_to}>"]
    size = len(http) if revisit else len(http) + len(payload)
    return "\r\n".join([*lines, "Content-Type: application/http; msgtype=response", f"Content-Length: {size}", "", ""]) + body + "\r\n\r\n"


def records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record of an archive."""
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:head].decode().split("\r\n")[1:])
        end = head + 4 + int(fields["Content-Length"])
        yield at, fields, data[head + 4 : end]
        at = end + 4


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Sorted runs as one sorted sequence, by a loser tree: one comparison a level for each entry."""
    k = len(runs)
    places = [0] * k
    key = lambda run: (0, runs[run][places[run]]) if places[run] < len(runs[run]) else (1,)
    losers = [-1] * k  # losers[0] is the winner of all
    for run in range(k):
        winner, node = run, (run + k) // 2
        while node:
            if losers[node] < 0:
                losers[node], winner = winner, -1
                break
            if key(losers[node]) < key(winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        if winner >= 0:
            losers[0] = winner
    while k and places[losers[0]] < len(runs[losers[0]]):
        winner = losers[0]
        yield runs[winner][places[winner]]
        places[winner] += 1
        node = (winner + k) // 2
        while node:
            if key(losers[node]) < key(winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write ``pages(page_id, url, html, captured)`` as compressed WARC files to the new folder ``path``.

    Payloads of fewer than ``min_bytes`` are always stored. Null pages have an empty payload; ``captured`` is a
    moment in time, null for unknown times (written as 1970). Every row becomes one record, repeated rows too. Pages
    with a null id are stored with their payload, under a record id of their own, and are never referred to.
    """
    html = F.coalesce("html", F.lit(""))
    sizes = materialize(pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("size")))
    stored = sizes.where(F.col("size") >= min_bytes).groupBy("digest", "size").agg(F.max("page_id").alias("response"))
    refers_to = F.when(F.col("response") != F.col("page_id"), F.col("response")).cast("string").alias("refers_to")
    named = sizes.where("page_id is not null").distinct()
    plan = named.join(stored, ["digest", "size"], "left").select(F.col("page_id").alias("_id"), F.col("digest").alias("_of"), refers_to)
    archives = max(1, -(-(sizes.agg(F.sum("size")).first()[0] or 0) // ARCHIVE_BYTES))

    @F.pandas_udf("string")
    def written(ids: pd.Series, urls: pd.Series, times: pd.Series, htmls: pd.Series, refers: pd.Series) -> pd.Series:
        rows = zip(ids, urls, times, htmls, refers)
        return pd.Series([record(i, u, t, h, r)[:-1] for i, u, t, h, r in rows], dtype=object)

    utc = F.to_utc_timestamp(F.coalesce("captured", F.timestamp_seconds(F.lit(0))), F.current_timezone())
    time = F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    # Both sides are dealt by id and payload into as many parts as there are archives, so the pages move only once.
    # Pages without an id are dealt by their URL and time.
    keyed = pages.withColumns({"_key": F.coalesce(F.col("page_id").cast("long"), F.xxhash64("url", "captured")), "_digest": F.sha1(html)})
    same = (F.col("_key") == F.col("_id")) & (F.col("_digest") == F.col("_of")) & F.col("page_id").isNotNull()
    rows = keyed.repartition(int(archives), "_key", "_digest").join(plan.repartition(int(archives), "_id", "_of"), same, "left")
    rows.select(written(F.col("page_id").cast("string"), "url", time, "html", "refers_to")).write.option("compression", "gzip").text(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The archives' records as read from them, in order of URL key, time and page id (columns of ``ENTRY``)."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows = []
                for offset, head, block in records(gzip.decompress(content)):
                    http, payload = block.split(b"\r\n\r\n", 1)
                    number = lambda field, head=head: int(head[field].strip("<>").removeprefix(PAGE)) if PAGE in head[field] else None
                    revisit = head["WARC-Type"] == "revisit"
                    size = int(http.rsplit(b"Content-Length: ", 1)[1]) if revisit else len(payload)
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else base32_sha1(payload)
                    url = head["WARC-Target-URI"]
                    rows.append((url_key(url), head["WARC-Date"], number("WARC-Record-ID"), url, head["WARC-Type"], number("WARC-Refers-To") if revisit else None,
                                 digest, size, name.rsplit("/", 1)[-1], offset))
                yield frame(sorted(rows, key=by_key))

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in ENTRY.split(", ")], dtype=object)  # not floats, where ids are null
        return out.astype({"page_id": "Int64", "refers_to": "Int64"})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list[tuple]] = {}
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            for row in batch.itertuples(index=False, name=None):
                row = tuple(int(v) if i in (2, 5) and v is not None else v for i, v in enumerate(row))
                found.setdefault(row[8], []).append(row)
        ordered = [sorted(run, key=by_key) for run in found.values()]  # a run's parts may arrive in any order
        out = []
        for row in merged([[(*by_key(r), i, r) for i, r in enumerate(run)] for run in ordered]):
            out.append(row[-1])
            if len(out) == 10_000:
                yield frame(out)
                out = []
        yield frame(out)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    entries = materialize(files.mapInPandas(runs, ENTRY))
    ranges = 1 + entries.count() // RANGE_ENTRIES
    ranged = entries.repartitionByRange(ranges, "url_key", "captured", "page_id")
    # As text, ids reach pandas exactly even where some are null.
    return ranged.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")}).mapInPandas(merge, ENTRY)


def archive(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write pages to archives in a new folder beside the session's checkpoints and return the index read from them."""
    path = f"{checkpoint_dir(pages.sparkSession)}/warc/{uuid.uuid4().hex}"
    write_archives(pages, path, min_bytes)
    return read_index(pages.sparkSession, path)
