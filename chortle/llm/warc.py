"""Web archives: WARC files written and read by Spark, and their merged capture index.

Records end in two empty lines, so Spark's text writer, told to separate rows
that way, writes valid WARC files to any store it knows, with its usual commit
protocol.  Equal payloads are stored once: the page with the smallest id keeps
the response, the others revisit it.

Reading a file back yields its index lines as one sorted run.  Runs are cut at
common borders, and each range of the key space merges its pieces of all runs
with a loser tree, which gives capture histories in global order of URL key and
time.
"""

from __future__ import annotations

import base64
import hashlib
import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chortle.session import broadcast_if_small, work_dir
from chortle.sources.tables import read_table

FILE_BYTES = 32_000_000
# Revisits that are sent to every task instead of joined by a shuffle.
BROADCAST_REVISITS = 500_000
CAPTURES_PER_RANGE = 50_000
# First second of the capture dates given to pages that bring none.
CRAWL_START = 1_704_067_200

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_ENTRY = "url_key string, captured string, page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, url string, file string, offset long"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column: four characters from every five hex digits."""
    digest = F.sha1(payload)
    groups = F.transform(F.sequence(F.lit(0), F.lit(7)),
                         lambda g: F.conv(F.substring(digest, g * 5 + 1, F.lit(5)), 16, 10).cast("int"))
    letter = lambda n, shift: F.substring(F.lit(_BASE32), F.shiftright(n, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1))
    return F.array_join(F.transform(groups, lambda n: F.concat(*(letter(n, s) for s in (15, 10, 5, 0)))), "")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files of about ``FILE_BYTES`` to a new ``folder``.

    Null html is an empty payload and a null url leaves its field out.  Line
    breaks in a url become %0D and %0A.  Rows that share the smallest id of a
    payload are all responses; a row without an id is one too if no equal payload
    has an id.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    slim = pages.select("page_id", base32_sha1(payload).alias("payload_digest"), F.length(payload).alias("size"))
    total = slim.agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes")).first()
    copies = (
        slim.groupBy("payload_digest", "size").agg(F.count(F.lit(1)).alias("n"), F.min("page_id").alias("response"))
        .where("n > 1 AND response IS NOT NULL").select(F.col("payload_digest").alias("of"), "response").checkpoint()
    )
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), base32_sha1(payload).alias("payload_digest"),
                        F.length(payload).alias("size"))
    rows = rows.join(broadcast_if_small(copies, BROADCAST_REVISITS), F.col("payload_digest") == F.col("of"), "left")
    revisit = F.col("response").isNotNull() & ~F.col("response").eqNullSafe(F.col("page_id"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    field = lambda label, value: F.concat(F.lit(f"{label}: "), value, F.lit("\r\n"))
    date = F.timestamp_seconds(F.lit(CRAWL_START) + F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(300_000_000)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    safe_url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit("WARC/1.0\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.coalesce(field("WARC-Target-URI", safe_url), F.lit("")),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(date, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Record-ID", name(F.col("page_id"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(
            field("WARC-Refers-To", name(F.col("response"))),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\n"),
        )).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        field("Content-Length", (F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
        F.lit("\r\n"), http, F.when(revisit, "").otherwise(F.col("html")),
    )
    per_file = max(1, int(FILE_BYTES * (total["n"] or 1) / ((total["bytes"] or 0) + 500 * (total["n"] or 1))))
    rows.select(record.alias("record")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", per_file).text(folder)


def url_key(url: str | None) -> str:
    """Sort-friendly form of a URL: reversed host, then path and query, in lower case."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return (url or "").lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def records(data: memoryview) -> Iterator[tuple[int, dict[str, str], memoryview]]:
    """(offset, header fields, block) of each record of an archive, found by their stated lengths."""
    raw, at = data.obj, 0
    while at < len(raw):
        stop = raw.index(b"\r\n\r\n", at)
        version, *fields = raw[at:stop].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        head = dict(f.split(": ", 1) for f in fields)
        end = stop + 4 + int(head["Content-Length"])
        yield at, head, data[stop + 4: end]
        at = end + 4


def _page(name: str | None) -> int | None:
    number = (name or "none>")[len("<urn:page:"):-1] if name else "none"
    return None if number == "none" else int(number)


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            run = []
            for offset, head, block in records(memoryview(content.as_py())):
                raw = bytes(block)
                stop = raw.index(b"\r\n\r\n") + 4
                http = dict(f.split(": ", 1) for f in raw[:stop - 4].decode().split("\r\n")[1:])
                digest, size = head["WARC-Payload-Digest"].removeprefix("sha1:"), int(http["Content-Length"])
                if head["WARC-Type"] == "response":
                    own = base64.b32encode(hashlib.sha1(raw[stop:]).digest()).decode()
                    if (own, len(raw) - stop) != (digest, size):
                        raise ValueError(f"payload at {path} byte {offset} doesn't match its digest or length")
                captured = "".join(c for c in head["WARC-Date"] if c.isdigit())
                page = _page(head["WARC-Record-ID"])
                url = head.get("WARC-Target-URI")
                rest = json.dumps([page, head["WARC-Type"], _page(head.get("WARC-Refers-To")), digest, size, url, path.as_py(), offset])
                # Unit separators sort before every character of a key.
                run.append(f"{url_key(url)}\x1f{captured}\x1f{-1 if page is None else page:020d}\x1f{rest}")
            run.sort()
            yield pa.RecordBatch.from_arrays([pa.array([run], pa.list_(pa.string()))], names=["lines"])


def merge_runs(runs: list[Iterable[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree: one comparison per level for each line taken."""
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]
    k = len(sources)
    if not k:
        return
    beats = lambda a, b: heads[b] is None or heads[a] is not None and (heads[a], a) <= (heads[b], b)
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _merge_range(pieces: pa.Table) -> pa.Table:
    rows = []
    for place, line in enumerate(merge_runs([p.as_py() for p in pieces["lines"]])):
        key, captured, _, rest = line.split("\x1f", 3)
        page, kind, refers, digest, size, url, path, offset = json.loads(rest)
        rows.append((pieces["range"][0].as_py(), place, key, captured, page, kind, refers, digest, size, url, path, offset))
    names = ["range", "place", *(c.split()[0] for c in _ENTRY.split(", "))]
    kinds = [pa.int64(), pa.int64(), *(pa.int64() if c.endswith("long") else pa.string() for c in _ENTRY.split(", "))]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names) if rows else \
        pa.table([pa.array([], k) for k in kinds], names=names)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, ordered by ``range`` and ``place``.

    That order is by url_key, then captured (UTC, YYYYMMDDhhmmss), then page_id.
    Payload digests and lengths are checked while reading.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = files.mapInArrow(_sorted_runs, "lines array<string>").checkpoint()
    total = runs.select(F.sum(F.size("lines"))).first()[0] or 0
    n_ranges = -(-total // CAPTURES_PER_RANGE)
    # Every ``step``-th line of each run: a few per range and one per run.
    step = max(1, total // max(1, 8 * n_ranges))
    sample = runs.select(F.explode(F.filter("lines", lambda _, i: i % step == step // 2)).alias("line")) if n_ranges > 1 else None
    keys = sorted(r[0].rpartition("\x1f")[0] for r in sample.collect()) if sample else []
    borders = [keys[len(keys) * k // n_ranges] for k in range(1, n_ranges)] if keys else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.column(0):
                lines = run.as_py()
                edges = [0, *(bisect_left(lines, b) for b in borders), len(lines)]
                pieces = [(r, lines[a:b]) for r, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r for r, _ in pieces], pa.int64()), pa.array([p for _, p in pieces], pa.list_(pa.string()))],
                    names=["range", "lines"])

    return runs.mapInArrow(cut, "range long, lines array<string>").groupBy("range").applyInArrow(
        _merge_range, f"range long, place long, {_ENTRY}")


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages``, then list the records as read back, in capture order."""
    folder = work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return capture_index(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "range", "place")
