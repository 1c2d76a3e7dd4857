"""Web archives: writing pages as WARC records, reading them back, and indexing them by address.

Every task writes one archive of gzip members, one per record. Reading gives a
run of captures per archive, sorted by address key and time. The runs are cut
at common bounds, and a loser tree merges the pieces of each range into the
ordered capture histories of its addresses.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit
from uuid import NAMESPACE_URL, uuid4, uuid5

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.operators.components import cut_lineage
from lookalike.llm.merge import decode, front_code, merge_runs

CAPTURE = pa.struct([
    ("page_id", pa.int64()), ("url", pa.string()), ("date", pa.string()), ("record_type", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
    ("archive", pa.string()), ("offset", pa.int64()), ("size", pa.int64()),
])
CAPTURE_DDL = (
    "page_id long, url string, date string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, archive string, offset long, size long"
)
#: Bytes read from an archive at once.
READ_BYTES = 1 << 20


def address_key(url: str) -> str:
    """Sorting key of an address: host labels from the top domain down, then path and query."""
    parts = urlsplit(re.sub(r"[\[\]]", "", url))
    host = ",".join(reversed(parts.netloc.lower().rpartition("@")[2].split(":")[0].split(".")))
    return f"{host}){parts.path.lower() or '/'}{'?' + parts.query.lower() if parts.query else ''}"


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'page:{page_id}')}>"


def record(page_id: int | None, url: str | None, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member; a revisit has the HTTP header, but not the payload."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    header = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe='%/:=&?~#+!$,;@()*[]' + chr(39))}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if page_id is not None:
        header.append(f"Page-ID: {page_id}")
    if refers_to is not None:
        header += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_record_id(refers_to)}", f"Refers-To-Page-ID: {refers_to}",
        ]
    return gzip.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def read_archive(file: io.RawIOBase, name: str) -> Iterator[dict]:
    """Captures of an archive in their order; a payload that doesn't match its digest is an error."""
    waiting, start = b"", 0
    while waiting or (waiting := file.read(READ_BYTES)):
        member, parts, size = zlib.decompressobj(31), [], 0
        while not member.eof:
            if not waiting and not (waiting := file.read(READ_BYTES)):
                raise ValueError(f"{name} ends within a record")
            parts.append(member.decompress(waiting))
            size += len(waiting) - len(member.unused_data)
            waiting = member.unused_data
        header, _, block = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"{name} has a damaged record at byte {start}")
        number = lambda field: int(fields[field]) if field in fields else None
        yield {
            "page_id": number("Page-ID"), "url": fields["WARC-Target-URI"], "date": fields["WARC-Date"], "record_type": kind,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "refers_to": number("Refers-To-Page-ID"), "archive": name, "offset": start, "size": size,
        }
        start += size


def write_archives(
    pages: DataFrame, folder: str, date: str, least_revisit: int = 1000, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write one WARC record per page below ``folder``; return the finished archives and their number of records.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the largest id is a full response and the others are revisits of it. A
    NULL payload is empty; pages with a NULL id are always full responses.
    ``folder`` is a URI that all executors can write to.
    """
    html = F.coalesce(html_col, F.lit(""))
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"))
    known = pages.select("id", F.sha1("html").alias("digest")).where((F.octet_length("html") >= least_revisit) & F.col("id").isNotNull())
    groups = known.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least")).where("least < refers_to")
    revisits = known.join(groups, "digest").where("id < refers_to").groupBy("id").agg(F.max("refers_to").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(base)
        name, count, out = f"{uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page in zip(*(batch.column(k) for k in ("id", "url", "html", "refers_to"))):
                page_id, url, html, refers_to = (x.as_py() for x in page)
                payload = html.encode()
                out = out or files.open_output_stream(f"{base}/{name}", compression=None)
                out.write(record(page_id, url, date, payload, hashlib.sha1(payload).hexdigest(), refers_to))
                count += 1
        if out:
            out.close()
            yield pa.record_batch({"archive": pa.array([f"{folder}/{name}"]), "records": pa.array([count], pa.int64())})

    # An archive counts only once its task has reported it, so a lost or repeated task leaves no double records.
    return cut_lineage(pages.join(revisits, "id", "left").mapInArrow(write, "archive string, records long"))


def capture_histories(archives: DataFrame) -> DataFrame:
    """All captures of the given archives, ordered by address and time within the columns ``part`` and ``place``."""
    spark: SparkSession = archives.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                files, path = pyarrow.fs.FileSystem.from_uri(archive)
                with files.open_input_stream(path, compression=None) as file:
                    found = list(read_archive(file, archive))
                keys = [f"{address_key(x['url'])}\0{x['date']}\0{x['page_id'] or 0:020d}".encode() for x in found]
                order = sorted(range(len(found)), key=keys.__getitem__)
                yield pa.record_batch({
                    "keys": pa.array([[keys[i] for i in order]], pa.list_(pa.binary())),
                    "captures": pa.array([[found[i] for i in order]], pa.list_(CAPTURE)),
                })

    shape = f"captures array<struct<{CAPTURE_DDL.replace(' ', ':').replace(',:', ',')}>>"
    files = archives.select("archive").repartition(max(1, min(archives.count(), 4 * parts)), "archive")
    sorted_runs = cut_lineage(files.mapInArrow(runs, f"keys array<binary>, {shape}"))
    # The bounds only balance the parts: each comes from a sample of 50 keys a part.
    sample = sorted_runs.select(F.explode("keys").alias("key")).orderBy(F.xxhash64("key")).limit(50 * parts).collect()
    bounds = sorted(bytes(row.key) for row in sample)[50::50]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, captures in zip(batch.column("keys").to_pylist(), batch.column("captures")):
                edges = [0, *np.searchsorted(np.array(keys, object), np.array(bounds, object)).tolist(), len(keys)]
                for part, (a, b) in enumerate(zip(edges, edges[1:])):
                    if b > a:
                        rests, shared, ends = front_code(keys[a:b])
                        yield pa.record_batch({
                            "part": pa.array([part], pa.int32()), "rests": pa.array([rests], pa.binary()),
                            "shared": pa.array([shared.tobytes()], pa.binary()), "ends": pa.array([ends.tobytes()], pa.binary()),
                            "captures": pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), captures.values.slice(a, b - a)),
                        })

    def merge(table: pa.Table) -> pa.Table:
        column = lambda name: [x.as_buffer() for x in table.column(name)]
        tree = [
            decode(rests.to_pybytes(), np.frombuffer(shared, np.int32), np.frombuffer(ends, np.int64))
            for rests, shared, ends in zip(column("rests"), column("shared"), column("ends"))
        ]
        values = [captures.values for captures in table.column("captures")]
        place = np.cumsum([0, *map(len, values)]).tolist()
        order = []
        for run, _, _ in merge_runs(tree):
            order.append(place[run])
            place[run] += 1
        merged = pa.concat_arrays(values).take(pa.array(order, pa.int64()))
        part = pa.array([table.column("part")[0].as_py()] * len(order), pa.int32())
        return pa.table([part, pa.array(range(len(order)), pa.int64()), *merged.flatten()], ["part", "place", *(f.name for f in CAPTURE)])

    pieces = sorted_runs.mapInArrow(cut, f"part int, rests binary, shared binary, ends binary, {shape}")
    return pieces.groupBy("part").applyInArrow(merge, f"part int, place long, {CAPTURE_DDL}")
