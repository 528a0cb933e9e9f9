"""Web pages packed as WARC records inside ZIP archives, written and read by Spark tasks.

An archive follows the WACZ layout: a ZIP file whose members are stored, not
compressed, with gzipped WARC records in ``archive/`` and an index of their
places in ``indexes/``. Records can so be read by byte range straight from the
archive. Files are opened with ``pyarrow.fs``, which reaches local and shared
file systems, HDFS and object stores.
"""

from __future__ import annotations

import gzip
import json
import struct
import zipfile
import zlib
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.cdxj"
INDEX_KINDS = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
# Payloads below this size are stored again rather than referred to.
SMALLEST_SHARED = 100
# Records of one archive are read in ranges of about this size, each by one task.
RANGE_BYTES = 16 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def refer_repeats(pages: DataFrame, smallest: int = SMALLEST_SHARED) -> DataFrame:
    """Add ``payload_digest``, ``record_type`` and ``refers_to`` to pages.

    Of pages with equal HTML of ``smallest`` bytes or more, the one with the
    least ``page_id`` is a ``response`` and the others ``revisit`` it. Groups
    are reduced to their least id before the shuffle, and only payloads that
    occur twice are joined back. A null page is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    marked = pages.withColumns({"payload_digest": F.sha2(payload, 256)})
    first = (marked.where(F.octet_length("html") >= smallest).groupBy("payload_digest")
             .agg(F.min("page_id").alias("_first"), F.count("*").alias("_copies"))
             .where("_copies > 1").drop("_copies"))
    again = F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first"))
    return (marked.join(first, "payload_digest", "left")
            .withColumn("record_type", F.when(again, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(again, F.col("_first"))).drop("_first"))


def _name(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else quote(str(page_id))}>"


def warc_record(page: dict, date: str) -> bytes:
    """One gzipped WARC record; a revisit carries the page's headers without its payload."""
    payload = (page["html"] or "").encode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if page["record_type"] == "revisit" else http + payload
    headers = {"WARC-Type": page["record_type"], "WARC-Record-ID": _name(page["page_id"]),
               "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
               "Content-Type": "application/http; msgtype=response",
               "Content-Length": str(len(block))}
    if page["url"] is not None:
        headers["WARC-Target-URI"] = quote(page["url"], safe=":/?#[]@!$&'()*+,;=%~")
    if page["record_type"] == "revisit":
        headers |= {"WARC-Refers-To": _name(page["refers_to"]), "WARC-Profile": SAME_PAYLOAD}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 1, mtime=0)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z"
                   ) -> DataFrame:
    """Write pages (as from ``refer_repeats``) to ``folder``, one archive per partition.

    Returns the archives written: ``archive`` (path) and ``records``. A task
    that is run again replaces its own archive. ``folder`` must be reachable
    from every executor.
    """
    columns = ["page_id", "url", "html", "payload_digest", "record_type", "refers_to"]

    def write(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        if row is None:
            return
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"pages-{task.partitionId():06d}.wacz"
        draft, places, at = f"{root}/.{name}-{task.taskAttemptId()}", [], 0
        with store.open_output_stream(draft) as out, zipfile.ZipFile(out, "w") as archive:
            with archive.open(RECORDS, "w", force_zip64=True) as member:
                while row is not None:
                    record = warc_record(row, date)
                    member.write(record)
                    places.append((at, len(record), _name(row["page_id"])))
                    at, row = at + len(record), next(rows, None)
            stamp = "".join(c for c in date if c.isdigit())
            archive.writestr(INDEX, "".join(
                f"{name} {stamp} {json.dumps({'offset': start, 'length': length})}\n"
                for start, length, name in places))
        store.move(draft, f"{root}/{name}")
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"],
                                          "records": pa.array([len(places)], pa.int64())})

    return pages.select(*columns).mapInArrow(write, "archive string, records long")


def zip_members(file, size: int) -> dict[str, tuple[int, int, int, int]]:
    """Members of a ZIP file: method, stored and full size, and where the header starts.

    Only the directory at the end of the file is read. Where a field is full
    (all bits set) its value stands in the ZIP64 directory or extra field.
    """
    tail_at = max(0, size - 65557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        large = file.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", large, 32)
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        stored, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(values) if full == 0xFFFFFFFF else full
                stored = next(values) if stored == 0xFFFFFFFF else stored
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        members[name] = method, stored, full, header
        at += 46 + n_name + n_extra + n_comment
    return members


def data_start(file, header: int) -> int:
    """Where the data of the member with this local header begins."""
    n_name, n_extra = struct.unpack("<HH", file.read_at(4, header + 26))
    return header + 30 + n_name + n_extra


def record_places(file, size: int) -> list[tuple[int, int]]:
    """Start and length, in the archive file, of every record its indexes list.

    An index line names the member that holds its record; it may leave the name
    out where there is only one. A record that several indexes list is read
    once. Secondary indexes (``.idx``), which list places in other indexes, are
    not needed.
    """
    members = zip_members(file, size)
    stores = {name.removeprefix("archive/"): m for name, m in members.items()
              if name.startswith("archive/") and not name.endswith("/")}
    starts, places = {}, set()
    for name, (method, stored, _, header) in members.items():
        if not name.startswith("indexes/") or not name.endswith(INDEX_KINDS):
            continue
        data = file.read_at(stored, data_start(file, header))
        data = data if method == zipfile.ZIP_STORED else zlib.decompress(data, -15)
        data = gzip.decompress(data) if name.endswith(".gz") else data
        for line in data.decode().splitlines():
            if not line.strip() or line.startswith("!"):
                continue
            place = json.loads(line[line.index("{"):])
            store = place.get("filename", "").removeprefix("archive/")
            if not store and len(stores) == 1:
                store, = stores
            if store not in stores:
                raise ValueError(f"{name} lists a record in {store!r}, which the archive lacks")
            if stores[store][0] != zipfile.ZIP_STORED:
                raise ValueError(f"{store} is compressed: its records cannot be read in place")
            if store not in starts:
                starts[store] = data_start(file, stores[store][3])
            places.add((starts[store] + int(place["offset"]), int(place["length"])))
    return sorted(places)


def _plain_name(name: str | None) -> str | None:
    """A page id from the name ``write_archives`` gave its record; other names without brackets."""
    if name is None:
        return None
    name = name.strip("<>")
    return (unquote(name.removeprefix("urn:page:")) if name.startswith("urn:page:") else name) or None


def parse_record(data: bytes) -> tuple:
    """Name, type, name referred to, address and payload (null for a revisit) of a record.

    The payload of an HTTP response is its body as sent, that of other records
    their whole block.
    """
    data = zlib.decompress(data, 31) if data.startswith(b"\x1f\x8b") else data
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in
               (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    payload = rest[:int(headers["content-length"])]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    return (_plain_name(headers["warc-record-id"]), headers["warc-type"],
            _plain_name(headers.get("warc-refers-to")), headers.get("warc-target-uri"),
            None if headers["warc-type"] == "revisit" else payload)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of some archives: ``page_id, record_type, refers_to, url, payload``.

    ``archives`` has the paths in column ``archive``. One task reads the
    directory and index of an archive; its records are then read by byte
    range, in as many tasks as their size asks for. Ids are strings. The
    payload is binary, and null for a revisit.
    """
    def locate(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    places = record_places(file, file.size())
                yield pa.RecordBatch.from_pydict({
                    "archive": pa.array([path] * len(places), pa.string()),
                    "start": pa.array([p[0] for p in places], pa.int64()),
                    "length": pa.array([p[1] for p in places], pa.int64())})

    def table(found):
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in found], pa.binary() if i == 4 else pa.string())
             for i in range(5)], names=["page_id", "record_type", "refers_to", "url", "payload"])

    def read(batches):
        for batch in batches:
            found, held, opened, file = [], 0, None, None
            for place in batch.to_pylist():
                if place["archive"] != opened:
                    opened = place["archive"]
                    store, name = fs.FileSystem.from_uri(opened)
                    file = store.open_input_file(name)
                found.append(parse_record(file.read_at(place["length"], place["start"])))
                held += len(found[-1][4] or b"")
                if held > RANGE_BYTES:
                    yield table(found)
                    found, held = [], 0
            yield table(found)

    places = archives.select("archive").mapInArrow(locate, "archive string, start long, length long")
    # With a stated number of partitions Spark does not merge these few bytes into one task.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = places.repartition(tasks, "archive", F.floor(F.col("start") / RANGE_BYTES))
    return ranges.sortWithinPartitions("archive", "start").mapInArrow(
        read, "page_id string, record_type string, refers_to string, url string, payload binary")


def describe_records(records: DataFrame) -> DataFrame:
    """Size and SHA-256 digest of every record's full payload, a revisit's being that of
    the response it refers to."""
    own = records.withColumns({"payload_bytes": F.octet_length("payload").cast("long"),
                               "payload_digest": F.sha2("payload", 256)}).drop("payload")
    own = own.checkpoint()
    wanted = own.where("record_type = 'revisit'").select(
        F.col("refers_to").alias("page_id")).distinct()
    source = (own.where("record_type = 'response'").join(wanted, "page_id", "left_semi")
              .groupBy(F.col("page_id").alias("refers_to"))
              .agg(F.min(F.struct("payload_bytes", "payload_digest")).alias("_source")))
    return own.join(source, "refers_to", "left").select(
        "page_id", "url", F.coalesce("payload_bytes", "_source.payload_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "_source.payload_digest").alias("payload_digest"),
        "record_type", "refers_to")
