"""Write pages as WARC archives that come out the same on every run, and read them back.

Pages are cut into shards of consecutive ids and about equal payload; a task
writes one shard in id order and starts a new file whenever the compressed size
reaches a limit.  Headers, digests and record ids are derived from the page
alone.  A file is written under a temporary name and renamed when complete, and
the manifest, which lists the files of successful tasks, is written last: an
archive folder without a manifest isn't finished.  Lost tasks are simply run
again.

Repeated payloads are stored once: the smallest page id has the full response,
the others have revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starstream.llm.texts import computed_side, read_table, to_arrow
from starstream.session import checkpoint_root, cut_lineage

# Payload bytes of a shard, and compressed bytes after which a file is closed.
SHARD_BYTES = 32_000_000
FILE_BYTES = 8_000_000
# Shard borders follow payload sums of at most 2 ** RANGE_BITS ranges of ids; a range too large for a shard is cut
# into 2 ** FINER_BITS, again and again.
RANGE_BITS = 12
FINER_BITS = 6
# Pages carry no time of capture; a constant keeps archives reproducible.
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "shard int, file string, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in (fields | {"Content-Length": str(len(block))}).items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", mtime=0)


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed response record, or a revisit record if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": DATE, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe=string.punctuation)
    if refers_to is None:
        return _record(fields, http.encode() + payload)
    return _record(fields | {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}, http.encode())


class ArchiveFiles:
    """The files of one shard; ``closed`` lists the finished ones for the manifest."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.files, self.path = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.closed, self.stream = shard, file_bytes, [], None

    def add(self, record: bytes) -> None:
        if self.stream is None:
            self.name = f"pages-{self.shard:06d}-{len(self.closed):04d}.warc.gz"
            self.temporary = f"{self.path}/.{self.name}.{uuid.uuid4().hex}"
            self.stream = self.files.open_output_stream(self.temporary, compression=None)
            self.size, self.records, self.digest = 0, 0, hashlib.sha256()
            info = f"software: starstream\r\nformat: WARC File Format 1.1\r\nfilename: {self.name}\r\n"
            self._write(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{self.name}>", "WARC-Date": DATE,
                                 "Content-Type": "application/warc-fields"}, info.encode()))
        self._write(record)
        self.records += 1
        if self.size >= self.file_bytes:
            self.close()

    def _write(self, data: bytes) -> None:
        self.stream.write(data)
        self.digest.update(data)
        self.size += len(data)

    def close(self) -> None:
        if self.stream is None:
            return
        self.stream.close()
        self.stream = None
        final = f"{self.path}/{self.name}"
        if self.files.get_file_info(final).type == fs.FileType.NotFound:
            self.files.move(self.temporary, final)
        else:  # another attempt of this task has finished the same file
            self.files.delete_file(self.temporary)
        self.closed.append({"shard": self.shard, "file": self.name, "records": self.records, "bytes": self.size,
                            "sha256": self.digest.hexdigest()})


def with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: the smallest id with an equal payload of ``least_bytes`` or more, null for that page itself."""
    marked = pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")).where(
        F.col("size") >= least_bytes)
    repeated = (marked.groupBy("digest", "size").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
                .where("pages > 1").drop("pages"))
    revisits = (marked.join(repeated, ["digest", "size"]).where("page_id != refers_to")
                .select(F.col("page_id").alias("revisit_id"), "refers_to"))
    return pages.join(computed_side(revisits), F.col("page_id") == F.col("revisit_id"), "left").drop("revisit_id")


def with_shards(pages: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Add ``shard``, the number of a range of ids with about ``shard_bytes`` of payload; also returns how many.

    Ranges are cut finer only where they hold much, so ids may be sparse or clustered.
    Only the pages of a single id are never parted.
    """
    spark = pages.sparkSession
    sizes = cut_lineage(pages.select("page_id", F.octet_length("payload").alias("size")))
    low, high = (limit or 0 for limit in sizes.agg(F.min("page_id"), F.max("page_id")).first())
    page_id = F.coalesce("page_id", F.lit(low))
    shift, ranges = max(0, (high - low).bit_length() - RANGE_BITS), []
    while True:
        place = F.shiftright(page_id, shift)
        sums = sizes.groupBy(place.alias("place")).agg(F.sum("size").alias("size")).collect()
        large = {row.place for row in sums if shift and row.size > shard_bytes}
        ranges += [(row.place << shift, shift, row.place, row.size) for row in sums if row.place not in large]
        if not large:
            break
        # Each of these holds more than a shard, so they are fewer than the shards.
        finer = spark.createDataFrame([(n,) for n in large], "large long")
        sizes = sizes.join(F.broadcast(finer), place == F.col("large")).drop("large")
        shift = max(0, shift - FINER_BITS)
    before, shards = 0, {}
    for _, shift, place, size in sorted(ranges):
        shards[shift, place] = before // shard_bytes
        before += size
    numbers = {shard: i for i, shard in enumerate(dict.fromkeys(shards.values()))}
    pages = pages.withColumn("shard", F.lit(None).cast("int"))
    for level in sorted({shift for shift, _ in shards}):
        table = spark.createDataFrame([(place, numbers[n]) for (shift, place), n in shards.items() if shift == level],
                                      "place long, number int")
        pages = (pages.join(F.broadcast(table), F.shiftright(page_id, level) == F.col("place"), "left")
                 .withColumn("shard", F.coalesce("shard", "number")).drop("place", "number"))
    return pages, len(numbers)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
                   least_revisit_bytes: int = 0) -> DataFrame:
    """Write every page to new archives in ``folder`` and return their manifest.

    ``folder`` must be new and reachable by all executors through pyarrow's file
    systems.  Null payloads count as empty; a page without URL has no target
    address.  An empty table writes an empty manifest.
    """
    source = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                          F.coalesce(F.col(payload_column), F.lit("")).cast("binary").alias("payload"))
    sharded, shards = with_shards(source, shard_bytes)
    ordered = (with_revisits(sharded, least_revisit_bytes).repartitionById(max(1, shards), "shard")
               .sortWithinPartitions("shard", "page_id", "url", "payload"))
    schema = to_arrow(pages.sparkSession, MANIFEST)
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            columns = [batch.column(name) for name in ("page_id", "url", "payload", "refers_to", "shard")]
            for row in zip(*columns):
                page_id, url, payload, refers_to, shard = (value.as_py() for value in row)
                archive = archive or ArchiveFiles(folder, shard, file_bytes)
                archive.add(page_record(page_id, url, payload, refers_to))
        if archive:
            archive.close()
            yield pa.RecordBatch.from_pylist(archive.closed, schema)

    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Page records of an uncompressed archive stream; digests of stored payloads are checked."""
    while stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n").decode():
            name, _, value = line.partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        if fields["WARC-Type"] == "warcinfo":
            continue
        head, _, payload = block.partition(b"\r\n\r\n")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and payload_digest(payload) != digest:
            raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
        number = lambda field: None if (i := fields[field][10:-1]) == "None" else int(i)
        yield {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
               "payload_bytes": int(head.rpartition(b"Content-Length: ")[2]), "payload_digest": digest,
               "record_type": fields["WARC-Type"],
               "refers_to": number("WARC-Refers-To") if "WARC-Refers-To" in fields else None}


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Records of all files that ``manifest`` lists, streamed record by record."""
    schema = to_arrow(manifest.sparkSession, RECORDS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                yield pa.RecordBatch.from_pylist(list(parse_records(stream)), schema)

    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(read, RECORDS)


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` of ``folder`` under the shared work folder and return the records read back."""
    target = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    return read_archives(write_archives(read_table(spark, folder, "pages"), target), target).drop("url")
