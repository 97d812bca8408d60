"""Web archives in which every record is compressed on its own with a shared dictionary.

A file is a sequence of Zstandard frames. The first is a skippable frame that holds the
dictionary, so the file explains itself; each record after it is one frame and can be read
without the others. Spark's text writer puts the bytes in place, on any file system it
knows and with its usual commit of finished tasks. It ends each line with a separator, and
the separator used here is an empty skippable frame, which every reader passes over.

The dictionary is trained on at most ``SAMPLE`` records, those with the smallest hash.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .workspace import Workspace

SAMPLE, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 16_000_000, 112_640
ARCHIVE_BYTES = 16_000_000
_DICTIONARY_FRAME, _EMPTY_FRAME = 0x184D2A5D, struct.pack("<II", 0x184D2A50, 0)


def build_dictionary(pages: DataFrame, payload: str) -> bytes:
    """A Zstandard dictionary for records like those of ``pages``; empty if there are too few."""
    import zstandard

    texts = (pages.where(F.octet_length(payload).between(1, SAMPLE_BYTES // SAMPLE * 4))
             .select(payload).orderBy(F.xxhash64(payload), payload).limit(SAMPLE).collect())
    samples = [bytes(r[0]) for r in texts]
    if sum(map(len, samples)) < 50_000 or len(samples) < 20:
        return b""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 10), samples).as_bytes()
    except zstandard.ZstdError:  # samples without anything in common
        return b""


def record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit names the record with the same payload and has none itself."""
    revisit = refers_to is not None
    body = b"" if revisit else payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{url}')}>",
             f"WARC-Target-URI: {url}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
             f"X-Page-ID: {'' if page_id is None else page_id}", f"X-Payload-Length: {len(payload)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"X-Refers-To-Page-ID: {refers_to}"]
    head = "\r\n".join([*lines, "Content-Type: text/html", f"Content-Length: {len(body)}", "", ""])
    return head.encode() + body + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   revisit_bytes: int = 1000) -> None:
    """Write every row of ``pages`` as a record under ``path`` (new), some 16 MB of payload a file.

    The payload is the page in UTF-8, empty for null. Of equal payloads of at least
    ``revisit_bytes`` the one with the largest id is a response and the others are revisits
    of it; rows that repeat that id are responses too, and rows without an id are always
    responses. Line breaks in a URL become %0A and %0D.
    """
    spark = pages.sparkSession
    work = Workspace(spark, "archives")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    keyed = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    groups = (keyed.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.max("id").alias("latest"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "latest"))
    groups = work.keep(groups)
    total = keyed.agg(F.sum("size")).first()[0] or 0
    files = max(1, -(-total // ARCHIVE_BYTES))
    dictionary = build_dictionary(rows, "payload")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        head = [struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary]
        for batch in batches:
            frames = head + [compressor.compress(record(r["id"], r["url"].replace("\r", "%0D").replace("\n", "%0A"),
                                                        r["payload"], r["digest"], r["refers_to"]))
                             for r in batch.to_pylist()]
            head = []
            raw = pa.array(frames, pa.binary())  # bytes under the name of a string: the writer copies them as they are
            yield pa.RecordBatch.from_arrays(
                [pa.StringArray.from_buffers(len(raw), raw.buffers()[1], raw.buffers()[2])], ["value"])

    refers = F.when((F.col("size") >= revisit_bytes) & (F.col("id") != F.col("latest")), F.col("latest"))
    (keyed.join(groups, "digest", "left").select("id", "url", "payload", "digest", refers.alias("refers_to"))
     .repartition(files, F.xxhash64("id", "url")).mapInArrow(compress, "value string")
     .write.option("lineSep", _EMPTY_FRAME.decode("ascii")).mode("errorifexists").text(path))


def frames(data: memoryview) -> Iterator[tuple[bool, memoryview]]:
    """The frames of an archive as (skippable, content or whole frame)."""
    at = 0
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic >> 4 == 0x184D2A5:
            yield True, data[at + 8:at + 8 + size]
            at += 8 + size
        else:
            size = _frame_size(data, at)
            yield False, data[at:at + size]
            at += size


def _frame_size(data: memoryview, at: int) -> int:
    """Length of the Zstandard frame at ``at``, from its header and block headers."""
    import zstandard

    parameters = zstandard.get_frame_parameters(data[at:at + 18])
    end = at + zstandard.frame_header_size(data[at:at + 18])
    while True:
        block = int.from_bytes(data[end:end + 3], "little")
        end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
        if block & 1:
            return end + 4 * parameters.has_checksum - at


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: (page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload).

    A revisit has the length and digest of the full payload and a null ``payload``. The
    digest of each response is checked against its payload.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        for batch in batches:
            for content in batch["content"]:
                rows, reader = [], None
                for skippable, part in frames(memoryview(content.as_buffer())):
                    if reader is None:
                        shared = zstandard.ZstdCompressionDict(bytes(part)) if len(part) else None
                        reader = zstandard.ZstdDecompressor(dict_data=shared)
                    elif not skippable:
                        fields, body = parse(reader.decompress(part))
                        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and hashlib.sha1(body).hexdigest() != digest:
                            raise ValueError(f"record of page {fields['X-Page-ID']} does not match its digest")
                        number = lambda name: int(fields[name]) if fields.get(name) else None
                        rows.append((number("X-Page-ID"), fields["WARC-Target-URI"], kind, number("X-Refers-To-Page-ID"),
                                     number("X-Payload-Length"), digest, body if kind == "response" else None))
                for start in range(0, len(rows), 500):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, f.type) for x, f in zip(zip(*rows[start:start + 500]), schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        unpack, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
        "payload binary")
