"""WARC archives: a deterministic sharded writer and its reader.

Pages are range-sorted by id into shards. Each shard is written by one task as
gzip members, one per record, and rolls over to a new file once the current one
holds ``roll_bytes`` compressed. Tasks write under temporary names; when all
have ended, the files that the manifest lists get their final names. A task
that was lost and ran again leaves files that no manifest lists, and those go
with the temporary folder.

The same rows give the same bytes, however they are stored or partitioned.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import run_folder

#: Payloads shorter than this are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
#: Ids kept for each shard when the borders between shards are chosen.
SAMPLE_PER_SHARD = 100

RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def _record_id(page_id: int | None, digest: str, copy: int = 0) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{copy}')}>"


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, first_id: int | None, revisit: bool,
                 copy: int, date: str) -> bytes:
    """One uncompressed WARC record; a revisit refers to the record of ``first_id`` and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = re.sub(r"\s", "%20", url) if url else f"urn:page:{page_id}"
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, copy),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{_sha256(block)}",
        "Content-Type": "application/http; msgtype=response",
        "X-Page-Id": "" if page_id is None else str(page_id),
        "X-Payload-Length": str(len(payload)),
    }
    if revisit:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": _record_id(first_id, digest),
                 "X-Refers-To-Page-Id": "" if first_id is None else str(first_id)}
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict, bytes]]:
    """Header fields and block of every record of an open, uncompressed archive."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"no WARC record where one should start: {line[:40]!r}")
        head = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        if f"sha256:{_sha256(block)}" != head["WARC-Block-Digest"] or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        yield head, block


def _borders(ids: DataFrame, shards: int, rows: int) -> np.ndarray:
    """Ids that part ``shards`` ranges of about equal row counts.

    They come from the rows whose hashed id is small: about ``SAMPLE_PER_SHARD``
    ids per shard, the same ones for the same rows.
    """
    share = min(1.0, shards * SAMPLE_PER_SHARD / max(rows, 1))
    picked = ids.where(F.col("page_id").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(1 << 40)) < int(share * (1 << 40))))
    sample = np.sort(picked.distinct().toPandas()["page_id"].to_numpy(np.int64))
    return sample[[i * len(sample) // shards for i in range(1, shards)]] if len(sample) else sample


def write_archives(pages: DataFrame, path: str, shard_bytes: int = 64 << 20, roll_bytes: int = 16 << 20,
                   date: str = "1970-01-01T00:00:00Z") -> list[dict]:
    """Write ``pages`` (``page_id, url, html``) as ``path/shard-*.warc.gz`` and return the manifest.

    ``shard_bytes`` of payload make a shard, which is one task's work;
    ``roll_bytes`` is the compressed size after which a file is closed; ``date``
    is the crawl date of the records. The manifest (name, records, bytes and
    digest of each file) is also written, last of all, as ``manifest.json``.

    Of records with equal payloads of at least ``LEAST_REVISIT_BYTES`` the one
    with the smallest id is a response and the others revisit it. A repeated row
    of that id revisits it too. A null html counts as empty, a null id sorts
    before all others but is referred to only if no copy has an id. An empty
    table gives no file and an empty manifest. Other columns are ignored.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), F.sha2(html, 256).alias("digest"))
    size = F.octet_length("html")
    copies = (rows.where(size >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"))
    total = pages.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("html")), F.lit(0)).alias("bytes")).first()
    shards = max(1, -(-total["bytes"] // shard_bytes))
    borders = _borders(pages.select(F.col("page_id").cast("long").alias("page_id")), shards, total["rows"])

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        return pd.Series(np.where(known, np.searchsorted(borders, ids.fillna(0).astype("int64"), side="right"), 0))

    # Pages are moved once, by shard. Before each page with copies comes a note that names the first of them.
    notes = rows.select("page_id", "digest").distinct().join(copies, "digest").select("page_id", "digest", "first_id")
    sorted_rows = (rows.unionByName(notes.withColumn("is_note", F.lit(True)), allowMissingColumns=True)
                   .withColumn("shard", shard_of("page_id")).withColumn("is_page", F.col("is_note").isNull())
                   .select("shard", "page_id", "digest", "is_page", "url", "html", "first_id")
                   .repartition(shards, "shard").sortWithinPartitions("shard", "page_id", "digest", "is_page", "url"))

    attempt = f"{path.rstrip('/')}/_temporary-{uuid.uuid4().hex}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _store(attempt)
        store.create_dir(folder)
        mine, done, current, last, copy, note = uuid.uuid4().hex, [], None, None, 0, None

        def close() -> None:
            current["out"].close()
            done.append({k: current[k] for k in ("shard", "part", "temporary", "records", "bytes")}
                        | {"sha256": current["digest"].hexdigest()})

        for batch in batches:
            for shard, page_id, digest, is_page, url, html, first_id in batch.itertuples(index=False, name=None):
                page_id, first_id = (None if pd.isna(x) else int(x) for x in (page_id, first_id))
                if not is_page:
                    note = page_id, digest, first_id
                    continue
                is_copy = bool(note) and note[:2] == (page_id, digest)
                first_id = note[2] if is_copy else None
                if current and (current["shard"] != shard or current["bytes"] >= roll_bytes):
                    close()
                    part = current["part"] + 1 if current["shard"] == shard else 0
                    current = None
                elif not current:
                    part = 0
                if not current:
                    name = f"{mine}-{shard}-{part}"
                    current = {"shard": shard, "part": part, "temporary": name, "records": 0, "bytes": 0,
                               "digest": hashlib.sha256(), "out": store.open_output_stream(f"{folder}/{name}")}
                copy = copy + 1 if last == (page_id, digest) else 0
                last = (page_id, digest)
                revisit = is_copy and (page_id != first_id or copy > 0)
                member = gzip.compress(record_bytes(page_id, url, html.encode("utf-8", "replace"), digest, first_id, revisit,
                                                    copy, date), 5, mtime=0)
                current["out"].write(member)
                current["digest"].update(member)
                current["bytes"] += len(member)
                current["records"] += 1
        if current:
            close()
        yield pd.DataFrame(done, columns=["shard", "part", "temporary", "records", "bytes", "sha256"])

    files = sorted_rows.mapInPandas(write, "shard int, part int, temporary string, records long, bytes long, sha256 string").collect()
    store, folder = _store(path)
    manifest = []
    for f in sorted(files):
        name = f"shard-{f['shard']:06d}-{f['part']:04d}.warc.gz"
        store.move(f"{_store(attempt)[1]}/{f['temporary']}", f"{folder}/{name}")
        manifest.append({"name": name, "records": f["records"], "bytes": f["bytes"], "sha256": f["sha256"]})
    store.create_dir(folder)
    with store.open_output_stream(f"{folder}/manifest.json") as out:
        out.write(json.dumps(manifest, indent=1).encode())
    if files:
        store.delete_dir(_store(attempt)[1])
    return manifest


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives that the manifest in ``path`` lists, digests checked.

    Archives of earlier runs that are still in the folder aren't listed and don't count.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, for
    revisits too; ``refers_to`` is the id of the page that a revisit refers to.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["name"]:
                store, file = _store(f"{path.rstrip('/')}/{name}")
                rows = []
                with store.open_input_stream(file, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for head, block in read_records(stream):
                        digest, size = head["WARC-Payload-Digest"].removeprefix("sha256:"), int(head["X-Payload-Length"])
                        if head["WARC-Type"] == "response":
                            payload = block.partition(b"\r\n\r\n")[2]
                            if _sha256(payload) != digest or len(payload) != size:
                                raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
                        numbers = (int(x) if (x := head.get(k)) else None for k in ("X-Page-Id", "X-Refers-To-Page-Id"))
                        page_id, refers_to = numbers
                        rows.append((page_id, size, digest, head["WARC-Type"], refers_to))
                yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]).astype(
                    {"page_id": "Int64", "refers_to": "Int64"})

    listed = spark.read.schema("name string").json(f"{path.rstrip('/')}/manifest.json", multiLine=True)
    return listed.repartition(max(1, listed.count())).mapInPandas(read, RECORD)


def archive_pages(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the ``pages`` table as WARC archives (to ``path`` or a fresh work folder) and read the records back."""
    path = path or run_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    return read_archives(spark, path)
