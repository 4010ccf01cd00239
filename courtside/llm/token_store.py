"""Token ids in raw binary shards, found by document key through a minimal perfect hash.

A store is a folder with

* ``shards/*.bin``: token ids one after the other, in ascending document order,
  as little-endian unsigned integers of 16 or 32 bits;
* ``documents``: a Parquet table with the place of each stored row, in which a
  shard counts only if its task committed;
* ``index``: a Parquet table with one minimal perfect hash for each bucket of
  keys. A slot holds a fingerprint of its key and the shard, offset and length
  of its document, but not the key.
"""

from __future__ import annotations

import os
import sys
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from courtside.llm import chunks
from courtside.llm.chunks import ChunkEncoder
from courtside.llm.common import read_table
from courtside.session import scratch_path, ship_by_value

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
#: Text bytes and rows that go to one shard, and keys that go to one bucket, about.
SHARD_BYTES, SHARD_ROWS, BUCKET_KEYS = 64 << 20, 200_000, 20_000
PLACE_DDL = "struct<key: long, shard: string, at: long, n: long>"
PLACE = pa.struct([("key", pa.int64()), ("shard", pa.string()), ("at", pa.int64()), ("n", pa.int64())])
ENTRIES = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("shard", pa.string()),
                     ("at", pa.int64()), ("n", pa.int64())])


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash of a set of keys, in levels.

    A key belongs to the first level at which no other key shares its place;
    its slot is the number of places taken before it.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        self.before = [np.cumsum(level) - level for level in levels]
        self.first = np.cumsum([0, *(int(level.sum()) for level in levels)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, rest = [], np.unique(keys)
        while len(rest):
            places = (mix(rest, len(levels)) % np.uint64(2 * len(rest))).astype(np.int64)
            alone = np.bincount(places, minlength=2 * len(rest)) == 1
            levels.append(alone)
            rest = rest[~alone[places]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key outside the set gets any slot or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        for k, level in enumerate(self.levels):
            places = (mix(keys, k) % np.uint64(len(level))).astype(np.int64)
            here = (out < 0) & level[places]
            out[here] = self.first[k] + self.before[k][places[here]]
        return out

    def pack(self) -> list[dict]:
        return [{"size": len(x), "bits": np.packbits(x).tobytes()} for x in self.levels]

    @classmethod
    def unpack(cls, levels: list[dict]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(x["bits"], np.uint8), count=x["size"]).astype(bool)
                    for x in levels])


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, -9) >> np.uint64(32)).astype(np.int64)


class LibraryEncoder:
    """The byte-level BPE model of a tokenizers definition, applied to parts of a text.

    The definition must use the public split pattern and no normalizer. Its
    special tokens are ordinary text.
    """

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self.model = tokenizer.model
        self.type = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # The model's alphabet: printable Latin-1 bytes stand for themselves, the others
        # follow from character 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        self.alphabet = {b: 256 + i for i, b in enumerate(others)}

    def encode_part(self, text: str) -> bytes:
        letters = text.encode("utf-8", "replace").decode("latin-1").translate(self.alphabet)
        size = self.type.itemsize
        return b"".join([t.id.to_bytes(size, "little") for t in self.model.tokenize(letters)])


def write_store(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write them as a store at ``path``.

    ``definition`` is the JSON text of a tokenizer. Null texts count as empty,
    and null doc_ids come first. ``end_id`` closes each document. A shard is
    written under a name of its own by each attempt of its task, and counts
    only once Spark has committed the list of its documents.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    ship_by_value(sys.modules[__name__])
    ship_by_value(chunks)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size, rows = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    parts = max(1, (size or 0) // SHARD_BYTES, rows // SHARD_ROWS)
    order = ["doc_id", F.xxhash64("text")]  # rows that repeat a doc_id can spread over shards

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(path)
        files.create_dir(f"{root}/shards", recursive=True)
        name, part, at = f"{uuid.uuid4().hex}.bin", TaskContext.get().partitionId(), 0
        library = LibraryEncoder(shared.value)
        encoder = ChunkEncoder(library.encode_part)
        end = np.array([end_id], dtype=library.type).tobytes()
        with files.open_output_stream(f"{root}/shards/{name}") as out:
            for batch in batches:
                sizes = []
                for ids in encoder.encode(batch["text"].to_pylist()):
                    out.write(ids + end)
                    sizes.append(len(ids) // library.type.itemsize + 1)
                ends = at + np.cumsum(sizes, dtype=np.int64)
                n = len(sizes)
                yield pa.record_batch([batch["doc_id"], pa.array([part] * n, pa.int32()), pa.array([name] * n),
                                       pa.array(ends - sizes), pa.array(sizes, pa.int64())], schema=ENTRIES)
                at = int(ends[-1]) if n else at

    (docs.repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .mapInArrow(write, "doc_id long, part int, shard string, at long, n long")
     .write.parquet(f"{path}/documents"))
    entries = spark.read.parquet(f"{path}/documents")
    buckets = rows // BUCKET_KEYS + 1
    first = (entries.where("doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.min(F.struct("part", "at", "shard", "n")).alias("p")))

    @F.arrow_udf("struct<levels: array<struct<size: long, bits: binary>>, prints: array<long>, "
                 f"places: array<{PLACE_DDL}>>")
    def index(groups: pa.Array) -> pa.Array:
        return pa.array([build_index(g) for g in groups.to_pylist()], pa.struct(
            [("levels", pa.list_(pa.struct([("size", pa.int64()), ("bits", pa.binary())]))),
             ("prints", pa.list_(pa.int64())), ("places", pa.list_(PLACE))]))

    places = F.collect_list(F.struct(F.col("doc_id").alias("key"), "p.shard", "p.at", "p.n"))
    (first.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket")).agg(places.alias("g"))
     .select("bucket", F.lit(buckets).alias("buckets"), index("g").alias("i")).select("bucket", "buckets", "i.*")
     .write.parquet(f"{path}/index"))


def build_index(places: list[dict]) -> dict:
    """A perfect hash of the places' keys, and fingerprints and places in the order of its slots."""
    keys = np.array([p["key"] for p in places], dtype=np.int64)
    table = PerfectHash.build(keys)
    order = np.argsort(table.slots(keys))
    return {"levels": table.pack(), "prints": fingerprints(keys[order]).tolist(),
            "places": [places[i] | {"key": None} for i in order]}


def find_places(index: dict | None, keys: list[int]) -> list[dict]:
    """The place of each key that ``index`` holds."""
    if index is None:
        return []
    wanted = np.array(keys, dtype=np.int64)
    slots = PerfectHash.unpack(index["levels"]).slots(wanted)
    known = (slots >= 0) & (np.array(index["prints"], dtype=np.int64)[slots] == fingerprints(wanted))
    return [index["places"][s] | {"key": int(k)} for k, s in zip(wanted[known], slots[known])]


def locate(keys: DataFrame, path: str) -> DataFrame:
    """(key, shard, at, n) of the documents named by ``keys`` (doc_id), through the index.

    Each key costs one hash and one slot. A key that is not stored is left out,
    but for one in four billion whose fingerprint agrees by chance. A stored
    doc_id that repeats is found at its first row.
    """
    spark = keys.sparkSession
    ship_by_value(sys.modules[__name__])
    index = spark.read.parquet(f"{path}/index")
    buckets = (index.agg(F.max("buckets")).first()[0]) or 1

    @F.arrow_udf(f"array<{PLACE_DDL}>")
    def find(levels: pa.Array, prints: pa.Array, places: pa.Array, wanted: pa.Array) -> pa.Array:
        rows = zip(levels.to_pylist(), prints.to_pylist(), places.to_pylist(), wanted.to_pylist())
        return pa.array([find_places({"levels": a, "prints": b, "places": c}, k) for a, b, c, k in rows],
                        pa.list_(PLACE))

    asked = (keys.where("doc_id IS NOT NULL").select("doc_id").distinct()
             .groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket"))
             .agg(F.collect_list("doc_id").alias("wanted")))
    return (asked.join(index, "bucket").select(F.explode(find("levels", "prints", "places", "wanted")).alias("p"))
            .select("p.*"))


def read_documents(places: DataFrame, path: str, width: int = 2) -> DataFrame:
    """Add to ``places`` (shard, at, n, ...) the CRC-32 of the ids read from the shards.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers.
    ``width`` is the number of bytes of a stored id.
    """
    ship_by_value(sys.modules[__name__])

    @F.arrow_udf("array<long>")
    def checksums(shards: pa.Array, rows: pa.Array) -> pa.Array:
        files, root = fs.FileSystem.from_uri(path)
        out = []
        for shard, spots in zip(shards.to_pylist(), rows.to_pylist()):
            with files.open_input_file(f"{root}/shards/{shard}") as source:
                out.append([zlib.crc32(np.frombuffer(
                    source.read_at(s["n"] * width, s["at"] * width), dtype=f"<u{width}").astype("<u4"))
                    for s in spots])
        return pa.array(out, pa.list_(pa.int64()))

    rows = places.groupBy("shard").agg(F.sort_array(F.collect_list(
        F.struct("at", *[c for c in places.columns if c != "at"]))).alias("rows"))
    return (rows.select(F.explode(F.arrays_zip("rows", checksums("shard", "rows").alias("ids_crc32"))).alias("x"))
            .select("x.rows.*", F.col("x.ids_crc32").alias("ids_crc32")))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Store the ids of all documents, look each one up by its key and read it back.

    Rows without a doc_id, and further rows of a repeated one, have no slot in
    the index; they are read by their entry in the store's table.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        definition = file.read()
    path = scratch_path(spark, "token-store")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    write_store(docs, definition, path)
    entries = spark.read.parquet(f"{path}/documents")
    found = locate(docs, path).select(F.col("key").alias("doc_id"), "shard", "at", "n")
    again = entries.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id")
    others = (entries.join(again, entries.doc_id.eqNullSafe(again.doc_id), "left_semi")
              .select("doc_id", "shard", "at", "n")
              .join(found.select("shard", "at"), ["shard", "at"], "left_anti")
              .select("doc_id", "shard", "at", "n"))
    # One row for each shard: the ids in all shards before it.
    shards = entries.groupBy("shard", "part").agg(F.sum("n").alias("total"))
    before = shards.select("shard", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    width = LibraryEncoder(definition).type.itemsize
    return read_documents(found.unionByName(others), path, width).join(before, "shard").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), F.col("n").alias("n_tokens"), "ids_crc32")
