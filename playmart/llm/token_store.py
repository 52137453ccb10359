"""Store token ids in raw binary shards, with a minimal perfect hash index of document locations.

A store is a directory with the following layout. All binary data is little-endian.

* ``shards/*.bin``: raw token ids, 16-bit if the vocabulary fits and 32-bit otherwise. In manifest
  order they form the corpus sorted by ascending ``doc_id``, ready to be memory-mapped.
* ``index/*.mph``: one file per hash bucket, holding the pilots of its perfect hash followed by one
  :data:`SLOT_DTYPE` record per key. The slot's fingerprint is used to reject unknown keys.
* ``catalog``: a Parquet table of the keys and their locations, from which the index is built.
* ``manifest.json``: the names and sizes of the files. It is written last.

Each task attempt writes to a unique file name, and the manifest lists only the attempts that Spark
accepted, so partial output from a lost executor is never read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain, pairwise
from math import ceil
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    to_binary_array,
    to_large_string_array,
    sizes_to_offsets,
    find_run_offsets,
    splitmix64,
    iter_slices_by_size,
    iter_text_slices,
)
from playmart.llm.frames import ddl_to_arrow_schema, deduplicate_by_key, valid_utf8_text
from playmart.llm.perfect_hash import (
    PILOT_DTYPE,
    cell_count,
    hash_to_cells,
    find_pilots,
    hash_to_slots,
)
from playmart.llm.tokens import distribute_text_encoder
from playmart.sources.files import Location

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)

# Target keys per bucket. A single task builds or searches each bucket's index, which takes 26 MB.
KEYS_PER_BUCKET = 1_000_000

# Seeds for bucket assignment (must match Spark's ``xxhash64``) and for key fingerprints.
_BUCKET_SEED = 42
_FINGERPRINT_SEED = 1 << 40

_LOCATIONS_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint"
_CATALOG_SCHEMA = f"{_LOCATIONS_SCHEMA}, file string"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class _StoreFile(NamedTuple):
    """A manifest entry: a shard and its global token offset, or an index file and its key count."""

    file: str
    count: int


class TokenStore:
    """Read a store by key, using three small reads per document regardless of the store's size."""

    def __init__(self, uri: str) -> None:
        self._uri = uri
        with _open(uri, "manifest.json") as file:
            manifest = json.loads(file.read())
        self.id_type = np.dtype(manifest["id_type"])
        self._shards = {
            shard_id: _StoreFile(*fields) for shard_id, *fields in manifest["shards"]
        }
        self._index = {
            bucket_id: _StoreFile(*fields) for bucket_id, *fields in manifest["index"]
        }
        self._buckets = manifest["buckets"]

    def shard_files(self) -> list[str]:
        """Return the shard paths in document order."""
        return [f"{self._uri}/{shard.file}" for shard in self._shards.values()]

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it isn't stored. Needs no Spark session."""
        key = np.array([doc_id], "<i8")
        digest = xxhash.xxh64_digest(key.tobytes(), _BUCKET_SEED)
        bucket = self._index.get(int.from_bytes(digest, signed=True) % self._buckets)
        if bucket is None:
            return None
        with _open(self._uri, bucket.file) as file:
            pilot = _read(file, PILOT_DTYPE, hash_to_cells(key, bucket.count)[0], 1)
            slot = hash_to_slots(key, pilot, bucket.count)[0]
            [entry] = _read(
                file,
                SLOT_DTYPE,
                slot,
                1,
                cell_count(bucket.count) * PILOT_DTYPE.itemsize,
            )
        if entry["fingerprint"] != splitmix64(key, _FINGERPRINT_SEED)[0]:
            return None
        with _open(self._uri, self._shards[entry["shard"]].file) as file:
            return _read(file, self.id_type, entry["offset"], entry["n_tokens"])

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return every stored ``doc_id``."""
        return spark.read.schema("doc_id bigint").parquet(f"{self._uri}/catalog")

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Fetch each distinct ``doc_id`` in ``keys`` through the index, omitting unknown ids.

        Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
        as little-endian 32-bit integers.
        """
        keys = keys.select(F.col("doc_id").cast("bigint")).dropna().distinct()
        location_schema = ddl_to_arrow_schema(_LOCATIONS_SCHEMA)
        doc_schema = ddl_to_arrow_schema(_DOCUMENTS_SCHEMA)
        by_bucket = _group_by_bucket(keys, self._buckets)
        locations = by_bucket.applyInArrow(
            lambda group: self._find(group, location_schema), _LOCATIONS_SCHEMA
        )
        sorted_locations = locations.repartition(max(len(self._shards), 1), "shard")
        sorted_locations = sorted_locations.sortWithinPartitions("shard", "offset")
        return sorted_locations.mapInArrow(
            lambda batches: self._fetch(batches, doc_schema), _DOCUMENTS_SCHEMA
        )

    def _find(self, lookup_keys: pa.Table, schema: pa.Schema) -> pa.Table:
        bucket = self._index.get(lookup_keys["bucket"][0].as_py())
        if bucket is None:
            return schema.empty_table()
        with _open(self._uri, bucket.file) as file:
            pilots = _read(file, PILOT_DTYPE, 0, cell_count(bucket.count))
            slots = _read(file, SLOT_DTYPE, 0, bucket.count, pilots.nbytes)
        keys = lookup_keys["doc_id"].to_numpy()
        entries = slots[
            hash_to_slots(keys, pilots[hash_to_cells(keys, bucket.count)], bucket.count)
        ]
        locations = pa.table(
            [keys, *(entries[name] for name in schema.names[1:])], schema=schema
        )
        return locations.filter(
            entries["fingerprint"] == splitmix64(keys, _FINGERPRINT_SEED)
        )

    def _fetch(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(find_run_offsets(batch["shard"].to_numpy())):
                locations = batch[start:end]
                shard = self._shards[locations["shard"][0].as_py()]
                with _open(self._uri, shard.file) as file:
                    for row_slice in iter_slices_by_size(
                        4 * locations["n_tokens"].to_numpy()
                    ):
                        arrays = self._documents(
                            file, shard.count, locations[row_slice]
                        )
                        yield pa.record_batch(arrays, schema=schema)

    def _documents(
        self, file: pa.NativeFile, shard_start: int, locations: pa.RecordBatch
    ) -> list:
        offsets = locations["offset"].to_numpy()
        sizes = locations["n_tokens"].to_numpy()
        output_offsets = sizes_to_offsets(sizes)
        # Coalesce documents that are contiguous in the file into a single read.
        runs = pairwise(find_run_offsets(offsets - output_offsets[:-1]))
        ids = [
            _read(file, self.id_type, offsets[a], output_offsets[b] - output_offsets[a])
            for a, b in runs
        ]
        ids = to_binary_array(np.concatenate(ids, dtype="<u4"), output_offsets)
        return [locations["doc_id"], shard_start + offsets, sizes, ids]


def write_token_store(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: Path,
    end_id: int,
    keys_per_bucket: int = KEYS_PER_BUCKET,
) -> TokenStore:
    """Tokenize each full text, append ``end_id``, and write a new store to ``output_dir``.

    The directory must be accessible to all executors and must not already contain a store.

    A null or empty text is stored as just ``end_id``. Rows with a null id are dropped, and rows
    with the same id are deduplicated to the greatest text. Other columns are ignored. Empty input
    gives an empty store.
    """
    spark = docs.sparkSession
    uri = str(Location(spark, output_dir))
    encoder = distribute_text_encoder(spark, tokenizer_path)
    id_type = "<u2" if max(encoder.get().largest_id, end_id) < 1 << 16 else "<u4"
    schema = ddl_to_arrow_schema(_CATALOG_SCHEMA)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        n_written = 0
        name = f"shards/{shard:06d}-{uuid4().hex}.bin"
        with _open_output_stream(uri, name) as file:
            for batch in chain([first_batch], batches):
                texts = to_large_string_array(batch["text"])
                for row_slice in iter_text_slices(texts):
                    ids, offsets = encoder.get()(texts[row_slice], end_id)
                    file.write(ids.astype(id_type))
                    doc_ids, sizes = batch["doc_id"][row_slice], np.diff(offsets)
                    location_columns = (
                        [shard] * len(sizes),
                        n_written + offsets[:-1],
                        sizes,
                        [name] * len(sizes),
                    )
                    yield pa.record_batch([doc_ids, *location_columns], schema=schema)
                    n_written += len(ids)

    def write_index(locations: pa.Table) -> pa.Table:
        keys = locations["doc_id"].to_numpy()
        bucket = locations["bucket"][0].as_py()
        pilots = find_pilots(keys)
        slots = np.zeros(len(keys), SLOT_DTYPE)
        slot_idx = hash_to_slots(
            keys, pilots[hash_to_cells(keys, len(keys))], len(keys)
        )
        slots["fingerprint"][slot_idx] = splitmix64(keys, _FINGERPRINT_SEED)
        for field in SLOT_DTYPE.names[1:]:
            slots[field][slot_idx] = locations[field].to_numpy()
        name = f"index/{bucket:06d}-{uuid4().hex}.mph"
        with _open_output_stream(uri, name) as file:
            file.write(pilots.tobytes() + slots.tobytes())
        return pa.table({"bucket": [bucket], "file": [name], "keys": [len(keys)]})

    texts = deduplicate_by_key(docs).select(
        F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
    )
    texts.orderBy("doc_id").mapInArrow(write_shard, _CATALOG_SCHEMA).write.parquet(
        f"{uri}/catalog"
    )
    catalog = spark.read.schema(_CATALOG_SCHEMA).parquet(f"{uri}/catalog")
    shards = sorted(
        catalog.groupBy("shard", "file").agg(F.sum("n_tokens"), F.count("*")).collect()
    )
    n_buckets = max(1, ceil(sum(shard[3] for shard in shards) / keys_per_bucket))
    by_bucket = _group_by_bucket(catalog.drop("file"), n_buckets)
    index = by_bucket.applyInArrow(
        write_index, "bucket bigint, file string, keys bigint"
    ).collect()

    shard_starts = sizes_to_offsets([shard[2] for shard in shards]).tolist()
    shards = [
        (shard.shard, shard.file, start) for shard, start in zip(shards, shard_starts)
    ]
    manifest = {
        "id_type": id_type,
        "shards": shards,
        "buckets": n_buckets,
        "index": sorted(index),
    }
    Location(spark, f"{uri}/manifest.json").write_text(json.dumps(manifest))
    return TokenStore(uri)


def _group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    return df.withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets))
    ).groupBy("bucket")


def _resolve_path(uri: str, name: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a file under a Hadoop-style directory URI."""
    if ":" not in uri.split("/")[0]:
        uri = f"file:{Path(uri).absolute()}"
    return FileSystem.from_uri(
        quote(f"{uri}/{name}", safe=":/@").replace("s3a://", "s3://", 1)
    )


def _open(uri: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_path(uri, name)
    return fs.open_input_file(path)


def _open_output_stream(uri: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_path(uri, name)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path)


def _read(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    """Read ``count`` values from index ``start`` of an array stored at ``byte_offset``."""
    data = file.read_at(
        int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(data, dtype, int(count))
