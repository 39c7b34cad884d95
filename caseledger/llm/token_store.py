"""Token ids as raw binary shards, with a minimal perfect hash index from documents to offsets.

Directory layout::

    shard-*.ids     raw little-endian token ids, in ascending order of doc_id
    index-*.mph     the pilots of a minimal perfect hash, followed by one record per slot
    keys/           the stored keys as Parquet, for full scans
    manifest.json   the id dtype and file listing; written last to commit the store

A document's key is its nullable ``doc_id`` plus a zero-based ``copy`` number that distinguishes
rows with the same id. Each task attempt writes to a unique filename, and the manifest lists only
files from attempts that Spark accepted, so a lost executor leaves at worst an orphaned file.
"""

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    shiftleft,
    xxhash64,
)

from caseledger.files import Folder
from caseledger.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_batches,
    iter_sorted_groups,
    sanitize_text,
)
from caseledger.llm.perfect_hash import (
    PILOT_DTYPE,
    find_pilots,
    fingerprints,
    pilot_indices,
    pilot_count,
    slots,
)
from caseledger.llm.token_ids import SLICE_LIMITS, Encoder
from caseledger.operators import skew
from caseledger.workspace import materialize, short_lived

_INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
_TOKEN_LOCATION_SCHEMA = "shard int, offset long, n_tokens int"
_TOKENS_PER_READ = 1 << 20


class _Shard(NamedTuple):
    file: str
    start: int


class _Index(NamedTuple):
    file: str
    key_count: int


def write_token_store(
    documents: DataFrame, encoder: Encoder, path: str, keys_per_index: int = 1 << 16
) -> "TokenStore":
    """Encode the ``text`` of every document and write a new store at ``path``.

    ``path`` must not exist, and all executors must be able to access it through PyArrow. Null or
    empty text is stored as just the end id. Null ids sort first, and rows with the same id are
    ordered by a hash of their text. Other columns are ignored, and empty input produces an empty
    store. One shard is written per range partition.
    """
    folder = Folder(documents.sparkSession, path)
    if folder.exists():
        raise FileExistsError(path)
    path = folder.create().uri()
    sort_keys = ("doc_id", xxhash64("text"))
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    write_results = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_shard, encoder, path),
            f"doc_id long, file string, {_TOKEN_LOCATION_SCHEMA}",
        )
    )
    with short_lived():
        locations = materialize(write_results, "token-places")
        shard_stats = (
            locations.groupBy("shard", "file")
            .agg(F.sum("n_tokens"), F.count("*"))
            .collect()
        )
        shards, start = {}, 0
        for shard_id, file, n_tokens, _ in sorted(shard_stats):
            shards[shard_id], start = _Shard(file, start), start + n_tokens
        index_count = sum(n_rows for *_, n_rows in shard_stats) // keys_per_index + 1
        entries = materialize(
            _with_copy_numbers(locations.drop("file")), "token-entries"
        )
        entries.select("doc_id", "copy").write.parquet(f"{path}/keys")
        indexes = entries.repartitionById(
            index_count, _index_partition_id(index_count)
        ).mapInArrow(
            partial(_write_index, path), "number long, file string, key_count long"
        )
        manifest = {
            "dtype": encoder.dtype.str,
            "shards": shards,
            "index_count": index_count,
            "indexes": {
                index_id: _Index(*rest) for index_id, *rest in indexes.collect()
            },
        }
    with _open_output_stream(path, "manifest.json") as file:
        file.write(json.dumps(manifest).encode())
    return TokenStore(path)


class TokenStore:
    """A token store reader. :meth:`get` needs no Spark session, so data loaders can call it."""

    def __init__(self, path: str):
        self.path = path
        with _open(path, "manifest.json") as file:
            manifest = json.loads(file.read())
        self._dtype = np.dtype(manifest["dtype"])
        self._shards = {
            int(i): _Shard(*shard) for i, shard in manifest["shards"].items()
        }
        self._indexes = {
            int(i): _Index(*index) for i, index in manifest["indexes"].items()
        }
        self._index_count = manifest["index_count"]

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Takes three reads at any store size."""
        partition_key = f"{copy}" if doc_id is None else f"{doc_id}:{copy}"
        index = self._indexes.get(
            zlib.crc32(partition_key.encode()) % self._index_count
        )
        if index is None:
            return None
        key = _key_words(pa.array([doc_id], pa.int64()), pa.array([copy]))
        with _open(self.path, index.file) as file:
            pilot = _read(file, PILOT_DTYPE, pilot_indices(key, index.key_count)[0], 1)
            slot = slots(key, pilot, index.key_count)[0]
            record = _read(
                file, _INDEX_RECORD_DTYPE, slot, 1, skip=_pilot_bytes(index)
            )[0]
        if record["fingerprint"] != fingerprints(key)[0]:
            return None
        with _open(self.path, self._shards[record["shard"]].file) as file:
            return _read(file, self._dtype, record["offset"], record["n_tokens"])

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.schema("doc_id long, copy long").parquet(f"{self.path}/keys")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up token ids by ``doc_id`` and ``copy``, dropping keys that are not in the index.

        Returns the keys with ``start`` (the document's global token offset), ``n_tokens`` and
        ``token_ids`` (little-endian unsigned 32-bit integers).
        """
        lookup_keys = keys.filter(col("copy").isNotNull()).select(
            col("doc_id").cast("long"), col("copy").cast("long")
        )
        return (
            lookup_keys.withColumn("index", _index_partition_id(self._index_count))
            .repartitionById(self._index_count, "index")
            .mapInArrow(
                self._locate, f"doc_id long, copy long, {_TOKEN_LOCATION_SCHEMA}"
            )
            .repartitionById(max(self._shards, default=0) + 1, "shard")
            .sortWithinPartitions("offset")
            .mapInArrow(
                self._load,
                "doc_id long, copy long, start long, n_tokens long, token_ids binary",
            )
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index_id, key_batches in iter_sorted_groups(batches, "index"):
            if (index := self._indexes.get(index_id)) is None:
                continue
            n_keys = index.key_count
            with _open(self.path, index.file) as file:
                pilots = _read(file, PILOT_DTYPE, 0, pilot_count(n_keys))
                records = _read(
                    file, _INDEX_RECORD_DTYPE, 0, n_keys, skip=_pilot_bytes(index)
                )
            for batch in key_batches:
                keys = _key_words(batch["doc_id"], batch["copy"])
                entries = records[
                    slots(keys, pilots[pilot_indices(keys, n_keys)], n_keys)
                ]
                columns = {name: batch[name] for name in ("doc_id", "copy")}
                columns |= {
                    name: entries[name] for name in ("shard", "offset", "n_tokens")
                }
                yield pa.record_batch(columns).filter(
                    entries["fingerprint"] == fingerprints(keys)
                )

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, location_batches in iter_sorted_groups(batches, "shard"):
            shard = self._shards[shard_id]
            with _open(self.path, shard.file) as file:
                for rows in _coalesce_reads(location_batches):
                    offsets = rows["offset"].to_numpy()
                    lengths = rows["n_tokens"].to_numpy().astype(np.int64)
                    relative_offsets = offsets - offsets[0]
                    buffer = _read(
                        file,
                        self._dtype,
                        offsets[0],
                        relative_offsets[-1] + lengths[-1],
                    )
                    ids = buffer[concat_ranges(relative_offsets, lengths)].astype("<u4")
                    yield pa.record_batch(
                        {
                            "doc_id": rows["doc_id"],
                            "copy": rows["copy"],
                            "start": shard.start + offsets,
                            "n_tokens": lengths,
                            "token_ids": to_binary_array(
                                ids, lengths_to_offsets(lengths)
                            ),
                        }
                    )


def _coalesce_reads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group nearby locations, already sorted by offset, into batches small enough for one read."""
    for batch in batches:
        offset_bucket = batch["offset"].to_numpy() // _TOKENS_PER_READ
        size_bucket = np.cumsum(batch["n_tokens"].to_numpy()) // _TOKENS_PER_READ
        starts = np.flatnonzero(run_start_mask(offset_bucket, size_bucket))
        yield from (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        )


def _write_shard(
    encoder: Encoder, path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_id, filename = _make_attempt_filename("shard", "ids")
    tokens_written = 0
    with _open_output_stream(path, filename) as file:
        for batch in slice_batches(batches, **SLICE_LIMITS):
            ids, offsets = encoder.encode(batch["text"])
            file.write(ids.data)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(filename, len(batch)),
                    "shard": np.full(len(batch), shard_id, np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets).astype(np.int32),
                }
            )
            tokens_written += len(ids)


def _with_copy_numbers(locations: DataFrame) -> DataFrame:
    keyed = locations.withColumns(
        {
            "label": coalesce(col("doc_id").cast("string"), lit("")),
            "place": shiftleft(col("shard").cast("long"), 40) + col("offset"),
        }
    )
    numbered = skew.with_window_scans(
        keyed, ["label"], "place", copy=skew.preceding_sum_scan(lit(1))
    )
    return numbered.drop("label", "place")


def _write_index(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (buffered_batches := list(batches)):
        return
    entries = pa.concat_batches(buffered_batches)
    keys = _key_words(entries["doc_id"], entries["copy"])
    pilots = find_pilots(keys)
    slot_idx = slots(keys, pilots[pilot_indices(keys, len(keys))], len(keys))
    records = np.empty(len(keys), _INDEX_RECORD_DTYPE)
    records["fingerprint"][slot_idx] = fingerprints(keys)
    for field in ("offset", "shard", "n_tokens"):
        records[field][slot_idx] = entries[field].to_numpy()
    index_id, filename = _make_attempt_filename("index", "mph")
    with _open_output_stream(path, filename) as file:
        file.write(pilots.tobytes() + records.tobytes())
    yield pa.record_batch(
        {"number": [index_id], "file": [filename], "key_count": [len(keys)]}
    )


def _index_partition_id(index_count: int) -> Column:
    """Return a key's index partition. Must match the non-Spark logic in :meth:`TokenStore.get`."""
    return (crc32(concat_ws(":", "doc_id", "copy").cast("binary")) % index_count).cast(
        "int"
    )


def _key_words(doc_ids: pa.Array, copy_numbers: pa.Array) -> np.ndarray:
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    words = [doc_ids.fill_null(0).to_numpy(), 2 * copy_numbers.to_numpy() + has_id]
    return np.column_stack(words).view(np.uint64)


def _pilot_bytes(index: _Index) -> int:
    return PILOT_DTYPE.itemsize * pilot_count(index.key_count)


def _make_attempt_filename(prefix: str, extension: str) -> tuple[int, str]:
    partition_id = TaskContext.get().partitionId()
    return (
        partition_id,
        f"{prefix}-{partition_id:06d}-{uuid.uuid4().hex[:12]}.{extension}",
    )


def _locate_file(folder: str, filename: str) -> tuple[FileSystem, str]:
    # PyArrow uses the s3 URI scheme where Hadoop uses s3a.
    uri = re.sub("^s3a:", "s3:", folder) if ":/" in folder else os.path.abspath(folder)
    fs, base_path = FileSystem.from_uri(uri)
    return fs, f"{base_path}/{filename}"


def _open_output_stream(folder: str, filename: str) -> pa.NativeFile:
    fs, path = _locate_file(folder, filename)
    return fs.open_output_stream(path, compression=None)


def _open(folder: str, filename: str) -> pa.NativeFile:
    fs, path = _locate_file(folder, filename)
    return fs.open_input_file(path)


def _read(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    itemsize = dtype.itemsize
    return np.frombuffer(
        file.read_at(int(count) * itemsize, skip + int(start) * itemsize), dtype
    )
