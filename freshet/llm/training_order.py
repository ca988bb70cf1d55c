"""Writes token sequences to binary shards in the order in which a trainer will read them.

A keyed permutation assigns each sequence a slot without a global sort or a lookup table. Slot s is stored in shard
``s // sequences_per_shard`` at a fixed stride, so a trainer reads sequentially and can resume from just a slot number.
"""

import hashlib
import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from freshet.llm.batches import lengths_to_offsets, ranges, iter_slices, to_binary
from freshet.llm.documents import sanitize_text
from freshet.llm.hashing import mix64
from freshet.llm.tokens import (
    Vocabulary,
    CachingWordEncoder,
    make_worker_encoder_getter,
)
from freshet.sources.locations import StoragePath
from freshet.sources.tables import write_table

MANIFEST_FILE = "manifest.json"
FEISTEL_ROUNDS = 8
_SEQUENCES_SCHEMA = (
    "part int, number long, n_tokens long, doc_ids array<long>, ids binary"
)
_SLOTTED_SEQUENCES_SCHEMA = (
    "sequence_no long, slot long, n_tokens long, doc_ids array<long>, frame binary"
)
_INDEX_SCHEMA = pa.schema(
    {
        "sequence_no": pa.int64(),
        "slot": pa.int64(),
        "shard": pa.string(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "crc32": pa.int64(),
    }
)


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)`` determined by ``key``.

    A Feistel network permutes the smallest domain with an even bit width that covers ``size``. Out-of-range results
    are re-encrypted until they are in range (cycle-walking), which takes fewer than four passes on average.
    """

    size: int
    key: str

    def __call__(self, indices: np.ndarray) -> np.ndarray:
        if ((indices < 0) | (indices >= self.size)).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} can be permuted")
        values = self._encrypt(indices.astype(np.uint64))
        while (out_of_range := values >= self.size).any():
            values[out_of_range] = self._encrypt(values[out_of_range])
        return values.astype(np.int64)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        half_bits = math.ceil((self.size - 1).bit_length() / 2)
        mask = 2**half_bits - 1
        left, right = values >> half_bits, values & mask
        for round_key in np.frombuffer(
            hashlib.shake_256(self.key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
        ):
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        return (left << half_bits) | right


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to locate a slot. It is written as the manifest once all shards are complete."""

    n_sequences: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def n_shards(self) -> int:
        return math.ceil(self.n_sequences / self.sequences_per_shard)

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard, row = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:08d}.bin", row * self.stride


def write_training_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: StoragePath,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
) -> DataFrame:
    """Tokenize documents, split them into fixed-length sequences and write them to ``folder``, shuffled by ``key``.

    Returns the stored index, with one row per sequence: ``sequence_no`` before shuffling, ``slot``, ``shard``,
    ``byte_offset``, ``n_tokens`` excluding padding, its ``doc_ids``, and the ``crc32`` of its bytes. Token ids are
    little-endian uint16 if the vocabulary fits, otherwise uint32. The folder must be new and writable by PyArrow.

    Each partition of ``docs`` is concatenated in row order. The end id follows every document and pads the partition's
    last sequence, so the same partitions and key produce the same files. A null or empty text yields only the end id,
    rows with null or duplicate ids are written like any other, and empty input produces a manifest with no shards.
    """
    if folder.exists():
        raise FileExistsError(f"{folder.path} exists already")
    spark = docs.sparkSession
    id_type = "<u2" if vocabulary.size <= 2**16 else "<u4"
    staging = StoragePath.fresh(spark, "sequences")
    get_encoder = make_worker_encoder_getter(spark, vocabulary)
    docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text")).mapInArrow(
        lambda batches: _split_into_sequences(
            batches, get_encoder(), sequence_length, id_type
        ),
        _SEQUENCES_SCHEMA,
    ).write.parquet(staging.path, compression="zstd")
    sequences_df = spark.read.schema(_SEQUENCES_SCHEMA).parquet(staging.path)

    partition_sizes = dict(sorted(sequences_df.groupBy("part").count().collect()))
    partition_offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )
    layout = ShardLayout(
        sum(partition_sizes.values()), sequence_length, sequences_per_shard, id_type
    )
    permutation = FeistelPermutation(layout.n_sequences, key)
    path = folder.path

    n_partitions = max(
        min(layout.n_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))), 1
    )
    partition_id = F.expr(
        f"int((slot div {sequences_per_shard}) * {n_partitions} div {max(layout.n_shards, 1)})"
    )
    index_df = (
        sequences_df.mapInArrow(
            lambda batches: _assign_slots(batches, partition_offsets, permutation),
            _SLOTTED_SEQUENCES_SCHEMA,
        )
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("slot")
        .mapInArrow(
            lambda batches: _write_shards(batches, path, layout),
            from_arrow_schema(_INDEX_SCHEMA),
        )
    )
    folder.make_folder()
    stored_index_df = write_table(index_df, folder / "index")
    (folder / MANIFEST_FILE).write_once(
        lambda temp_path: temp_path.write_json(asdict(layout))
    )
    return stored_index_df


def read_training_shards(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences of a completed shard folder, starting at ``first_slot``. No Spark session is required."""
    file_system, folder = FileSystem.from_uri(path)
    with file_system.open_input_stream(f"{folder}/{MANIFEST_FILE}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    slot = first_slot
    while slot < layout.n_sequences:
        shard_name, offset = layout.locate(slot)
        n_remaining = min(
            layout.sequences_per_shard - offset // layout.stride,
            layout.n_sequences - slot,
        )
        with file_system.open_input_file(f"{folder}/{shard_name}") as shard:
            shard.seek(offset)
            for _ in range(n_remaining):
                yield np.frombuffer(
                    shard.read(layout.stride), layout.id_type, layout.sequence_length
                )
        slot += n_remaining


def _split_into_sequences(
    batches: Iterator[pa.RecordBatch],
    encoder: CachingWordEncoder,
    sequence_length: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    """Split one partition into numbered sequences, carrying leftover tokens over to the next slice."""
    n_sequences = 0
    ids = np.empty(0, id_type)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.empty(0, np.int64)
    for batch in iter_slices(batches):
        tokens = encoder.encode(batch["text"])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        doc_ends = np.append(doc_ends, len(ids) + tokens.document_offsets[1:])
        ids = np.append(ids, tokens.ids.astype(id_type))
        n_used = len(ids) - len(ids) % sequence_length
        yield _build_sequences_batch(
            ids[:n_used], doc_ids, doc_ends, sequence_length, n_sequences
        )
        n_sequences += n_used // sequence_length
        ids = ids[n_used:]
        doc_ids = doc_ids.filter(doc_ends > n_used)
        doc_ends = doc_ends[doc_ends > n_used] - n_used
    if len(ids):
        padded = np.pad(
            ids, (0, sequence_length - len(ids)), constant_values=encoder.end_id
        )
        yield _build_sequences_batch(
            padded, doc_ids, doc_ends, sequence_length, n_sequences
        )


def _build_sequences_batch(
    ids: np.ndarray,
    doc_ids: pa.Array,
    doc_ends: np.ndarray,
    sequence_length: int,
    first_number: int,
) -> pa.RecordBatch:
    offsets = np.arange(0, len(ids) + 1, sequence_length)
    starts = offsets[:-1]
    ends = np.minimum(offsets[1:], doc_ends[-1])
    first_doc_indices = np.searchsorted(doc_ends, starts, "right")
    n_docs = np.searchsorted(doc_ends, ends) + 1 - first_doc_indices
    return pa.record_batch(
        {
            "part": np.full(len(starts), TaskContext.get().partitionId(), np.int32),
            "number": first_number + np.arange(len(starts)),
            "n_tokens": ends - starts,
            "doc_ids": pa.ListArray.from_arrays(
                lengths_to_offsets(n_docs),
                doc_ids.take(ranges(first_doc_indices, n_docs)),
            ),
            "ids": to_binary(ids, offsets),
        }
    )


def _assign_slots(
    batches: Iterator[pa.RecordBatch],
    partition_offsets: dict[int, int],
    permutation: FeistelPermutation,
) -> Iterator[pa.RecordBatch]:
    """Assign each sequence a slot and compress it, since Spark's default shuffle codec compresses token ids poorly."""
    compressor = zstandard.ZstdCompressor()
    for batch in iter_slices(batches, "ids"):
        sequence_numbers = batch["number"].to_numpy() + [
            partition_offsets[partition_id]
            for partition_id in batch["part"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "sequence_no": sequence_numbers,
                "slot": permutation(sequence_numbers),
                "n_tokens": batch["n_tokens"],
                "doc_ids": batch["doc_ids"],
                "frame": pa.array(
                    map(compressor.compress, batch["ids"].to_pylist()), pa.binary()
                ),
            }
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch], path: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Write one partition's shards, renaming each from a temporary file once complete. Retries are idempotent."""
    file_system, folder = FileSystem.from_uri(path)
    decompressor = zstandard.ZstdDecompressor()
    records = (
        record
        for batch in iter_slices(batches, "frame")
        for record in batch.to_pylist()
    )
    located_records = (
        record | dict(zip(("shard", "byte_offset"), layout.locate(record["slot"])))
        for record in records
    )
    for shard_name, shard_records in groupby(located_records, itemgetter("shard")):
        temp_path = f"{folder}/_pending-{uuid.uuid4().hex}"
        index_rows = []
        with file_system.open_output_stream(temp_path, buffer_size=2**20) as shard:
            for record in shard_records:
                ids = decompressor.decompress(record.pop("frame"))
                shard.write(ids)
                index_rows.append(record | {"crc32": zlib.crc32(ids)})
        file_system.move(temp_path, f"{folder}/{shard_name}")
        yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)
