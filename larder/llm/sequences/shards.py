"""Store training sequences in their final, shuffled order as fixed-stride binary shards.

A keyed permutation assigns each sequence a slot, and each shard holds a contiguous range of slots.
A trainer reads the shards sequentially and can resume from any slot with a single seek.

The output folder contains `shard-NNNNNN.bin` files, a Parquet table `index` with per-slot metadata,
and `layout.json`, which is written last and serves as the commit marker.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from larder.errors import StorageError
from larder.frames import create_local_df
from larder.llm.sequences.feistel import permute
from larder.llm.support.columns import SLICE_BYTES, unique_column_name
from larder.llm.support.staging import staging
from larder.llm.support.task_files import create_file, open_file
from larder.sources.storage import Storage, join

_LAYOUT_FILE = "layout.json"
_INDEX_TABLE = "index"
_INDEX_COLUMNS = ("slot", "shard", "byte_offset", "n_tokens")
# `monotonically_increasing_id` stores the row number in these low bits and the partition id above.
_ROW_NUMBER_BITS = 33


class ShardLayout(NamedTuple):
    """Metadata for locating a slot. Sequences are right-padded to `length` with `pad_id`."""

    sequences: int
    length: int
    id_bytes: int
    pad_id: int
    shard_sequences: int
    key: str

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.length * self.id_bytes

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.shard_sequences)

    def slots(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        start = shard * self.shard_sequences
        return range(start, min(start + self.shard_sequences, self.sequences))


def write_shards(
    sequences_df: DataFrame,
    folder: str,
    *,
    key: str,
    length: int,
    id_bytes: int = 4,
    pad_id: int = 0,
    shard_sequences: int = 8_192,
    waves: int = 4,
) -> ShardLayout:
    """Write each row's binary `token_ids` to shards in a new folder, shuffled by `key`.

    The output order is determined by the key and the input order. Shards are written in up to
    `waves` passes. Each pass rereads the sequences but needs shuffle space only for its own shards.

    Every row gets a slot, including duplicates; null `token_ids` produce an all-padding slot. A
    sequence that does not fit a slot is rejected before any output is written. Empty input produces
    no shards. All other columns are written to the index, overwriting any existing `slot`, `shard`,
    `byte_offset` and `n_tokens` columns.
    """
    if min(length, id_bytes, shard_sequences, waves) < 1:
        raise ValueError("length, id_bytes, shard_sequences and waves must be positive")
    spark = sequences_df.sparkSession
    storage = Storage(spark)
    if storage.count(folder):
        raise StorageError(f"{folder} is not empty and is left as it is")
    token_ids = coalesce("token_ids", lit(b""))
    numbered_df = sequences_df.drop(*_INDEX_COLUMNS).withColumns(
        {
            "token_ids": token_ids,
            "n_tokens": F.length(token_ids) / id_bytes,
            "slot": monotonically_increasing_id(),
        }
    )
    with staging(spark, "sequences") as stage:
        numbered_df = stage(numbered_df)
        if not numbered_df.filter(
            f"n_tokens > {length} OR n_tokens % 1 != 0"
        ).isEmpty():
            raise ValueError(
                f"every sequence must be at most {length} ids of {id_bytes} bytes"
            )
        layout = ShardLayout(
            numbered_df.count(), length, id_bytes, pad_id, shard_sequences, key
        )
        slotted_df = _assign_slots(numbered_df, layout)
        shards_per_wave = max(-(-layout.shards // waves), 1)
        for first_shard in range(0, layout.shards, shards_per_wave):
            shards = range(
                first_shard, min(first_shard + shards_per_wave, layout.shards)
            )
            _write_wave(slotted_df, shards, storage.qualified(folder), layout)
        slotted_df.drop("token_ids").write.parquet(join(folder, _INDEX_TABLE))
    storage.commit_json(join(folder, _LAYOUT_FILE), layout._asdict())
    return layout


def read_layout(spark: SparkSession, folder: str) -> ShardLayout:
    """Read the layout of a committed shard folder."""
    storage = Storage(spark)
    if not storage.exists(join(folder, _LAYOUT_FILE)):
        raise StorageError(f"{folder} holds no finished shards")
    return ShardLayout(**storage.read_json(join(folder, _LAYOUT_FILE)))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each sequence's `slot`, `shard`, `byte_offset`, `n_tokens` and passthrough columns."""
    read_layout(spark, folder)
    return spark.read.parquet(join(folder, _INDEX_TABLE))


def read_shards(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read `slot` and padded `token_ids` in slot order, starting at `first_slot`."""
    layout = read_layout(spark, folder)
    uri = Storage(spark).qualified(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield from read_shard(uri, layout, shard, first_slot)

    shard_ids_df = spark.range(
        max(first_slot, 0) // layout.shard_sequences, layout.shards
    )
    return shard_ids_df.mapInArrow(read_partition, "slot long, token_ids binary")


def read_shard(
    folder_uri: str, layout: ShardLayout, shard: int, first_slot: int = 0
) -> Iterator[pa.RecordBatch]:
    """Read one shard sequentially, starting at `first_slot`. Does not require a Spark session."""
    slots = layout.slots(shard)
    batch_size = SLICE_BYTES // layout.stride + 1
    with open_file(_shard_path(folder_uri, shard)) as file:
        if file.size() != len(slots) * layout.stride:
            raise StorageError(f"shard {shard} of {folder_uri} has the wrong size")
        for start in range(max(first_slot, slots.start), slots.stop, batch_size):
            slot_ids = range(start, min(start + batch_size, slots.stop))
            file.seek((start - slots.start) * layout.stride)
            data = file.read_buffer(len(slot_ids) * layout.stride)
            ids = pa.Array.from_buffers(
                pa.binary(layout.stride), len(slot_ids), [None, data]
            )
            yield pa.record_batch(
                {"slot": pa.array(slot_ids), "token_ids": ids.cast(pa.binary())}
            )


def _shard_path(folder: str, shard: int) -> str:
    return join(folder, f"shard-{shard:06d}.bin")


def _assign_slots(df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Make row numbers contiguous across partitions and permute them into slots, without a sort."""
    partition_col, offset_col = (
        unique_column_name(name, df) for name in ("part", "shift")
    )
    with_partition_df = df.withColumn(
        partition_col, shiftright("slot", _ROW_NUMBER_BITS)
    )
    offsets, preceding_rows = [], 0
    for partition_id, count in sorted(
        with_partition_df.groupBy(partition_col).count().collect()
    ):
        offsets.append(
            (partition_id, preceding_rows - (partition_id << _ROW_NUMBER_BITS))
        )
        preceding_rows += count
    offsets_df = create_local_df(
        df.sparkSession, offsets, f"{partition_col} long, {offset_col} long"
    )

    @arrow_udf("long")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permute(row_numbers.to_numpy(), layout.sequences, layout.key))

    slotted_df = with_partition_df.join(
        broadcast(offsets_df), partition_col
    ).withColumn(
        "slot", permute_row_numbers.asNondeterministic()(col("slot") + col(offset_col))
    )
    return slotted_df.drop(partition_col, offset_col).withColumns(
        {
            "shard": expr(f"slot DIV {layout.shard_sequences}"),
            "byte_offset": col("slot") % layout.shard_sequences * layout.stride,
            "n_tokens": col("n_tokens").cast("long"),
        }
    )


def _write_wave(
    slotted_df: DataFrame, shards: range, folder_uri: str, layout: ShardLayout
) -> None:
    """Write the given shards, one per task. Task retries are idempotent."""
    padding = layout.pad_id.to_bytes(layout.id_bytes, "little") * layout.length

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch, rows_written = next(batches), 0
        shard = first_batch["slot"][0].as_py() // layout.shard_sequences
        with create_file(_shard_path(folder_uri, shard)) as file:
            for batch in chain([first_batch], batches):
                for token_ids in batch["token_ids"]:
                    data = token_ids.as_py()
                    file.write(data + padding[len(data) :])
                rows_written += batch.num_rows
            if rows_written != len(layout.slots(shard)):
                raise StorageError(f"shard {shard} got {rows_written} sequences")
        yield pa.record_batch({"shard": [shard]})

    wave_df = (
        slotted_df.filter(col("shard").between(shards.start, shards.stop - 1))
        .select(
            "slot", "token_ids", (col("shard") - shards.start).cast("int").alias("task")
        )
        .repartitionById(len(shards), "task")
    )
    result_rdd = (
        wave_df.sortWithinPartitions("slot")
        .mapInArrow(write_partition, "shard long")
        .rdd
    )
    result_rdd.collect()
    result_rdd.cleanShuffleDependencies(blocking=True)
