"""Shuffle one small record per token without the overhead of a Spark row per token.

A task sorts its integer records by destination shard and emits one compressed *shuffle block* per
shard, in the ``parcel`` column. Spark shuffles and groups the blocks. With very many shards, blocks
would shrink to single records, so a task never writes to more than ``FAN_OUT`` destinations. Beyond
that, records pass through intermediate shuffle stages that each narrow the shard range by that factor.
"""

import struct
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import run_offsets, sort_order
from starloom.llm.tasks import Columns, batch_builder
from starloom.operators.lookups import broadcast_if_small, join_lookup
from starloom.operators.staging import shuffle_partitions

SHUFFLE_BLOCK_SCHEMA = "shard long, parcel binary"
FAN_OUT = 1024
SHARD_RECORDS = 1_000_000

# Header of each packed column: length, base value, delta-encoding flag and number of byte planes.
_HEADER = struct.Struct("<qq?B")
_PLANE_SIZE = struct.Struct("<I")


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress 64-bit integer columns one byte plane at a time, delta-encoding sorted columns."""
    compress = zstandard.ZstdCompressor(level=1).compress
    parts = []
    for column in columns:
        column = column.astype(np.int64, copy=False)
        base = int(column.min()) if len(column) else 0
        ascending = bool((column[1:] >= column[:-1]).all())
        deltas = (np.diff(column, prepend=base) if ascending else column - base).astype(
            "<u8"
        )
        width = (int(deltas.max(initial=0)).bit_length() + 7) // 8
        parts.append(_HEADER.pack(len(column), base, ascending, width))
        for plane in range(width):
            compressed = compress(np.ascontiguousarray(deltas.view(np.uint8)[plane::8]))
            parts += [_PLANE_SIZE.pack(len(compressed)), compressed]
    return b"".join(parts)


def unpack(packed: bytes) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    columns, offset = [], 0
    while offset < len(packed):
        length, base, ascending, width = _HEADER.unpack_from(packed, offset)
        offset += _HEADER.size
        deltas = np.zeros(length, "<i8")
        for plane in range(width):
            (size,) = _PLANE_SIZE.unpack_from(packed, offset)
            offset += _PLANE_SIZE.size + size
            deltas.view(np.uint8)[plane::8] = np.frombuffer(
                decompress(packed[offset - size : offset]), np.uint8
            )
        columns.append((np.cumsum(deltas) if ascending else deltas) + base)
    return columns


def deserialize_blocks(blocks: pa.Table) -> list[np.ndarray]:
    """Unpack a shard's shuffle blocks and concatenate their columns. Requires at least one block.

    Blocks arrive in arbitrary order. Sorting them ensures that a retried task emits identical blocks.
    """
    unpacked = map(unpack, sorted(blocks["parcel"].to_pylist()))
    return [np.concatenate(chunks) for chunks in zip(*unpacked)]


@dataclass(frozen=True)
class Exchange:
    """A shuffle of integer records to the shards 0 to ``shards - 1``."""

    shards: int
    fan_out: int = FAN_OUT

    @classmethod
    def sized_for(cls, spark: SparkSession, n_records: int) -> "Exchange":
        """Create an exchange with at least one shard per shuffle partition, each sized to fit in task memory."""
        return cls(max(shuffle_partitions(spark), -(-n_records // SHARD_RECORDS)))

    def send(self, shard: np.ndarray, *columns: np.ndarray) -> Columns:
        """Pack records into ``SHUFFLE_BLOCK_SCHEMA`` blocks routed by ``shard``. Called inside a task."""
        return _serialize_blocks(shard, columns, self._spans()[0])

    def receive(
        self,
        blocks: DataFrame,
        func: Callable[..., Columns],
        schema: str,
        width: int = 0,
    ) -> DataFrame:
        """Call ``func(shard, *columns)`` on all records of each shard.

        Empty shards are skipped unless ``width`` is set, in which case they get that many empty columns.
        """
        blocks = self._delivered(blocks)
        if width:
            empty_block = F.lit(pack([np.empty(0)] * width))
            blocks = blocks.union(
                blocks.sparkSession.range(self.shards).select("id", empty_block)
            )
        return _apply_per_shard(blocks, func, schema)

    def consult(
        self,
        blocks: DataFrame,
        tables: DataFrame,
        func: Callable[..., Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup records with their shard's packed lookup table and call ``func(shard, table, *columns)``.

        ``tables`` has one row per ``shard``, with the ``table`` and its replica count, ``copies``. Each
        shard's blocks are salted across its replicas, so a skewed shard is spread over multiple tasks.
        """
        build_batch = batch_builder(schema)

        def process_cogroup(shard_blocks: pa.Table, lookup_rows: pa.Table) -> pa.Table:
            if not len(shard_blocks):
                return pa.table({})
            table = unpack(lookup_rows["table"][0].as_py())
            return pa.table(
                build_batch(
                    func(
                        shard_blocks["shard"][0].as_py(),
                        table,
                        *deserialize_blocks(shard_blocks),
                    )
                )
            )

        salted_blocks = join_lookup(
            self._delivered(blocks),
            broadcast_if_small(tables.select("shard", "copies")),
            ["shard"],
        )
        salted_blocks = salted_blocks.selectExpr(
            "shard", "pmod(xxhash64(parcel), copies) AS copy", "parcel"
        )
        replicated_tables = tables.selectExpr(
            "shard AS home", "explode(sequence(0L, copies - 1)) AS copy", "`table`"
        )
        return (
            salted_blocks.groupBy("shard", "copy")
            .cogroup(replicated_tables.groupBy("home", "copy"))
            .applyInArrow(process_cogroup, schema)
        )

    def _delivered(self, blocks: DataFrame) -> DataFrame:
        for span in self._spans()[1:]:
            blocks = _apply_per_shard(
                blocks, _make_forwarder(span), SHUFFLE_BLOCK_SCHEMA
            )
        return blocks

    def _spans(self) -> list[int]:
        """Return the number of shards that one block covers at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def _serialize_blocks(
    shard: np.ndarray, columns: Sequence[np.ndarray], span: int
) -> Columns:
    """Build one block per range of ``span`` shards, hashed to a shard in that range that forwards its records."""
    order = sort_order(shard // span)
    range_starts = shard[order] // span * span
    columns = [column[order] for column in ((shard, *columns) if span > 1 else columns)]
    offsets = run_offsets(range_starts)
    blocks = [
        pack([column[start:end] for column in columns])
        for start, end in zip(offsets, offsets[1:])
    ]
    return [
        range_starts[offsets[:-1]]
        + np.array([zlib.crc32(block) % span for block in blocks], np.int64),
        blocks,
    ]


def _make_forwarder(span: int) -> Callable[..., Columns]:
    return lambda _, shard, *columns: _serialize_blocks(shard, columns, span)


def _apply_per_shard(
    blocks: DataFrame, func: Callable[..., Columns], schema: str
) -> DataFrame:
    build_batch = batch_builder(schema)

    def process_shard(shard_blocks: pa.Table) -> pa.Table:
        return pa.table(
            build_batch(
                func(
                    shard_blocks["shard"][0].as_py(), *deserialize_blocks(shard_blocks)
                )
            )
        )

    return blocks.groupBy("shard").applyInArrow(process_shard, schema)
