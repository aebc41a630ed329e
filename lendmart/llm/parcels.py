"""Shuffle large numbers of small records, such as n-grams, as compressed columnar batches instead of individual rows.

Spark performs the shuffle. A sender serialises all its records for one address into a single message row, which costs
a few bytes per record, compared with dozens for a separate row.
"""

import json
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from lendmart.llm.arrays import run_bounds
from lendmart.llm.tasks import map_groups

# Named arrays of integers or booleans.
Columns = dict[str, np.ndarray]

MESSAGE_SCHEMA = "address long, parcel binary"

# Maximum number of destination addresses per sender.
FAN_OUT = 512

# Reused because creating these takes longer than serialising a message. Safe, as workers run one task at a time.
_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


def _delta_encode(values: np.ndarray) -> tuple[int, bool, list[bytes]]:
    """Return a column's minimum, whether it is delta-encoded, and its byte planes, least significant first.

    Sorted columns store consecutive deltas; other columns store offsets from the minimum.
    """
    if not len(values):
        return 0, False, []
    min_value = int(values[values.argmin()])
    max_value = int(values[values.argmax()])
    base = min_value % (1 << 8 * values.itemsize)
    if min_value == max_value:
        return base, False, []
    unsigned = values.view(f"<u{values.itemsize}") - base
    is_sorted = bool(
        values[0] == min_value
        and values[-1] == max_value
        and (values[1:] >= values[:-1]).all()
    )
    if is_sorted:
        unsigned[1:] = unsigned[1:] - unsigned[:-1]
    width = (
        (int(unsigned.max()) if is_sorted else max_value - min_value).bit_length() + 7
    ) // 8
    return (
        base,
        is_sorted,
        [
            (unsigned >> 8 * byte_index).astype(np.uint8).tobytes()
            for byte_index in range(width)
        ],
    )


def serialise_columns(columns: Columns) -> bytes:
    """Serialise columns to bytes by delta-encoding each one and compressing its byte planes."""
    layout, planes = [], []
    for name, values in columns.items():
        base, is_sorted, column_planes = _delta_encode(values)
        layout.append(
            (name, values.dtype.str, len(values), base, is_sorted, len(column_planes))
        )
        planes += column_planes
    stream = _COMPRESSOR.compressobj(size=sum(map(len, planes)))
    parts = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([json.dumps(layout).encode(), b"\n", *parts, stream.flush()])


def deserialise_columns(payload: bytes) -> Columns:
    header, _, compressed = payload.partition(b"\n")
    planes = np.frombuffer(_DECOMPRESSOR.decompress(compressed), np.uint8)
    columns = {}
    for name, dtype, size, base, is_sorted, width in json.loads(header):
        unsigned = np.zeros(size, f"<u{np.dtype(dtype).itemsize}")
        for byte_index in range(width):
            unsigned.view(np.uint8)[byte_index :: unsigned.itemsize], planes = (
                planes[:size],
                planes[size:],
            )
        if is_sorted and width:
            np.cumsum(unsigned, out=unsigned)
        unsigned += base
        columns[name] = unsigned.view(dtype)
    return columns


def deserialise_and_concat(messages: pa.Table) -> Columns:
    """Deserialise messages and concatenate the columns common to all of them. Empty input returns no columns."""
    parts = [deserialise_columns(payload.as_py()) for payload in messages["parcel"]]
    names = sorted(set.intersection(*map(set, parts))) if parts else []
    return {name: np.concatenate([part.pop(name) for part in parts]) for name in names}


def select(records: Columns, rows: np.ndarray | slice) -> Columns:
    return {name: values[rows] for name, values in records.items()}


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to receivers numbered from 0.

    In an all-to-all shuffle, messages would shrink to single records as the corpus grows. With more than
    ``fan_out`` receivers, messages are therefore routed in multiple hops, and merged and repartitioned at each hop.
    """

    receivers: int
    fan_out: int = FAN_OUT

    @property
    def _spans(self) -> list[int]:
        """The number of receivers covered by one address after each hop."""
        hops = max(1, math.ceil(math.log(self.receivers, self.fan_out)))
        base = math.ceil(self.receivers ** (1 / hops))
        return [base**remaining for remaining in reversed(range(hops))]

    def send(self, sender: int, receivers: np.ndarray, records: Columns) -> dict:
        """Return rows of MESSAGE_SCHEMA. Records gain a ``sender`` column so that receivers can reply."""
        addresses = {
            "sender": np.full(len(receivers), sender, np.int32),
            "receiver": receivers.astype(np.int32),
        }
        return _partition_items(sender, self._spans[0], records | addresses)

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Relay messages through the remaining hops until each is addressed to its final receiver."""
        for span in self._spans[1:]:
            messages = map_groups(
                messages, "address", _make_relay(span), MESSAGE_SCHEMA
            )
        return messages

    def receive(
        self,
        messages: DataFrame,
        handler: Callable[[int, Columns], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        """Call ``handler`` with the id and records of each receiver that has at least one message."""
        delivered = self.deliver(messages)
        return map_groups(
            delivered,
            "address",
            lambda receiver, table: handler(receiver, deserialise_and_concat(table)),
            schema,
        )


def _make_relay(span: int) -> Callable[[int, pa.Table], list[dict]]:
    return lambda relay, table: [
        _partition_items(relay, span, deserialise_and_concat(table))
    ]


def _partition_items(origin: int, span: int, records: Columns) -> dict:
    groups = records["receiver"] // span
    # Each origin sends to only a few groups, and a stable sort of 16-bit integers takes linear time.
    order = np.argsort(groups.astype(np.uint16), kind="stable")
    groups, records = groups[order], select(records, order)
    bounds = run_bounds(groups)
    return {
        "address": groups[bounds[:-1]].astype(np.int64) * span + origin % span,
        "parcel": [
            serialise_columns(select(records, slice(start, stop)))
            for start, stop in zip(bounds, bounds[1:])
        ],
    }
