"""Request/response exchange between blocks and the shards that own their keys.

A block requests each key once, so even a hot key reaches its shard only once per block. The data from one sender to
one recipient is a message of a few numeric columns. Messages are batched into cells: Spark rows that hold the
compressed columns of all messages with the same address. A key thus costs a few bytes of shuffle, compared with dozens
for one row per key.

With thousands of shards, a message holds only a handful of keys. Each task therefore partitions its messages at most
``FAN_OUT`` ways, and relay stages partition them further, like the passes of a radix sort. This keeps cells large at
any scale, at the cost of one extra shuffle per factor of ``FAN_OUT``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from marketmill.llm.core import arrays
from marketmill.llm.core.blocks import cogroup_apply
from marketmill.llm.core.codec import pack, unpack

CELL_SCHEMA = "address long, sender long, packed binary"

FAN_OUT = 256


class Letters(NamedTuple):
    """A columnar batch of messages. Message ``i`` holds the next ``sizes[c, i]`` values of each column ``c``."""

    recipients: np.ndarray
    senders: np.ndarray
    sizes: np.ndarray
    columns: Sequence[np.ndarray]

    @classmethod
    def read(cls, cells: pa.Table) -> "Letters":
        """Decode all messages in the given cells."""
        headers, *columns = zip(
            *map(unpack, cells.sort_by("sender")["packed"].to_pylist())
        )
        header = np.hstack([part.reshape(2 + len(columns), -1) for part in headers])
        return cls(header[0], header[1], header[2:], list(map(np.concatenate, columns)))

    def sorted_by(self, keys: np.ndarray) -> "Letters":
        """Return the messages in ascending order of ``keys``, which has one sort key per message."""
        if np.all(keys[1:] >= keys[:-1]):
            return self
        order = np.argsort(keys, kind="stable")
        indices = (
            arrays.concat_ranges(arrays.offsets_of(sizes)[order], sizes[order])
            for sizes in self.sizes
        )
        columns = list(map(np.take, self.columns, indices))
        return Letters(
            self.recipients[order], self.senders[order], self.sizes[:, order], columns
        )


def read_requests(cells: pa.Table) -> Letters:
    """Decode the requests that all blocks sent to one shard with ``Exchange.ask``."""
    messages = Letters.read(cells)
    keys = messages.columns[0]
    sizes = messages.sizes[0]
    starts = arrays.offsets_of(sizes)[:-1]
    keys[starts[1:]] -= np.add.reduceat(keys, starts)[:-1]
    np.cumsum(keys, dtype=keys.dtype, out=keys)
    return messages


def read_responses(cells: pa.Table) -> Sequence[np.ndarray]:
    """Decode the columns that all shards sent to one block with ``Exchange.answer``, in request order."""
    messages = Letters.read(cells)
    return messages.sorted_by(messages.senders).columns


@dataclass(frozen=True)
class Exchange:
    """Routes messages between blocks and a fixed number of ``shards``.

    Materialized shards that receive far more requests than they have keys can be replicated ``copies`` times, with
    each replica serving a subset of the blocks.
    """

    shards: int
    copies: int = 1

    def send(
        self,
        block: int,
        shards: np.ndarray,
        sizes: np.ndarray,
        columns: Sequence[np.ndarray],
    ) -> pa.Table:
        """Encode a block's messages to the given shards as cells."""
        senders = np.full(len(shards), block)
        recipients = shards * self.copies + arrays.hash_to_bucket(
            arrays.hash_rows(~senders), self.copies
        )
        return self._cells(Letters(recipients, senders, sizes, columns), block, FAN_OUT)

    def ask(
        self, block: int, shards: np.ndarray, keys: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Encode a block's requests as cells. The rows must be sorted in ascending order of shard and key."""
        starts, sizes = arrays.find_runs(shards)
        deltas = np.diff(keys, prepend=keys[:1])
        deltas[starts] = keys[starts]
        return self.send(
            block,
            shards[starts],
            np.tile(sizes, (1 + len(columns), 1)),
            [deltas, *columns],
        )

    def answer(self, requests: Letters, *columns: np.ndarray) -> pa.Table:
        """Encode a shard's responses as cells. Each column must have one value per requested key."""
        messages = Letters(
            requests.senders,
            requests.recipients,
            np.tile(requests.sizes[-1], (len(columns), 1)),
            columns,
        )
        return self._cells(messages, requests.recipients[0], FAN_OUT)

    def delivered(self, cells: DataFrame, key: str) -> DataFrame:
        """Route the cells through all relay stages and return them with their recipient in the column ``key``."""
        num_replicas = self.shards * self.copies
        num_addresses = FAN_OUT
        while num_addresses < num_replicas:
            relay_id = pmod(
                xxhash64("sender"), lit(-(-num_replicas // num_addresses))
            ) * num_addresses + col("address")
            num_addresses *= FAN_OUT
            relay_groups = cells.withColumn("relay", relay_id).groupBy("relay")
            cells = relay_groups.applyInArrow(self._relay(num_addresses), CELL_SCHEMA)
        return cells.withColumnRenamed("address", key)

    def serve(
        self, requests: DataFrame, handler: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        """Apply ``handler`` to each shard's request cells and return the responses keyed by ``block``."""
        return self.delivered(
            self.delivered(requests, "shard")
            .groupBy("shard")
            .applyInArrow(handler, CELL_SCHEMA),
            "block",
        )

    def consult(
        self,
        table: DataFrame,
        requests: DataFrame,
        handler: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        """Like ``serve``, but ``handler`` also receives the shard's rows of a materialized table."""

        def handle_requests(shard: pa.Table, cells: pa.Table) -> pa.Table:
            return (
                handler(shard, cells)
                if len(cells)
                else cells.rename_columns({"shard": "address"})
            )

        if self.copies > 1:
            first_replica = col("shard") * self.copies
            table = table.withColumn(
                "shard",
                explode(sequence(first_replica, first_replica + self.copies - 1)),
            )
        return self.delivered(
            cogroup_apply(
                table,
                self.delivered(requests, "shard"),
                "shard",
                handle_requests,
                CELL_SCHEMA,
            ),
            "block",
        )

    def _relay(self, num_addresses: int) -> Callable[[pa.Table], pa.Table]:
        return lambda cells: self._cells(
            Letters.read(cells), cells["relay"][0].as_py(), num_addresses
        )

    def _cells(self, messages: Letters, sender: int, num_addresses: int) -> pa.Table:
        """Pack messages into one cell per address, hash-bucketing the recipients if there are too few addresses."""
        addresses = messages.recipients
        if num_addresses < self.shards * self.copies:
            addresses = arrays.hash_to_bucket(
                arrays.hash_rows(addresses), num_addresses
            )
        (recipients, senders, sizes, columns), addresses = messages.sorted_by(
            addresses
        ), np.sort(addresses)
        header = np.vstack([recipients, senders, sizes])
        column_offsets = list(map(arrays.offsets_of, sizes))
        starts, _ = arrays.find_runs(addresses)
        packed = [
            pack(
                header[:, start:stop].ravel(),
                *(
                    column[offsets[start] : offsets[stop]]
                    for column, offsets in zip(columns, column_offsets)
                )
            )
            for start, stop in pairwise([*starts, len(addresses)])
        ]
        cell_columns = (
            addresses[starts],
            np.full(len(starts), sender),
            pa.array(packed, pa.binary()),
        )
        return pa.table(list(cell_columns), ["address", "sender", "packed"])
