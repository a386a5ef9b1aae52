"""Combine partial aggregates by key and return to each requester the totals for its own keys.

A requester packs its distinct keys and range-partitions them into buckets. Each bucket aggregates
the values and responds in request order, so responses can omit the keys. Even a hot key costs only
one entry per requester. When the fan-in is too high for a single bucket, relays pre-aggregate the
requests from groups of requesters and forward them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.arrays import (
    compress_batch,
    distinct,
    pack_binary,
    decompress_batch,
    unpack_binary,
)
from orderlens.llm.frames import map_groups, checkpoint_and_cleanup
from orderlens.operators.frames import with_columns, union_all

MAX_FAN_OUT = 2**16
REQUEST_SCHEMA = "asker bigint, bucket bigint, keys binary, tallies binary"

_RESPONSE_SCHEMA = (
    "asker bigint, bucket bigint, totals binary, keys_seen bigint, mass bigint"
)
_TOTALS_SCHEMA = "asker bigint, payload binary, keys_seen bigint, mass bigint"


@dataclass(frozen=True)
class Exchange:
    """One shuffle hop into `buckets` key ranges. Each range has `relays` relays, or one responder on the last hop.

    Values are serialised as `value_type`, and keys as `key_type` on the last hop. With 32-bit keys,
    about one key in five thousand collides with another and shares its total.
    """

    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray]
    key_type: type
    value_type: type
    fan_out: int
    buckets: int
    relays: int

    @classmethod
    def to(
        cls, buckets: int, combine: Callable, key_type: type, value_type: type
    ) -> "Exchange":
        """Return the first hop of an exchange that reaches `buckets` buckets in the fewest hops."""
        hops = 1
        while MAX_FAN_OUT**hops < buckets:
            hops += 1
        fan_out = int(np.ceil(buckets ** (1 / hops)))
        return cls(
            combine, key_type, value_type, fan_out, fan_out, fan_out ** (hops - 1)
        )

    def ask(self, requester_id: int, keys: np.ndarray, values: np.ndarray) -> Sequence:
        """Build `REQUEST_SCHEMA` columns from ascending, distinct keys (uniform 64-bit hashes, or rows of them)."""
        leading_hashes = keys if keys.ndim == 1 else keys[:, 0]
        bucket_ids = (((leading_hashes >> 32) * self.buckets) >> 32).view(np.int64)
        starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        arrays = keys.astype(self._sent_type, copy=False), values.astype(
            self.value_type, copy=False
        )
        bounds = np.append(starts, len(keys))
        return (
            np.full(len(starts), requester_id),
            bucket_ids[starts],
            *(pack_binary(array, bounds) for array in arrays),
        )

    def answer(self, requests: pa.Table) -> Sequence:
        """Aggregate a bucket's requests and build a response to each."""
        _, totals, inverse, bounds = self._combined(requests)
        return _build_responses(
            requests,
            pack_binary(totals[inverse], bounds),
            np.count_nonzero(totals),
            totals.sum(dtype=np.int64),
        )

    def pass_on(self, requests: pa.Table) -> Sequence:
        """Pre-aggregate a relay's incoming requests into requests for the next hop."""
        keys, totals, _, _ = self._combined(requests)
        return self.next_hop.ask(requests["relay"][0].as_py(), keys, totals)

    def pass_back(self, both: pa.Table) -> Sequence:
        """Build a relay's responses from the union of its incoming requests and its totals row from the next hop."""
        requests, (resolved,) = (
            both.filter(both["asker"].is_valid()),
            both.filter(both["asker"].is_null()).to_pylist(),
        )
        _, _, inverse, bounds = self._combined(requests)
        totals = decompress_batch(resolved["payload"])["total"].to_numpy()
        return _build_responses(
            requests,
            pack_binary(totals[inverse], bounds),
            resolved["keys_seen"],
            resolved["mass"],
        )

    def collate(self, responses: pa.Table) -> Sequence:
        """Merge all responses for one requester into a single row."""
        totals, _ = unpack_binary(
            responses.sort_by("bucket")["totals"], self.value_type
        )
        sums = ([responses[name].to_numpy().sum()] for name in ("keys_seen", "mass"))
        return (
            [responses["asker"][0].as_py()],
            [compress_batch(pa.record_batch({"total": totals}))],
            *sums,
        )

    @property
    def next_hop(self) -> "Exchange":
        return replace(
            self,
            buckets=self.buckets * self.fan_out,
            relays=self.relays // self.fan_out,
        )

    @property
    def _sent_type(self) -> type:
        return self.key_type if self.relays == 1 else np.uint64

    def _combined(
        self, requests: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct keys, their totals, each requested key's inverse index, and the request offsets."""
        values, bounds = unpack_binary(requests["tallies"], self.value_type)
        all_keys, _ = unpack_binary(requests["keys"], self._sent_type)
        keys, inverse = distinct(
            all_keys
            if len(all_keys) == len(values)
            else all_keys.reshape(len(values), -1)
        )
        return (
            keys,
            self.combine(inverse, values, len(keys)).astype(
                self.value_type, copy=False
            ),
            inverse,
            bounds,
        )


def resolve_requests(requests: DataFrame, exchange: Exchange) -> DataFrame:
    """Return one checkpointed row per requester (`asker`), whose `payload` holds its totals in key order.

    Summed over all rows, `keys_seen` gives the number of keys with a non-zero total, and `mass`
    gives the sum of those totals.
    """
    if (relays := exchange.relays) == 1:
        responses = map_groups(requests, "bucket", exchange.answer, _RESPONSE_SCHEMA)
    else:
        relayed = checkpoint_and_cleanup(
            with_columns(
                requests, relay=f"bucket * {relays} + pmod(xxhash64(asker), {relays})"
            )
        )
        resolved = resolve_requests(
            map_groups(relayed, "relay", exchange.pass_on, REQUEST_SCHEMA),
            exchange.next_hop,
        )
        requests_and_totals = union_all(
            [relayed, resolved.withColumnRenamed("asker", "relay")]
        )
        responses = map_groups(
            requests_and_totals, "relay", exchange.pass_back, _RESPONSE_SCHEMA
        )
    return checkpoint_and_cleanup(
        map_groups(responses, "asker", exchange.collate, _TOTALS_SCHEMA)
    )


def _build_responses(
    requests: pa.Table, totals: pa.Array, n_keys: int, grand_total: int
) -> Sequence:
    is_first = np.arange(len(requests)) == 0
    return (
        requests["asker"].to_numpy(),
        requests["bucket"].to_numpy(),
        totals,
        is_first * n_keys,
        is_first * grand_total,
    )
