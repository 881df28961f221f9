"""Corpus-wide word n-gram statistics that shuffle only a few bytes per n-gram.

Documents are partitioned into blocks by id, and hashes into buckets by value; both partition counts scale with the
corpus. Each block pre-aggregates its hashes and sends one packed row per bucket. Each bucket aggregates across blocks
and replies only where a block cannot infer the result locally. This limits skew: a very frequent n-gram reaches its
bucket once per block rather than once per document. No n-gram table is ever broadcast.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import split_bytes, to_bytes_and_offsets, find_indices
from shelfcast.llm.staging import broadcast_if_small, store
from shelfcast.llm.tables import select_id_and_text

BLOCK_BYTES = 4 << 20
_MESSAGE_SCHEMA = "block long, bucket long, codes binary, numbers binary"


class _Statistic(NamedTuple):
    name: str
    code_type: type
    number_type: type
    combine: np.ufunc


# A bucket holds about as many hashes as a block, so about 0.01% of 32-bit codes collide at any corpus size.
# Collisions can only inflate a count, and do so consistently across blocks.
_COUNT = _Statistic("count", np.uint32, np.uint32, np.add)
_MIN_DOC_ID = _Statistic("first_holder", np.uint64, np.int64, np.minimum)


class Occurrences(NamedTuple):
    """N-gram occurrences in document order, each with two independent 64-bit hashes."""

    doc_ids: np.ndarray
    hashes: np.ndarray
    other_hashes: np.ndarray


class Block:
    """One block's documents, sorted by id, with the aggregated replies from the buckets.

    ``original_ids`` maps each document to the smallest id with identical text.
    """

    def __init__(
        self, documents: pa.Table, replies: pa.Table, bucket_count: int
    ) -> None:
        documents = documents.sort_by("doc_id")
        self._answers = replies
        self._bucket_count = np.uint64(bucket_count)
        self.number = documents["block"][0].as_py()
        self.doc_ids = documents["doc_id"].to_numpy()
        self.texts = documents["text"].combine_chunks()

        duplicates = replies.filter(pc.is_valid(replies["original_id"]))
        originals = (
            duplicates["row_hash"].to_numpy(),
            duplicates["original_id"].to_numpy(),
        )
        self.original_ids = _lookup(
            *originals, documents["row_hash"].to_numpy(), self.doc_ids
        )
        self.is_original = self.original_ids == self.doc_ids

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's corpus-wide count from ``Corpus.count``. Never undercounts, and rarely overcounts."""
        buckets, codes, counts = self._answered(_COUNT)
        return _lookup(
            buckets << np.uint64(32) | codes,
            counts,
            self._shortened(hashes),
            np.ones(len(hashes), int),
        )

    def first_holders(self, occurrences: Occurrences) -> np.ndarray:
        """Return the smallest document id containing each n-gram passed to ``Corpus.find_first_holders``."""
        _, codes, global_min_ids = self._answered(_MIN_DOC_ID)
        local_min_ids = occurrences.doc_ids[
            find_indices(occurrences.hashes, occurrences.hashes)
        ]
        return _lookup(codes, global_min_ids, occurrences.hashes, local_min_ids)

    def count_messages(self, hashes: np.ndarray) -> list:
        """Build one message per bucket with its distinct hashes and their counts in this block."""
        keys, counts = np.unique(self._shortened(hashes), return_counts=True)
        return self._messages(_COUNT, keys >> np.uint64(32), keys, counts)

    def holder_messages(self, occurrences: Occurrences) -> list:
        """Build one message per bucket with its distinct n-grams and their smallest document ids in this block."""
        first_indices = np.flatnonzero(
            find_indices(occurrences.hashes, occurrences.hashes)
            == np.arange(len(occurrences.hashes))
        )
        buckets = occurrences.other_hashes[first_indices] % self._bucket_count
        order = np.argsort(buckets, kind="stable")
        first_indices = first_indices[order]
        return self._messages(
            _MIN_DOC_ID,
            buckets[order],
            occurrences.hashes[first_indices],
            occurrences.doc_ids[first_indices],
        )

    def _shortened(self, hashes: np.ndarray) -> np.ndarray:
        """Reduce hashes to keys with the bucket in the upper 32 bits and the hash code in the lower 32."""
        return hashes % (self._bucket_count << np.uint64(32))

    def _messages(
        self,
        statistic: _Statistic,
        buckets: np.ndarray,
        codes: np.ndarray,
        values: np.ndarray,
    ) -> list:
        buckets = buckets.astype(np.int64)
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        packed = _pack(statistic, codes, values, np.append(starts, len(buckets)))
        return [np.full(len(starts), self.number), buckets[starts], *packed]

    def _answered(
        self, statistic: _Statistic
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        messages = self._answers.filter(
            pc.equal(self._answers["statistic"], statistic.name)
        )
        codes, values, offsets = _unpack(statistic, messages)
        return (
            np.repeat(
                messages["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
            ),
            codes,
            values,
        )


class Corpus:
    """Documents partitioned into blocks of about ``block_bytes``. Rows are deduplicated and null ids are dropped.

    All steps of one query share a single shuffle of the texts.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        rows = (
            select_id_and_text(docs)
            .where("doc_id IS NOT NULL")
            .withColumn("row_hash", F.xxhash64("doc_id", "text"))
        )
        digest = F.unhex(F.sha2("text", 256))
        size = F.octet_length("text") + 1
        summary = store(
            rows.select(
                "doc_id", "row_hash", digest.alias("digest"), size.alias("size")
            )
        )
        totals = summary.agg(F.sum("size"), F.count("*"), F.count_distinct("row_hash"))
        total_bytes, row_count, self.document_count = totals.first()

        cores = docs.sparkSession.sparkContext.defaultParallelism
        self._block_count = max(math.ceil((total_bytes or 0) / block_bytes), cores)
        block = F.pmod(F.xxhash64("doc_id"), self._block_count).alias("block")
        self._texts = (
            rows.distinct() if row_count > self.document_count else rows
        ).select(block, "*")
        originals = summary.groupBy("digest").agg(
            F.min("doc_id").alias("original_id"), F.count("*").alias("copies")
        )
        duplicate_groups = store(
            originals.where("copies > 1").drop("copies"), row_count
        )
        duplicate_groups = broadcast_if_small(
            duplicate_groups, 5 * duplicate_groups.count()
        )
        self._copies = summary.join(duplicate_groups, "digest").select(
            block, "row_hash", "original_id"
        )

    def map(
        self, map_fn: Callable[[Block], Sequence], ddl: str, *replies: DataFrame
    ) -> DataFrame:
        """Apply ``map_fn`` to each block to produce the output columns. Blocks can access the given ``replies``."""
        schema = StructType.fromDDL(ddl)
        arrow_schema = to_arrow_schema(schema)
        bucket_count = self._block_count

        def map_block(documents: pa.Table, block_replies: pa.Table) -> pa.Table:
            return pa.table(
                list(map_fn(Block(documents, block_replies, bucket_count))),
                schema=arrow_schema,
            )

        side_inputs = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            replies,
            self._copies,
        )
        return (
            self._texts.groupBy("block")
            .cogroup(side_inputs.groupBy("block"))
            .applyInArrow(map_block, schema)
        )

    def count(self, get_hashes: Callable[[Block], np.ndarray]) -> DataFrame:
        """Count hashes across all blocks. Returns the replies required by ``Block.counts``."""
        messages = self.map(
            lambda block: block.count_messages(get_hashes(block)), _MESSAGE_SCHEMA
        )
        return _aggregate_and_reply(
            _COUNT, messages, is_news=lambda total, _: total > 1
        )

    def find_first_holders(
        self, get_occurrences: Callable[[Block], Occurrences], *replies: DataFrame
    ) -> DataFrame:
        """Find the smallest document id for each n-gram. Returns the replies required by ``Block.first_holders``."""
        messages = self.map(
            lambda block: block.holder_messages(get_occurrences(block)),
            _MESSAGE_SCHEMA,
            *replies
        )
        return _aggregate_and_reply(_MIN_DOC_ID, messages, is_news=np.less)


def _aggregate_and_reply(
    statistic: _Statistic, messages: DataFrame, is_news: Callable[..., np.ndarray]
) -> DataFrame:
    """Aggregate values by hash code, replying to a block only where ``is_news(global_value, local_value)`` is true."""

    def aggregate_bucket(bucket_messages: pa.Table) -> pa.Table:
        codes, local_values, offsets = _unpack(statistic, bucket_messages)
        order = np.argsort(codes)
        sorted_codes = codes[order]
        starts = np.flatnonzero(np.append(True, sorted_codes[1:] != sorted_codes[:-1]))
        combined = statistic.combine.reduceat(
            local_values[order].astype(np.int64), starts
        )
        global_values = np.empty_like(local_values)
        global_values[order] = np.repeat(
            combined.clip(max=np.iinfo(local_values.dtype).max),
            np.diff(starts, append=len(codes)),
        )
        reply_indices = np.flatnonzero(is_news(global_values, local_values))
        packed = _pack(
            statistic,
            codes[reply_indices],
            global_values[reply_indices],
            np.searchsorted(reply_indices, offsets),
        )
        replies = pa.table(
            [bucket_messages["block"], bucket_messages["bucket"], *packed],
            names=bucket_messages.column_names,
        )
        return replies.filter(pc.greater(pc.binary_length(replies["codes"]), 0))

    return (
        messages.groupBy("bucket")
        .applyInArrow(aggregate_bucket, _MESSAGE_SCHEMA)
        .withColumn("statistic", F.lit(statistic.name))
    )


def _pack(
    statistic: _Statistic, codes: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> list[pa.Array]:
    columns = codes.astype(statistic.code_type), values.astype(statistic.number_type)
    return [
        split_bytes(column.tobytes(), offsets * column.itemsize).cast(pa.binary())
        for column in columns
    ]


def _unpack(
    statistic: _Statistic, messages: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    code_bytes, offsets = to_bytes_and_offsets(messages["codes"].combine_chunks())
    value_bytes, _ = to_bytes_and_offsets(messages["numbers"].combine_chunks())
    codes = np.frombuffer(code_bytes, statistic.code_type)
    return (
        codes,
        np.frombuffer(value_bytes, statistic.number_type),
        offsets // codes.itemsize,
    )


def _lookup(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, defaults: np.ndarray
) -> np.ndarray:
    indices = find_indices(keys, query_keys)
    matched = np.flatnonzero(indices >= 0)
    result = defaults.copy()
    result[matched] = values[indices[matched]]
    return result
