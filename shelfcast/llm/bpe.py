"""BPE encoding and decoding of whole documents, with long documents encoded in parallel by tree concatenation.

A long text is split recursively at its midpoint, and the leaves are encoded by separate tasks. Adjacent parts are then
merged by re-encoding a window around their boundary. BPE merges are local: a token sequence is correct if each of its
neighbourhoods is. The re-encoded tokens can therefore replace the window once their prefix matches the left side and
their suffix matches the right side. The window size is doubled until both match.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import sliced_udf
from shelfcast.llm.bpe_codec import BytePairCodec
from shelfcast.llm.tables import select_id_and_text, row_key

LEAF_CHARACTERS = 1 << 15
# Tokens that must match at each end of a window. Exceeds the context that the split pattern or a special token needs.
_MIN_MATCHING_TOKENS = 32
# Larger batches have proportionally fewer distinct words to encode.
_ENCODING_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    leaf_characters: int = LEAF_CHARACTERS,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the ``token_ids`` of the full text for each input row.

    ``round_trip`` adds a ``decoded_text`` column. Unlike ``decode_tokens``, it needs no second Python worker per task.
    Lowers the session's Arrow batch size limit unless it is already set.

    Only texts longer than ``leaf_characters`` are shuffled; that limit does not affect the tokens. Null text is treated
    as empty and yields no tokens. Ids may be null or duplicated, and duplicate long rows are encoded only once.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "7m")

    def split_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_into_leaves(text, leaf_characters) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    def merge_batch(trees: pa.Array) -> pa.Array:
        merged = [
            merge_leaf_tokens(codec, [leaf.values.to_numpy() for leaf in leaves])
            for leaves in trees
        ]
        return pa.array(merged, pa.list_(pa.int32()))

    def build_result_column(
        tokenize: Callable[[pa.Array], pa.Array], input_col: str
    ) -> Column:
        def process_batch(values: pa.Array) -> pa.Array:
            ids = tokenize(values)
            texts = (
                codec.decode_batch(ids)
                if round_trip
                else pa.nulls(len(ids), pa.string())
            )
            return pa.StructArray.from_arrays(
                [ids, texts], ["token_ids", "decoded_text"]
            )

        return sliced_udf(
            process_batch,
            "struct<token_ids: array<int>, decoded_text: string>",
            _ENCODING_BYTES,
        )(input_col)

    texts_df = select_id_and_text(docs)
    is_long = (F.octet_length("text") > leaf_characters) & (
        F.length("text") > leaf_characters
    )
    leaves = F.posexplode_outer(sliced_udf(split_batch, "array<string>")("text")).alias(
        "leaf_no", "leaf"
    )
    long_docs_df = (
        texts_df.filter(is_long)
        .withColumn("row_key", row_key())
        .select("row_key", leaves)
        .groupBy("row_key", "leaf_no", "leaf")
        .agg(F.count("*").alias("repeats"))
        .withColumn(
            "ids", sliced_udf(codec.encode_batch, "array<int>", _ENCODING_BYTES)("leaf")
        )
        .groupBy("row_key", "repeats")
        .agg(
            F.sort_array(F.collect_list(F.struct("leaf_no", "ids")))["ids"].alias(
                "leaves"
            )
        )
        .withColumn("result", build_result_column(merge_batch, "leaves"))
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
        .select("row_key.doc_id", "result")
    )
    short_docs_df = texts_df.filter(~is_long).select(
        "doc_id", build_result_column(codec.encode_batch, "text").alias("result")
    )
    return short_docs_df.union(long_docs_df).select(
        "doc_id", "result.*" if round_trip else "result.token_ids"
    )


def decode_tokens(token_ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode an array of token ids to text. Unknown and null ids are skipped; a null array yields an empty string."""
    return sliced_udf(codec.decode_batch, "string")(token_ids)


def split_into_leaves(text: str, leaf_characters: int) -> list[str]:
    """Recursively split a text in half until no leaf is longer than ``leaf_characters``."""
    if len(text) <= leaf_characters:
        return [text]
    return split_into_leaves(
        text[: len(text) // 2], leaf_characters
    ) + split_into_leaves(text[len(text) // 2 :], leaf_characters)


def merge_leaf_tokens(codec: BytePairCodec, leaves: Sequence[np.ndarray]) -> np.ndarray:
    """Merge the token ids of consecutive leaves into the token ids of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_leaf_tokens(codec, leaves[:middle])
    right = merge_leaf_tokens(codec, leaves[middle:])
    ids = np.concatenate([left, right])

    radius = 2 * _MIN_MATCHING_TOKENS
    while True:
        start = max(len(left) - radius, 0)
        end = min(len(left) + radius, len(ids))
        while start > 0 and not codec.begins_character[ids[start]]:
            start -= 1
        while end < len(ids) and not codec.begins_character[ids[end]]:
            end += 1
        window = ids[start:end]
        reencoded = codec.encode(codec.bytes_of(window))
        prefix_matches = start == 0 or np.array_equal(
            reencoded[:_MIN_MATCHING_TOKENS], window[:_MIN_MATCHING_TOKENS]
        )
        suffix_matches = end == len(ids) or np.array_equal(
            reencoded[-_MIN_MATCHING_TOKENS:], window[-_MIN_MATCHING_TOKENS:]
        )
        if prefix_matches and suffix_matches:
            return np.concatenate([ids[:start], reencoded, ids[end:]])
        radius *= 2
