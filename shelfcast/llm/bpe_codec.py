"""A byte-level BPE vocabulary that encodes and decodes batches of texts inside a task."""

import json
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from shelfcast.llm.arrays import (
    to_list_array,
    split_bytes,
    to_bytes_and_offsets,
    lengths_to_offsets,
    iter_slices,
)

# The split pattern of byte-level BPE. Its ``\s+(?!\S)`` takes white space in strides here, because the regex engine
# gives up on a million single steps.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s(?:\s{256}(?!\S))*\s*(?!\S)|\s"
# Vocabulary files write these bytes as themselves, and the others as the characters from U+0100 on.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# For each byte, whether no white-space character begins with it in UTF-8.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


class BytePairCodec:
    """The tokenizer in a JSON file of the ``tokenizers`` library, with that library's results.

    No special token is added, and nothing is truncated or padded. The text of a special token is encoded as that token
    and decoded as that text. The file is read where the codec is made, and travels with the tasks.
    """

    def __init__(self, path: str | Path) -> None:
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(definition):
            raise ValueError(
                f"{path} is not a plain byte-level BPE whose ids follow the order of its merges"
            )
        hidden = sorted(set(range(256)) - set(_VISIBLE_BYTES))
        to_byte = {256 + place: byte for place, byte in enumerate(hidden)}
        self._special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        vocabulary = definition["model"]["vocab"]
        tokens = {
            number: token.translate(to_byte).encode("latin-1", "replace")
            for token, number in vocabulary.items()
        }
        tokens |= {
            number: token.encode() for token, number in self._special_ids.items()
        }

        self._tokens = pa.array(
            [tokens.get(number, b"") for number in range(max(tokens) + 1)],
            pa.large_binary(),
        )
        data, offsets = to_bytes_and_offsets(self._tokens)
        self._lengths = np.diff(offsets)
        self._merger = None
        self.begins_character = (
            np.frombuffer(data, np.uint8)[offsets[:-1]] & 0xC0 != 0x80
        )

    def encode(self, text: bytes) -> np.ndarray:
        """The token ids of one UTF-8 text."""
        if self._merger is None:
            special = set(self._special_ids.values())
            numbered = enumerate(self._tokens.to_pylist())
            ranks = {
                token: rank for rank, token in numbered if token and rank not in special
            }
            self._merger = tiktoken.Encoding(
                "byte-level",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=self._special_ids,
            )
        return self._merger.encode_to_numpy(
            text.decode(), allowed_special="all"
        ).astype(np.int32)

    def bytes_of(self, ids: np.ndarray) -> bytes:
        """What some tokens stand for."""
        return to_bytes_and_offsets(self._tokens.take(ids))[0]

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text.

        No token reaches across the point before a space that something visible follows. Texts are cut at these
        points, and each distinct piece of the batch is merged only once.
        """
        data, text_offsets = to_bytes_and_offsets(texts)
        is_cut = _safe_split_mask(data, text_offsets)
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)
        pieces = split_bytes(data, cuts).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(cuts, text_offsets)],
        )

    def decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        """The text of each list. Unknown and null ids are skipped, broken UTF-8 becomes U+FFFD, and null is empty."""
        return pa.concat_arrays([self._decode(part) for part in iter_slices(id_lists)])

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, offsets = to_bytes_and_offsets(
            self._tokens.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
            )
        )
        texts = split_bytes(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Pieces that begin at a safe cut can follow any other, so long runs of them are encoded in one call."""
        data, offsets = to_bytes_and_offsets(pieces)
        run_offsets = [0, *offsets[~_safe_split_mask(data, offsets)[offsets]].tolist()]
        ids = np.concatenate(
            [self.encode(data[start:end]) for start, end in pairwise(run_offsets)]
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), offsets)
        )


def _safe_split_mask(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """For each offset up to the end, whether a space stands there and no white space follows it in the same text."""
    values = np.frombuffer(data + b"\n", np.uint8)
    is_cut = values == ord(" ")
    spaces = np.flatnonzero(is_cut)
    is_cut[spaces] = _IS_NON_SPACE_LEAD_BYTE[values[spaces + 1]]
    is_cut[text_offsets - 1] = False
    return is_cut


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    if (model.get("type"), splitter.get("type")) != (
        "BPE",
        "ByteLevel",
    ) or not splitter.get("use_regex", True):
        return False
    extras = [definition["normalizer"], splitter.get("add_prefix_space")]
    extras += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in definition["added_tokens"]:
        extras += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            " " in token["content"],
        ]
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return not any(extras) and merged_ids == sorted(merged_ids)
