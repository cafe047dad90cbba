"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from chatlens.llm.words import release_heap

ID_TYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in its vocabulary.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Bytes that cannot start whitespace or a special token. A space followed by one of them always starts a new token.
_IS_CHUNK_START_BYTE = np.array(
    [
        0x20 < byte < 0x7F and byte != ord("<") or 0xC3 <= byte <= 0xE0 or byte >= 0xE4
        for byte in range(256)
    ]
)

# A plain chunk is short and uses only Latin or Cyrillic characters, which all Unicode versions classify the same way.
_PLAIN_CHUNK_PATTERN = r"^ [!-;=-~À-ɏЀ-ӿ][\n!-;=-~À-ɏЀ-ӿ]*$"
_PLAIN_CHUNK_BYTES = 128


class TextEncoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    For a plain byte-level BPE it is many times faster than that call: texts are split at guaranteed token boundaries,
    each distinct chunk in a batch is encoded once, and plain chunks are encoded by tiktoken with the same merges.

    The tokenizer file is read once and serialized with the encoder. The vocabulary is loaded lazily and released
    at the end of a ``with`` block.
    """

    def __init__(self, tokenizer_file: str | Path):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._ranks = _get_merge_ranks(json.loads(self._definition))

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_ranks": self._ranks}

    def __enter__(self) -> "TextEncoder":
        return self

    def __exit__(self, *exc_info) -> None:
        self.__dict__ = self.__getstate__()
        release_heap()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as little-endian unsigned 32-bit integers. Texts must not be null."""
        if self._ranks is None:
            return self._encode_each(texts)
        data, text_offsets = _to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces[_IS_CHUNK_START_BYTE[data[spaces + 1]]]] = is_boundary[
            text_offsets
        ] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = _from_buffers(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = _to_buffers(
            self._encode_chunks(chunks.dictionary.cast(pa.large_string())).take(
                chunks.indices
            )
        )
        return _from_buffers(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        is_short = pc.less_equal(pc.binary_length(chunks), _PLAIN_CHUNK_BYTES)
        is_plain = np.asarray(
            pc.and_(is_short, pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN))
        )
        data, offsets = _to_buffers(chunks.filter(is_plain))
        ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        ).astype(ID_TYPE)
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        encoded = _from_buffers(
            ids.view(np.uint8), id_offsets * ID_TYPE.itemsize
        ), self._encode_each(chunks.filter(~is_plain))
        return pa.concat_arrays(encoded).take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.large_binary(),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        # Disable the word cache: it outlives the model, so every task would leak a few megabytes in its worker.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount(
            list(self._ranks.values()), list(map(len, self._ranks))
        ).astype(np.int64)


def _get_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Return the token-to-id mapping for a plain byte-level BPE whose ids follow merge order, otherwise None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = [
        definition.get(name) for name in ("normalizer", "truncation", "padding")
    ]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in definition["added_tokens"]:
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            token["content"][0] != "<",
            " " in token["content"],
        ]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_byte_level or "merges" not in model or any(unsupported_options):
        return None
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        return None
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_decoder = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
    added_tokens = {token["content"] for token in definition["added_tokens"]}
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in added_tokens
    }


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    _, offsets_buffer, data_buffer = pa.concat_arrays(
        [values.cast(pa.large_binary())]
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
