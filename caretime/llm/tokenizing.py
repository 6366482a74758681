"""Full-text tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# The last two UTF-8 bytes of each whitespace character, as an integer.
_WHITESPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x3001)
    if chr(code).isspace()
]
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_BATCH = 100


class BroadcastTokenizer:
    """Tokenizer for Spark tasks. Its definition is read once and broadcast to the executors.

    A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int = 0):
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self.end_id = end_id
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Encode each UTF-8 text as token IDs, appending ``end_id`` but no other special tokens."""
        encoder = _get_encoder(self._definition.value)
        encoded = encoder.encode([text.decode(errors="replace") for text in texts])
        return [
            np.append(token_ids, self.end_id).astype(self.dtype)
            for token_ids in encoded
        ]


class _Encoder:
    """Encoder that tokenizes each text in full, without truncation or padding."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since each task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Encode one text at a time to limit memory used by the library's per-token metadata."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [np.array(encode([text])[0].ids, np.uint32) for text in texts]


class _CachingWordEncoder(_Encoder):
    """Encoder that caches token IDs per word, producing identical output several times faster.

    Valid for byte-level BPE, where no token crosses the boundary between a word and the next space.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._token_bytes = np.zeros(
            max(self._tokenizer.get_vocab().values()) + 1, np.int64
        )
        for token, token_id in self._tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        self._known = self._encode_words(pa.array([], pa.large_string()))

    @staticmethod
    def suits(config: dict) -> bool:
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and model.get("type") == "BPE"
            and not any(map(model.get, unsupported_options))
            and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
            and all(
                re.fullmatch("[!-~]+", token["content"])
                for token in config["added_tokens"]
            )
            and not any(
                token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
            )
        )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        utf8_texts = [text.encode() for text in texts]
        data = b"".join(utf8_texts)
        text_offsets = np.cumsum([0, *map(len, utf8_texts)])
        word_offsets = _find_word_boundaries(
            np.frombuffer(data, np.uint8), text_offsets
        )
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = token_ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.split(token_ids.values.to_numpy(), token_offsets)[1:-1]

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        """Return token IDs for distinct words, encoding any cache misses.

        Frequent words tend to appear early, so the cache keeps its first entries and never evicts.
        """
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = self._encode_words(
            words.filter(pc.invert(pc.is_in(words, hits["word"])))
        )
        if self._known.nbytes < _MAX_CACHE_BYTES:
            self._known = pa.concat_tables([self._known, misses])
        lookup = pa.concat_tables([hits, misses])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _encode_words(self, words: pa.Array) -> pa.Table:
        """Tokenize words in concatenated chunks, then split the token IDs by word byte length.

        Words are concatenated only where the tokenizer preserves the boundary between them.
        """
        word_list = words.to_pylist()
        starts = [
            i
            for i, word in enumerate(word_list)
            if i % _WORDS_PER_BATCH == 0
            or word[0] != " "
            or word_list[i - 1][-1].isspace()
        ]
        chunks = [
            "".join(word_list[start:stop])
            for start, stop in pairwise([*starts, len(word_list)])
        ]
        token_ids = np.concatenate([np.empty(0, np.uint32), *super().encode(chunks)])
        word_offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy()))
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[token_ids]), word_offsets, "right"
        )
        return pa.table(
            {
                "word": words,
                "ids": pa.LargeListArray.from_arrays(token_offsets, token_ids),
            }
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces that follow non-whitespace."""
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_byte = data[spaces - 1]
    prev_two_bytes = data[spaces - 2].astype(int) << 8 | data[spaces - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~np.isin(
        np.where(prev_byte < 128, prev_byte, prev_two_bytes), _WHITESPACE_SUFFIXES
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return (
        _CachingWordEncoder
        if _CachingWordEncoder.suits(json.loads(definition))
        else _Encoder
    )(definition)
