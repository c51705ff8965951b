"""Batch tokenization with a per-worker cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
import pickle
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from nichescout.llm.arrays import lengths_to_offsets
from nichescout.operators.blocks import register_pickle_by_value

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_CACHE_BYTES = 48 * 2**20
_WORDS_PER_CALL = 4096
_SENTENCE_END_PATTERN = re.compile(r"[.!?。！？][\"'”’)\]]*$")


def default_tokenizer_file() -> str:
    """Return the default vocabulary path, using the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class TextEncoder:
    """A serializable encoder for a `tokenizers` file. Special tokens are not added or recognised.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words and
    each word's token ids are kept in a bounded cache. Other tokenizers receive whole texts. In both
    cases the result is identical to encoding each text in full.
    """

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        self.by_words = _never_merges_words(json.loads(self.definition))
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

        tokenizer = Tokenizer.from_str(self.definition)
        token_texts = tokenizer.decode_batch(
            [[n] for n in range(tokenizer.get_vocab_size())]
        )
        self.ends_line = np.array([text.endswith("\n") for text in token_texts])
        self.ends_sentence = np.array(
            [bool(_SENTENCE_END_PATTERN.search(text)) for text in token_texts]
        )
        self.begins_blank = np.array([text[:1] == " " for text in token_texts])

    def shared(self, spark: SparkSession) -> Broadcast:
        """Broadcast this encoder so each worker reuses its vocabulary and cache across tasks."""
        register_pickle_by_value(TextEncoder)
        return spark.sparkContext.broadcast(_PickleByValue(self))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and each text's end offset."""
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        content = b"".join(texts.cast(pa.binary()).to_pylist())
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        if self.by_words and content:
            is_boundary[1:-1] |= _find_word_boundaries(
                np.frombuffer(content, np.uint8), is_boundary[:-1]
            )
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, content))
        )
        encoded = words.dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        token_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return (
            ids.flatten().to_numpy(),
            token_offsets[word_offsets.searchsorted(text_offsets[1:])],
        )

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the tokens that end a line or sentence."""
        is_end = self.ends_line[ids]
        is_end[:-1] |= self.ends_sentence[ids[:-1]] & self.begins_blank[ids[1:]]
        return is_end

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid CPU oversubscription: each task has one core, and Spark runs tasks concurrently.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self.known_words.nbytes + self.known_ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            n_retained = len(self.known_words) // 2
            self.known_words, self.known_ids = (
                self.known_words[:n_retained],
                self.known_ids[:n_retained],
            )
        word_indices = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_words) + np.arange(
            len(new_words)
        )

        id_arrays = [self.known_ids]
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            batch = new_words[start : start + _WORDS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], self.known_ids.type)
            )
        self.known_words = pa.concat_arrays([self.known_words, new_words])
        self.known_ids = pa.concat_arrays(id_arrays)
        return self.known_ids.take(cache_indices)


class _PickleByValue:
    """Unpickles to the wrapped value, shipping its class, which a plain broadcast only references."""

    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def _never_merges_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and all(token["special"] for token in definition["added_tokens"])
    )


def _find_word_boundaries(content: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Mark adjacent byte pairs that the byte-level regex always splits, regardless of context."""

    def in_range(values: np.ndarray, low: str, high: str) -> np.ndarray:
        return (values >= ord(low)) & (values <= ord(high))

    is_alphanumeric = in_range(content | 0x20, "a", "z") | in_range(content, "0", "9")
    # No whitespace character starts with one of these bytes.
    is_visible = in_range(content, "!", "~") | in_range(content, "\xc3", "\xdf")
    # Do not split a text's trailing whitespace based on the first byte of the next text.
    is_visible &= ~is_text_start
    is_newline = content == ord("\n")

    is_boundary = is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (content[1:] < 0x80)
    is_boundary |= is_newline[:-1] & is_visible[1:]
    is_boundary[:-1] |= (is_newline | (content == ord(" ")))[1:-1] & is_visible[2:]
    return is_boundary
