"""Tokenize texts into subword ids with pretrained vocabularies, encoding each distinct word once.

The vocabulary file is read on the driver and broadcast, so executors need no local copy. Each
Python worker initializes its tokenizer lazily and reuses it across tasks.
"""

import base64
import json
import os
import re
import string
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crosscurrent.llm.words import Ragged, lengths_to_offsets, split_words

# Limit the number and length of cached words to bound each worker's memory usage.
_CACHED_WORDS = 300_000
_MAX_CACHED_LENGTH = 64

# A plain word has only Latin-1 letters, which are already normalized, and at most one trailing punctuation mark.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([.,;:!?]?)")


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _assemble_token_ids(
    encoded_words: Ragged, word_indices: Ragged, end_id: int
) -> Ragged:
    """Concatenate the token ids of each text's words and append ``end_id``."""
    ids, word_offsets = encoded_words.take(word_indices.values)
    offsets = word_offsets[word_indices.bounds]
    return Ragged(
        np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
    )


class JsonTokenizer:
    """Tokenizer for a ``tokenizers`` JSON file. Emits the library's exact ids, adding no special token but ``end_id``.

    ``word_by_word`` is many times faster, but is only correct for a tokenizer that lowercases, drops
    whitespace and passes each sequence of letters to its model as one piece, separate from punctuation.
    """

    def __init__(self, path: str, end_id: int, word_by_word: bool = False):
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        self._definition = json.dumps(
            definition | {"truncation": None, "padding": None}
        )
        self._end_id = end_id
        self._word_by_word = word_by_word
        self._tokenizer: Tokenizer | None = None
        self._letters_for_model: dict[int, str] = {}
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: pa.StringArray) -> Ragged:
        """Encode each text as uint32 token ids."""
        if self._tokenizer is None:
            self._load()
        if self._word_by_word:
            vocabulary, word_indices = split_words(texts)
            encoded = self._spell_words(
                vocabulary.to_numpy(zero_copy_only=False).tolist()
            )
        else:
            word_indices = Ragged(np.arange(len(texts)), np.arange(len(texts) + 1))
            encoded = list(map(self._spell, texts.to_pylist()))
        offsets = lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        )
        return _assemble_token_ids(
            Ragged(np.frombuffer(b"".join(encoded), np.uint32), offsets),
            word_indices,
            self._end_id,
        )

    def _load(self) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(self._definition)
        for letter in _LETTERS if self._word_by_word else ():
            ((piece, _),) = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(letter)
            )
            self._letters_for_model[ord(letter)] = piece

    def _spell(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _spell_words(self, words: list[str]) -> list[bytes]:
        if len(self._cache) > _CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(len(self._cache) - _CACHED_WORDS * 3 // 4):
                self._cache.popitem()
        return [self._cache.get(word) or self._spell_new_word(word) for word in words]

    def _spell_new_word(self, word: str) -> bytes:
        """Encode an uncached word. Plain words skip pre- and post-processing, which cost four times the model call."""
        if not (plain_match := _PLAIN_WORD.fullmatch(word)):
            encoded = self._spell(word)
        elif (base_word := plain_match[1].lower()) == word:
            tokens = self._tokenizer.model.tokenize(
                word.translate(self._letters_for_model)
            )
            encoded = array("I", [token.id for token in tokens]).tobytes()
        else:
            parts = filter(None, (base_word, plain_match[2]))
            encoded = b"".join(
                [self._cache.get(part) or self._spell_new_word(part) for part in parts]
            )
        if len(word) <= _MAX_CACHED_LENGTH:
            self._cache[word] = encoded
        return encoded


class RankTokenizer:
    """Tokenizer for a byte-level BPE rank file. Encodes each word with one leading space.

    Any text can be encoded, and its words can be recovered from the ids. ``end_id`` is the highest rank
    plus one and is appended to each text. ``opens_word`` flags the ids that start at a word boundary.
    """

    # Split long words into chunks, because BPE merging takes quadratic time.
    _PIECE = " ?[^ ]{1,64}"

    def __init__(self, path: str):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
        self._encoding: tiktoken.Encoding | None = None
        self.end_id = max(self._ranks.values()) + 1
        self.id_type = "<u2" if self.end_id < 1 << 16 else "<u4"
        self.opens_word = np.ones(self.end_id + 1, bool)
        self.opens_word[list(self._ranks.values())] = [
            piece.startswith(b" ") for piece in self._ranks
        ]

    def encode(self, texts: pa.StringArray) -> Ragged:
        """Encode each text as token ids of dtype ``id_type``."""
        if self._encoding is None:
            self._encoding = tiktoken.Encoding(
                "", pat_str=self._PIECE, mergeable_ranks=self._ranks, special_tokens={}
            )
        vocabulary, word_indices = split_words(texts)
        joined_words = " ".join(["", *vocabulary.to_numpy(zero_copy_only=False)])
        ids = self._encoding.encode_to_numpy(
            joined_words, disallowed_special=()
        ).astype(self.id_type)
        offsets = np.append(np.flatnonzero(self.opens_word[ids]), len(ids))
        return _assemble_token_ids(Ragged(ids, offsets), word_indices, self.end_id)


def make_task_encoder(
    spark: SparkSession, tokenizer: JsonTokenizer | RankTokenizer
) -> Callable[[pa.StringArray], Ragged]:
    """Return an ``encode`` function for tasks. The tokenizer is broadcast with its code, so executors need not install it."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(tokenizer)})

    def encode(texts: pa.StringArray) -> Ragged:
        if "tokenizer" not in broadcast.value:
            broadcast.value["tokenizer"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["tokenizer"].encode(texts)

    return encode
