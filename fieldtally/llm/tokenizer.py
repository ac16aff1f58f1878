"""Tokenize text with a pretrained tokenizer, encoding each distinct pre-token only once.

A pre-token is a span of text that the tokenizer may split further but never merges with its
neighbours, so a text's token IDs are the concatenation of its pre-tokens' IDs. For a tokenizer that
drops whitespace, a pre-token is a word. For a byte-level tokenizer, it runs from a space that
follows a word to the next such space. Normalisation, special tokens and merges are all delegated to
the ``tokenizers`` library.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fieldtally.functions.text import WHITE_SPACE

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Size limit for each worker's cache of pre-tokens and their token IDs.
MEMORY_BYTES = 48 << 20
_MAX_CACHED_BATCHES = 256

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_CACHE_SCHEMA = pa.schema([("word", pa.string()), ("ids", _TOKEN_IDS_TYPE)])
_WORD_BATCH_SIZE = 1024
_SPACING_SAMPLE = " It's  two\twords,\n\nor 12 (more) . "

# Latin, Greek or Cyrillic letters, optionally followed by trailing punctuation.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+[!,.:;?]*$"

# Lookup table: true for bytes that cannot be the last byte of a UTF-8 whitespace character.
_ENDS_WORD = np.arange(256) > ord(" ")
_ENDS_WORD[[space.encode()[-1] for space in WHITE_SPACE]] = False

_encoders: WeakKeyDictionary[Broadcast, WordEncoder] = WeakKeyDictionary()


@dataclass(frozen=True)
class TokenizerSpec:
    """A tokenizer's JSON definition, and whether its tokens preserve the spaces between words."""

    definition: str
    keeps_spaces: bool

    @classmethod
    def load(cls, path: str) -> TokenizerSpec:
        """Load a ``tokenizers`` file and detect its pre-tokenization mode from a sample text."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        sample = " ".join([*added_tokens, _SPACING_SAMPLE])
        for spec in (
            cls(tokenizer.to_str(), keeps_spaces) for keeps_spaces in (False, True)
        ):
            _, indices, words = spec.pre_tokens(pa.array([sample]))
            expected_ids, *word_ids = _encode(
                tokenizer, [sample, *words.take(indices).to_pylist()]
            )
            if expected_ids == [token_id for ids in word_ids for token_id in ids]:
                return spec
        raise ValueError(
            f"{path} has tokens that span words, so it cannot be applied word by word"
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Split texts into dictionary-encoded pre-tokens: (text offsets, indices, dictionary)."""
        split = (
            _split_before_spaces(texts)
            if self.keeps_spaces
            else pc.ascii_split_whitespace(texts)
        )
        encoded = split.values.dictionary_encode()
        return split.offsets.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary


def tokenizer_path(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Load and broadcast a ``TokenizerSpec``, so executors don't need a copy of the file."""
    return spark.sparkContext.broadcast(TokenizerSpec.load(path))


class WordEncoder:
    """A tokenizer with a bounded cache of encoded pre-tokens."""

    def __init__(self, spec: TokenizerSpec) -> None:
        self.spec = spec
        self.tokenizer = Tokenizer.from_str(spec.definition)
        self.memory: deque[pa.RecordBatch] = deque(maxlen=_MAX_CACHED_BATCHES)
        self.ends_run = _end_of_word_mask(self.tokenizer)

    def count(self, words: pa.Array) -> pa.Array:
        """Return the token count of each pre-token."""
        return self._learn(words)["ids"].value_lengths()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return per-text offsets and the flattened token IDs."""
        offsets, indices, words = self.spec.pre_tokens(texts)
        ids = self._recall(words).take(indices)
        return ids.offsets.to_numpy()[offsets], ids.values.to_numpy()

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return token IDs for distinct pre-tokens, encoding cache misses. Eviction is FIFO."""
        cache = pa.Table.from_batches(self.memory, _CACHE_SCHEMA)
        positions = pc.index_in(cache["word"], words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        encoded = self._learn(words.take(miss_indices))
        ids = pa.concat_arrays(
            [*cache["ids"].filter(positions.is_valid()).chunks, encoded["ids"]]
        )
        if len(miss_indices):
            self.memory.append(encoded)
        while sum(batch.nbytes for batch in self.memory) > MEMORY_BYTES:
            self.memory.popleft()
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _learn(self, words: pa.Array) -> pa.RecordBatch:
        is_plain = np.zeros(len(words), bool)
        if self.ends_run.any() and not self.spec.keeps_spaces:
            is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
        chunks = [
            *map(self._encode_together, _iter_word_batches(words.filter(is_plain))),
            *map(self._encode_singly, _iter_word_batches(words.filter(~is_plain))),
        ]
        positions = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        ids = pa.chunked_array(chunks, _TOKEN_IDS_TYPE).combine_chunks().take(positions)
        return pa.record_batch([words, ids], _CACHE_SCHEMA)

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words as one string, at half the cost, and split at end-of-word tokens.

        Falls back to encoding each word separately if the number of end-of-word tokens differs from
        the number of letter and punctuation runs.
        """
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
        ids = np.array(_encode(self.tokenizer, text.to_pylist())[0], np.uint32)
        run_ends = np.flatnonzero(self.ends_run[ids]) + 1
        cum_runs = np.cumsum(2 - pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False))
        if len(run_ends) != cum_runs[-1]:
            return self._encode_singly(words)
        return pa.ListArray.from_arrays(
            np.append(0, run_ends[cum_runs - 1]).astype(np.int32), ids
        )

    def _encode_singly(self, words: pa.Array) -> pa.ListArray:
        return pa.array(_encode(self.tokenizer, words.to_pylist()), _TOKEN_IDS_TYPE)


def get_worker_encoder(tokenizer: Broadcast) -> WordEncoder:
    """Return the encoder shared by the tasks of this Python worker.

    It stays cached while the worker holds the broadcast, that is, until the worker runs a task that
    doesn't use it.
    """
    if tokenizer not in _encoders:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[tokenizer] = WordEncoder(tokenizer.value)
    return _encoders[tokenizer]


def _split_before_spaces(texts: pa.Array) -> pa.ListArray:
    _, offsets_buffer, data_buffer = pa.concat_arrays([texts]).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & _ENDS_WORD[data[:-1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets).astype(np.int32), parts
    )


def _end_of_word_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask, indexed by token ID, of tokens with the model's end-of-word suffix."""
    vocab = tokenizer.get_vocab()
    mask = np.zeros(max(vocab.values()) + 1, bool)
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        mask[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True
    return mask


def _iter_word_batches(words: pa.Array) -> Iterator[pa.Array]:
    return (
        words.slice(start, _WORD_BATCH_SIZE)
        for start in range(0, len(words), _WORD_BATCH_SIZE)
    )


def _encode(tokenizer: Tokenizer, texts: Sequence[str]) -> list[list[int]]:
    return [
        enc.ids for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
