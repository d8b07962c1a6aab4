"""Subword tokenization using a `tokenizers` definition file.

The library spends most of its time on per-character bookkeeping. Since words repeat, this module encodes each
distinct word once and assembles the documents' token ids from the results.
"""

import os
import re
from array import array
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from string import ascii_letters
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from demandloom.llm.arrays import TOKEN_ID, from_buffers, to_buffers

# Size limit of each Python worker's word-to-ids cache. Frequent words appear early, so entries are never evicted.
CACHE_BYTES = 48 * 1024**2
_MAX_CHUNKS = 32

# Whether a leading UTF-8 byte is guaranteed to start a non-whitespace character.
_BEGINS_WORD = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.array([chr(byte) in ascii_letters for byte in range(256)])

# Latin-1 letters, whose normalization never depends on context.
_LETTERS = ascii_letters + "".join(
    letter for letter in map(chr, range(0xC0, 0x100)) if letter.isalpha()
)
_PLAIN_WORD = re.compile(f" [{_LETTERS}]+")

_PROBE_TEXT = (
    "It's one of the  2 words,\n in a   Row... Él dijo.\nSo: 12 000 (ok) größer \t"
)


class Encoder(Protocol):
    """Interface for encoding texts as token ids, implemented by `SubwordTokenizer` and `BytePairCodec`."""

    @property
    def vocabulary_size(self) -> int: ...

    def encode(self, texts: pa.Array) -> pa.Array: ...


@dataclass(frozen=True)
class SubwordTokenizer:
    """Encoder backed by a tokenizer's JSON definition, which is serialized to the executors with each task.

    No special tokens are added, and special token strings in the input are encoded as ordinary text.
    """

    definition: str = field(repr=False)

    @classmethod
    def from_file(cls, path: str) -> Self:
        return cls(Path(path).read_text(encoding="utf-8"))

    @property
    def vocabulary_size(self) -> int:
        return (
            max(_load_word_encoder(self.definition).tokenizer.get_vocab().values()) + 1
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return _load_word_encoder(self.definition).encode(texts)


def encode_with_end(
    encoder: Encoder, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with `end_id` after each text, and the offsets that delimit the texts."""
    content, byte_offsets = to_buffers(encoder.encode(texts))
    offsets = byte_offsets // TOKEN_ID.itemsize
    return np.insert(content.view(TOKEN_ID), offsets[1:], end_id), offsets + np.arange(
        len(offsets)
    )


class _WordEncoder:
    """Tokenizer wrapper that encodes word by word and caches the results.

    Falls back to encoding whole texts if the tokenizer has non-special added tokens, or if a probe text shows that
    its token ids depend on context.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._known = pa.table(
            dict.fromkeys(["word", "ids"], pa.array([], pa.large_binary()))
        )
        word_prefix = self._as_model_input(" a")[:-1]
        char_map = {
            letter: self._as_model_input(f" {letter}").removeprefix(word_prefix)
            for letter in _LETTERS
        }
        self._spellings = str.maketrans(char_map | {" ": word_prefix})
        only_special = all(
            token.special
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        self.goes_by_words = only_special and self._by_words(
            pa.array([_PROBE_TEXT])
        ).equals(self._ask([_PROBE_TEXT]))

    def encode(self, texts: pa.Array) -> pa.Array:
        return (
            self._by_words(texts)
            if self.goes_by_words
            else self._ask(texts.to_pylist())
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        content, offsets = to_buffers(texts)
        word_boundaries = _word_starts(content, offsets)
        words = from_buffers(content, word_boundaries).dictionary_encode()
        ids, word_offsets = to_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return from_buffers(
            ids, word_offsets[np.searchsorted(word_boundaries, offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the distinct `words`, encoding any cache misses.

        The hash table is built on `words` and probed with the cached words, which keeps it small.
        """
        match_indices = pc.index_in(self._known["word"], words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._ask(
            new_words.view(pa.large_string()).to_numpy(zero_copy_only=False),
            are_words=True,
        )
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        )
        if self._known.nbytes + new_words.nbytes + new_ids.nbytes <= CACHE_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": new_ids})]
            )
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _ask(self, texts: Iterable[str], are_words: bool = False) -> pa.Array:
        """Encode without the cache. Letter-only words go directly to the tokenizer's model, which is 3x faster."""
        ids = array("I")
        offsets = [0]
        tokenize = self.tokenizer.model.tokenize
        for text in texts:
            if are_words and _PLAIN_WORD.fullmatch(text):
                ids.fromlist(
                    [token.id for token in tokenize(text.translate(self._spellings))]
                )
            else:
                ids.fromlist(
                    self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                        0
                    ].ids
                )
            offsets.append(len(ids))
        return from_buffers(np.array(ids, TOKEN_ID), np.array(offsets))

    def _as_model_input(self, word: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(word) if normalizer else word
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )


def _word_starts(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    A word starts at the beginning of a text, at the last space before a non-whitespace character, or at a period or
    comma that follows a letter.
    """
    is_start = np.zeros(len(content) + 1, bool)
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_start[spaces] = _BEGINS_WORD[content[spaces + 1]]
    is_start[offsets - 1] = False
    punctuation = np.flatnonzero((content == ord(".")) | (content == ord(",")))
    is_start[punctuation] = _IS_LETTER[content[punctuation - 1]]
    is_start[offsets] = True
    return np.flatnonzero(is_start)


@lru_cache(maxsize=1)
def _load_word_encoder(definition: str) -> _WordEncoder:
    # Spark already runs one task per core, so tokenizer threads would only oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _WordEncoder(definition)
