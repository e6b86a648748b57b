"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from playmill.llm.batches import as_lists
from playmill.llm.words import WordCache, split_words

# Maximum number of uncached words per tokenizer call.
WORDS_PER_CALL = 500

_PROBE_TEXT = " It's one  Word,\tthen\r\nanother: 42 é !\n"


class Encoder:
    """Encodes texts without special tokens.

    With ``by_word``, each distinct word is encoded once and cached, which is several times faster.
    The ids are the same only if the tokenizer discards whitespace and no token spans it.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._definition = tokenizer_json
        self._by_word = by_word
        self._memory = WordCache(pa.list_(pa.uint32()))
        if by_word and not _ignores_spacing(Tokenizer.from_str(tokenizer_json)):
            raise ValueError(
                "this tokenizer encodes white space, so it cannot go word by word"
            )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(enc.ids for enc in encodings), np.uint32
            )
            return ids, np.fromiter(map(len, encodings), np.int64)
        words = split_words(texts)
        ids_per_word = self._memory.recall(words.vocabulary, self._ids_of).take(
            words.codes
        )
        end_offsets = ids_per_word.offsets.to_numpy()[np.cumsum(words.counts)]
        return ids_per_word.flatten().to_numpy(), np.diff(end_offsets, prepend=0)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        batches = (
            words.slice(i, WORDS_PER_CALL) for i in range(0, len(words), WORDS_PER_CALL)
        )
        return pa.concat_arrays([self._encode_words(batch) for batch in batches])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, dtype=np.int64), minlength=len(words)
        )
        return as_lists(np.array(encoding.ids, dtype=np.uint32), lengths)


def _ignores_spacing(tokenizer: Tokenizer) -> bool:
    by_word = tokenizer.encode(
        _PROBE_TEXT.split(), is_pretokenized=True, add_special_tokens=False
    )
    return by_word.ids == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
