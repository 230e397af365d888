"""Batch tokenization of texts with a ``tokenizers`` vocabulary."""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

from curbline.llm.arrays import run_offsets
from curbline.llm.batches import EncodedWords

_WORD_CACHE_SIZE = 2**19

# A plain word is Latin-1 letters followed by punctuation. Apostrophes are excluded because they
# may start a contraction.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD_PATTERN = (
    f"^(?P<letters>[{_LETTERS}]*)(?P<marks>[{re.escape(_PUNCTUATION)}]*)$"
)
_PROBE_TEXT = f" It's a  Probe,\twith 12 kinds\n\nof (gaps)... ́ IN\r\nit {_LETTERS}{_PUNCTUATION} "


class TextEncoder:
    """Encodes texts without special tokens, producing the same ids as the tokenizer.

    A probe text checks whether the tokenizer ignores whitespace and case and splits letters from
    punctuation. If so, a word's ids do not depend on context, so each distinct word is encoded
    only once and the two parts of a plain word are passed directly to the tokenizer's model. This
    is several times faster. Other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        char_map = {
            ord(char): _preprocess_text(tokenizer, char)
            for char in _LETTERS + _PUNCTUATION
        }
        memoize = lru_cache(_WORD_CACHE_SIZE)
        self._text_ids = partial(_text_ids, tokenizer)
        self._word_ids = memoize(self._text_ids)
        self._part_ids = memoize(partial(_part_ids, tokenizer.model, char_map))
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        self._words_stand_alone = self._by_word(pa.array([probe])) == [
            self._text_ids(probe)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian uint32 bytes. Null texts yield no ids."""
        if self._words_stand_alone:
            return self._by_word(texts)
        return [self._text_ids(text or "") for text in texts.to_pylist()]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words = EncodedWords.of(texts)
        parts = pc.extract_regex(words.vocabulary, _PLAIN_WORD_PATTERN)
        plain_ids = [
            _encode_distinct_words(self._part_ids, pc.utf8_lower(part))
            for part in parts.flatten()
        ]
        fallback_ids = _encode_distinct_words(
            self._word_ids, pc.if_else(parts.is_valid(), "", words.vocabulary)
        )
        ids = pc.binary_join_element_wise(*plain_ids, fallback_ids, b"").take(
            words.code
        )
        ids_by_text = pa.ListArray.from_arrays(run_offsets(words.counts), ids)
        return pc.binary_join(ids_by_text, b"").to_pylist()


def _text_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return _serialize_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _part_ids(model: Model, spelling: Mapping[int, str], part: str) -> bytes:
    return _serialize_ids(
        [token.id for token in model.tokenize(part.translate(spelling))]
    )


def _preprocess_text(tokenizer: Tokenizer, text: str) -> str:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is not None:
        text = "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
    return text


def _serialize_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_distinct_words(encode: Callable[[str], bytes], words: pa.Array) -> pa.Array:
    dict_array = words.fill_null("").dictionary_encode()
    distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
    return pa.array([encode(word) for word in distinct_words], pa.binary()).take(
        dict_array.indices
    )
