"""Batch text encoding with a `tokenizers` tokenizer and a per-word token id cache."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from larder.llm.support.words import split_words

_CACHE_BYTES = 32 << 20
# Latin, Greek and Cyrillic letters, whose normalisation does not depend on adjacent letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_TRAILING_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = (
    " It's 12\tRed,  apples\n\n\u0301é . x\r\n\x0b\x0cÉnd. ΟΔΟΣ; McCoy: да! no? "
)


class TokenFormat(NamedTuple):
    """A `tokenizers` file, the end-of-document token id, and the bytes per id (2 or 4)."""

    tokenizer_file: str
    end_id: int
    id_bytes: int = 4


class Encoder:
    """Encodes texts as token ids.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Each
    distinct word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, token_fmt: TokenFormat):
        self._tokenizer = Tokenizer.from_file(token_fmt.tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if (
            token_fmt.id_bytes not in (2, 4)
            or self._tokenizer.get_vocab_size() > 256**token_fmt.id_bytes
        ):
            raise ValueError(
                f"the tokenizer's ids cannot be stored in {token_fmt.id_bytes} bytes"
            )
        self._dtype = np.dtype(f"<u{token_fmt.id_bytes}")
        self._end = np.array([token_fmt.end_id], self._dtype).tobytes()
        # Use a fast path only if it matches the tokenizer's output on a probe text of edge cases.
        fast_paths = (
            _WordIds(self._tokenizer, self._dtype, self._ids, letter_map)
            for letter_map in (_get_normalised_letters(self._tokenizer), {})
        )
        self._word_ids = next(
            (candidate for candidate in fast_paths if self._agrees_with(candidate)),
            None,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text, untruncated, as little-endian ids plus the end-of-document id."""
        if self._word_ids is None:
            ids = _pack_token_ids(map(self._ids, texts.to_pylist()), self._dtype)
        else:
            ids = self._word_ids.encode(texts)
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _agrees_with(self, word_encoder: "_WordIds") -> bool:
        return word_encoder.encode(pa.array([_PROBE_TEXT])) == _pack_token_ids(
            [self._ids(_PROBE_TEXT)], self._dtype
        )


class _WordIds:
    """Encodes texts word by word, caching the ids of each word.

    A full cache stops accepting entries rather than evicting, as frequent words tend to come early.

    Normalisation and pre-tokenization cost more than BPE merges. A word made up only of letters in
    `letter_map`, after removing trailing punctuation, skips both and goes directly to the
    tokenizer's model.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        dtype: np.dtype,
        encode_fn: Callable[[str], list[int]],
        letter_map: dict[int, str],
    ):
        self._model = tokenizer.model
        self._dtype = dtype
        self._encode = encode_fn
        self._letters = letter_map
        self._alphabet = frozenset(map(chr, letter_map))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        vocabulary, word_indices, offsets = split_words(texts)
        parts = pc.dictionary_encode(pa.concat_arrays(self._without_marks(vocabulary)))
        part_ids = self._look_up(parts.dictionary).take(parts.indices)
        stem_ids = part_ids[: len(vocabulary)]
        punctuation_ids = part_ids[len(vocabulary) :]
        word_ids = pc.binary_join_element_wise(stem_ids, punctuation_ids, b"").take(
            word_indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), word_ids), b""
        )

    def _without_marks(self, words: pa.Array) -> list[pa.Array]:
        """Split trailing punctuation off letter-only words and return `[words, punctuation]`."""
        # Words never contain spaces; the space keeps the character class valid with no letters.
        pattern = f"^[ {''.join(sorted(self._alphabet))}]+[{_TRAILING_PUNCTUATION}]$"
        has_punctuation = pc.match_substring_regex(words, pattern)
        return [
            pc.if_else(
                has_punctuation, pc.ascii_rtrim(words, _TRAILING_PUNCTUATION), words
            ),
            pc.if_else(has_punctuation, pc.utf8_slice_codeunits(words, -1), ""),
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct `words`, encoding any cache misses.

        The hash table is built on `words`, the smaller side, and probed with the cached words.
        """
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = _pack_token_ids(
            map(self._new_ids, new_words.to_pylist()), self._dtype
        )
        ids = pa.concat_arrays([self._ids, new_ids])
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _new_ids(self, word: str) -> list[int]:
        if word and self._alphabet.issuperset(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._letters))
            ]
        return self._encode(word)


def _pack_token_ids(id_lists: Iterable[list[int]], dtype: np.dtype) -> pa.Array:
    """Serialise each list of token ids as one binary value."""
    flat_ids, offsets = [], [0]
    for ids in id_lists:
        flat_ids += ids
        offsets.append(len(flat_ids) * dtype.itemsize)
    buffers = map(
        pa.py_buffer, (np.array(offsets, np.int32), np.array(flat_ids, dtype))
    )
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _get_normalised_letters(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the code point of each letter that does not split a word to its normalised form."""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    has_wordlike_token = any(
        not text.strip(_LETTERS + _TRAILING_PUNCTUATION) for text in added_tokens
    )
    if tokenizer.pre_tokenizer is None or has_wordlike_token:
        return {}
    normalise = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    letter_map = {}
    for letter in _LETTERS:
        match tokenizer.pre_tokenizer.pre_tokenize_str(normalise(f"a{letter}a")):
            case [(pre_token, _)] if pre_token.startswith("a") and pre_token.endswith(
                "a"
            ):
                letter_map[ord(letter)] = pre_token[1:-1]
    return letter_map
