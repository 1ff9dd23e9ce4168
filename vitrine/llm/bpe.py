"""Streaming BPE encoding and decoding, applied as a map over the documents with no shuffle.

The encoder reads text in chunks and emits tokens once they fall outside the vocabulary's lookahead window.
Its state stays bounded regardless of the length of the text or of any single word.
"""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from vitrine.llm.batches import as_strings, sliced_udf, with_text_columns
from vitrine.llm.bpe_vocabulary import Vocabulary

_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct({"ids": _IDS_TYPE, "decoded": pa.string()})

_CHUNK_SIZE = 2**16
_MAX_CACHED_WORDS = 2**19
_MAX_CACHED_WORD_LENGTH = 40

# A split pattern needs fewer than this many characters of lookahead to determine where a word ends.
_SPLIT_LOOKAHEAD = 4

# Matches the last character that cannot compose with the preceding one: neither a mark nor a Hangul vowel or final.
_LAST_STARTER = regex.compile(
    r"[^\p{M}\p{Hangul_Syllable_Type=V}\p{Hangul_Syllable_Type=T}]", regex.REVERSE
)


def _pack_tokens(tokens: Iterable[int]) -> bytes:
    return array("i", tokens).tobytes()


def _split_stable_tokens(
    vocabulary: Vocabulary, word: bytes
) -> tuple[list[int], bytes]:
    """Return the leading tokens that more input cannot change, and the remaining bytes (at most twice the lookahead)."""
    stable_tokens = []
    start = 0
    lookahead = vocabulary.lookahead
    while len(word) - start > 2 * lookahead:
        window = word[start : start + 3 * lookahead]
        cutoff = start + len(window) - lookahead
        # Unstable tokens lie entirely within the lookahead, so any token that starts before the cutoff is stable.
        for token in vocabulary.merge(window, is_whole=False):
            if start >= cutoff:
                break
            stable_tokens.append(token)
            start += len(vocabulary.spellings[token])
    return stable_tokens, word[start:]


def _encode_word(vocabulary: Vocabulary, word: bytes) -> bytes:
    stable_tokens, remainder = _split_stable_tokens(vocabulary, word)
    return _pack_tokens(stable_tokens + vocabulary.merge(remainder, is_whole=True))


class _WordTokenCache(dict):
    """Size-bounded cache of the tokens of complete words. Only short words are cached."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        tokens = _encode_word(self._vocabulary, word.encode())
        if len(self) == _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = tokens
        return tokens


class Encoder:
    """Incremental encoder from arbitrarily chunked text to token ids.

    It keeps three small buffers: characters that may start a special token or take more combining marks, characters
    whose word boundary is not yet known, and the bytes of the incomplete word that are near the lookahead window.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._recent = _WordTokenCache(vocabulary)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._longest_special = max(map(len, special_tokens), default=0)
        self._raw = ""
        self._unsplit = ""
        self._open_word = b""

    @property
    def held_back(self) -> int:
        return len(self._raw) + len(self._unsplit) + len(self._open_word)

    def feed(self, chunk: str, is_last: bool = False) -> np.ndarray:
        """Encode a chunk and return the ids that are now stable. The encoder resets after the last chunk."""
        *segments, remainder = self._special.split(self._raw + chunk)
        ids = [
            self._close(text) + _pack_tokens([self._vocabulary.special_ids[token]])
            for text, token in batched(segments, 2)
        ]
        if is_last:
            self._raw = ""
            ids.append(self._close(remainder))
        else:
            starter = _LAST_STARTER.search(
                remainder, 0, max(0, len(remainder) - self._longest_special)
            )
            safe_end = starter.start() if starter else 0
            self._raw = remainder[safe_end:]
            ids.append(self._advance(remainder[:safe_end]))
        return np.frombuffer(b"".join(ids), np.int32)

    def _whole_words(self, words: list[str]) -> bytes:
        first_word_ids = b""
        if words and self._open_word:
            first_word_ids, self._open_word = (
                _encode_word(self._vocabulary, self._open_word + words.pop(0).encode()),
                b"",
            )
        return first_word_ids + b"".join(map(self._recent.__getitem__, words))

    def _close(self, raw_text: str) -> bytes:
        text, self._unsplit = self._unsplit + self._vocabulary.normalize(raw_text), ""
        return self._whole_words(self._vocabulary.words(text))

    def _advance(self, raw_text: str) -> bytes:
        text = self._unsplit + self._vocabulary.normalize(raw_text)
        spans = self._vocabulary.word_spans(text)
        cutoff = len(text) - _SPLIT_LOOKAHEAD
        ids = self._whole_words(
            [text[start:end] for start, end in spans if end <= cutoff]
        )
        start = next((start for start, end in spans if end > cutoff), len(text))
        # Buffer enough of a long incomplete word for the split pattern to match it as the same kind of word next time.
        resume_offset = max(start, cutoff - _SPLIT_LOOKAHEAD)
        stable_tokens, self._open_word = _split_stable_tokens(
            self._vocabulary, self._open_word + text[start:resume_offset].encode()
        )
        self._unsplit = text[resume_offset:]
        return ids + _pack_tokens(stable_tokens)


class Decoder:
    """Incremental decoder from arbitrarily chunked token ids to text.

    Its state is up to three bytes of an incomplete character, plus whether the next token needs a separator. Invalid
    UTF-8 is replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens = vocabulary.token_bytes()
        self._separator = vocabulary.separator
        # Token ``n`` is stored at index ``n + 1``. Out-of-range ids are clipped to the empty entries at either end.
        entries = [
            self._separator + tokens[n] if n in tokens else b""
            for n in range(-1, max(tokens) + 2)
        ]
        self._bytes = np.array(entries, object)
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._is_at_start = True

    def feed(self, ids: Sequence[int] | np.ndarray, is_last: bool = False) -> str:
        """Decode a chunk and return the characters it completes. The decoder resets after the last chunk."""
        data = b"".join(
            self._bytes.take(np.asarray(ids, np.int64) + 1, mode="clip").tolist()
        )
        if data and self._is_at_start:
            data, self._is_at_start = data.removeprefix(self._separator), False
        self._is_at_start |= is_last
        return self._characters.decode(data, is_last)


def _pieces(length: int) -> list[tuple[slice, bool]]:
    return [
        (slice(start, start + _CHUNK_SIZE), start + _CHUNK_SIZE >= length)
        for start in range(0, length or 1, _CHUNK_SIZE)
    ]


class _Codec:
    """Per-task encoder and decoder for Arrow columns."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder(self._vocabulary)

    @cached_property
    def _decoder(self) -> Decoder:
        return Decoder(self._vocabulary)

    def _ids(self, text: str) -> np.ndarray:
        return np.concatenate(
            [
                self._encoder.feed(text[chunk], is_last)
                for chunk, is_last in _pieces(len(text))
            ]
        )

    def _text(self, ids: np.ndarray) -> str:
        return "".join(
            self._decoder.feed(ids[chunk], is_last)
            for chunk, is_last in _pieces(len(ids))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(list(map(self._ids, as_strings(texts))), _IDS_TYPE)

    def decode(self, ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                self._text(row.values.drop_null().to_numpy()) if row.is_valid else ""
                for row in ids
            ]
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], type=_ROUND_TRIP_TYPE
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of the full ``text``. Null text yields an empty list.

    Special tokens in the text are recognized, but none are added. Each row is encoded independently.
    """
    return docs.withColumn(
        "ids", sliced_udf(_Codec(vocabulary).encode, _IDS_TYPE)("text")
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from ``ids``, including special tokens.

    A null list yields an empty string, and null or unknown ids are skipped. If the vocabulary has no decoder, the
    token strings are joined with spaces.
    """
    return docs.withColumn(
        "decoded", sliced_udf(_Codec(vocabulary).decode, pa.string())("ids")
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    return with_text_columns(docs, _Codec(vocabulary).round_trip, _ROUND_TRIP_TYPE)
