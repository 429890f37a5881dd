"""Encode documents as token ids using a `tokenizers` vocabulary."""

import os
from codecs import charmap_decode
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from shopcensus.llm.batches import limit_arrow_batch_size, utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Number of distinct words whose token ids a task caches before clearing the cache.
_REMEMBERED_WORDS = 1_000_000

# Byte-level vocabularies map these bytes to characters from U+0100 on, and the rest to Latin-1.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer JSON file, defaulting to the byte-level vocabulary in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return file.read_text(encoding="utf-8")


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span a word boundary produced by `_split_words`."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts into words and return the words with each text's offsets into them.

    Texts are split before a space that is definitely not followed by whitespace, between a
    lowercase ASCII letter and a comma or period, and after a single newline that follows a period.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
    )
    content = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(content) + 1, bool)
    byte, next_byte = content[:-1], content[1:]
    # Non-ASCII whitespace starts with one of the UTF-8 bytes C2, E1, E2 or E3.
    maybe_whitespace = (next_byte == 0xC2) | ((next_byte >= 0xE1) & (next_byte <= 0xE3))
    is_visible = (next_byte > ord(" ")) & ~maybe_whitespace
    is_boundary[:-2] = (byte == ord(" ")) & is_visible
    is_punctuation = (next_byte == ord(",")) | (next_byte == ord("."))
    is_boundary[1:-1] |= (byte >= ord("a")) & (byte <= ord("z")) & is_punctuation
    is_boundary[2:-1] |= (
        (byte[:-1] == ord(".")) & (byte[1:] == ord("\n")) & is_visible[1:]
    )
    is_boundary[: text_offsets[0]], is_boundary[text_offsets] = False, True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        texts.type, len(boundaries) - 1, [None, pa.py_buffer(boundaries), data_buffer]
    )
    return words, np.searchsorted(boundaries, text_offsets)


class Encoder:
    """Encodes batches of UTF-8 texts within a task, treating special tokens as ordinary text.

    When the vocabulary allows it, each distinct word is tokenized once and cached. This produces
    the same ids as tokenizing every full text, several times faster.
    """

    def __init__(self, vocabulary: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(self._tokenizer)
        self._end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        apply_merges = self._tokenizer.model.tokenize

        def encode_text(raw: bytes) -> list[int]:
            text = raw.decode(errors="replace")
            if self._by_word and text.removeprefix(" ").isalpha():
                # The word cannot be split further, so skip pre-tokenization and apply the merges.
                return [
                    token.id
                    for token in apply_merges(
                        charmap_decode(raw, None, _BYTE_ALPHABET)[0]
                    )
                ]
            return self._tokenizer.encode(text, add_special_tokens=False).ids

        return pa.array(map(encode_text, texts.to_pylist()), pa.list_(pa.int32()))

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        indices = np.array(pc.index_in(distinct_words, self._words).fill_null(-1))
        cache_misses = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._tokenize(cache_misses)]
        )
        return self._word_ids.take(indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with the end id after each text, and the text offsets."""
        if self._by_word:
            words, word_offsets = _split_words(texts)
            dict_encoded = words.dictionary_encode()
            id_lists = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
            offsets = id_lists.offsets.to_numpy()[word_offsets]
        else:
            id_lists = self._tokenize(texts)
            offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))


def prepare_for_encoding(docs: DataFrame) -> DataFrame:
    """Select the `doc_id` and UTF-8 `text` columns that a task needs to encode documents."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), utf8_bytes().alias("text")
    )


def encode_documents(
    docs: DataFrame, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens` and `ids` (ending in `end_id`), preserving row order.

    A null text is treated as empty and encoded as just `end_id`.
    """
    vocabulary = read_vocabulary(tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(vocabulary, end_id)
            ids, offsets = encoder.encode(batch["text"])
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                pa.ListArray.from_arrays(offsets, ids),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])

    return prepare_for_encoding(docs).mapInArrow(
        encode_batches, "doc_id long, n_tokens long, ids array<int>"
    )
