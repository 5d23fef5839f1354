"""Encode full texts as token ids using a Hugging Face `tokenizers` file."""

import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from closebook.llm.arrays import (
    sizes_to_offsets,
    build_list_array,
    slice_by_bytes,
    split_words,
)
from closebook.storage import filesystem

ID_BYTES = 4

_WORDS_PER_CALL = 256
_TEXT_BYTES_PER_BATCH = 20 << 20
# Latin-1 letters, which are unaffected by normalisation, followed by optional punctuation.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[!-&(-/:;?]*$"
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PROBE_TEXT = (
    " It's  12\tSmall (probes),\r\nÉND of\x0bline\x0c. So, it; ends?! Word.*** "
)


def encode_token_ids(
    spark: SparkSession, text: Column, tokenizer_file: str, eos_token_id: int
) -> Column:
    """Encode `text` as little-endian uint32 token ids without special tokens, then append `eos_token_id`."""
    tokenizer_broadcast = spark.sparkContext.broadcast(
        filesystem.read_text(spark, tokenizer_file)
    )

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        yield from map(_Encoder(tokenizer_broadcast.value).encode, batches)

    return F.concat(encode(text), F.lit(eos_token_id.to_bytes(ID_BYTES, "little")))


class _Encoder:
    """Tokenizer wrapper that avoids redundant tokenization.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words, so each distinct word is
    encoded only once (about 90% of words are duplicates). If it also ignores case and splits off punctuation, even
    fewer words need encoding. `encode` uses the cheapest of the three strategies that matches the tokenizer's output on
    a probe text. The choice is stored as flags because bound methods would create a reference cycle, keeping the
    tokenizer in memory long after its task ends.

    Normalisation and pre-tokenization dominate the cost per word. If they leave lowercase words intact, those words
    are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe_texts = pa.array(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self.tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self.drops_space = _encode_by_word(probe_texts, self._whole) == self._whole(
            probe_texts
        )
        self.folds = _encode_by_word(
            probe_texts, lambda words: self._whole(_normalize_words(words))
        ) == self._whole(probe_texts)
        self.spelling = _build_letter_mapping(self.tokenizer)
        probe_words = pa.array(
            [
                *_LOWERCASE_LETTERS,
                _LOWERCASE_LETTERS * 4,
                _LOWERCASE_LETTERS[::-1],
                "the",
                "bookkeepers",
                "zzzzzzzz",
            ]
        )
        self.keeps_small_words = bool(self.spelling) and self._by_model(
            probe_words
        ) == self._whole(probe_words)
        if self.drops_space:
            # Words never contain a newline, so a newline token can delimit each word's ids.
            self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.Array) -> pa.Array:
        encode_fn = (
            (self._by_folded_word if self.folds else self._by_word)
            if self.drops_space
            else self._whole
        )
        encoded = []
        for chunk in slice_by_bytes(texts, _TEXT_BYTES_PER_BATCH):
            encoded.append(encode_fn(texts[chunk]))
            # Spark reuses this Python worker for later tasks, so release the vocabulary's working memory.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(encoded)

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text.as_py()).tobytes() for text in texts], pa.binary()
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        return _encode_by_word(texts, self._single_words)

    def _by_folded_word(self, texts: pa.Array) -> pa.Array:
        return _encode_by_word(
            texts, lambda words: self._by_word(_normalize_words(words))
        )

    def _single_words(self, words: pa.Array) -> pa.Array:
        if not self.keeps_small_words:
            return self._by_all_steps(words)
        is_lowercase = pc.match_substring_regex(
            words, f"^[{_LOWERCASE_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        strategies = (self._by_model, is_lowercase), (self._by_all_steps, ~is_lowercase)
        encoded = pa.concat_arrays(
            [
                encode_fn(words.filter(mask))
                for encode_fn, mask in strategies
                if mask.any()
            ]
        )
        return encoded.take(
            np.where(
                is_lowercase,
                np.cumsum(is_lowercase),
                is_lowercase.sum() + np.cumsum(~is_lowercase),
            )
            - 1
        )

    def _by_model(self, words: pa.Array) -> pa.Array:
        tokenize = self.tokenizer.model.tokenize
        ids = array("I")
        offsets = array("q", [0])
        for start in range(0, len(words), _WORDS_PER_CALL):
            for word in words[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            ):
                ids.fromlist(
                    [token.id for token in tokenize(word.translate(self.spelling))]
                )
                offsets.append(len(ids))
        return _pack_token_ids(np.asarray(offsets), np.asarray(ids, "<u4"))

    def _by_all_steps(self, words: pa.Array) -> pa.Array:
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [
                self._ids("\n".join([*batch.to_numpy(zero_copy_only=False), ""]))
                for batch in batches
            ]
        )
        is_delimiter = ids == self.tokenizer.token_to_id("\n")
        return _pack_token_ids(
            np.append(0, np.cumsum(~is_delimiter)[is_delimiter]), ids[~is_delimiter]
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from each lowercase letter to its pre-tokenized form.

    The table is empty if there is no pre-tokenizer or if an added token could match inside a word.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if pre_tokenizer is None or any(token.content.isalpha() for token in added_tokens):
        return {}
    return {
        ord(letter): "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        for letter in _LOWERCASE_LETTERS
    }


def _pack_token_ids(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * ID_BYTES).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct word once, then concatenate the token ids in word order for each text."""
    word_chunks = [split_words(texts[chunk]) for chunk in slice_by_bytes(texts)]
    merged_vocab = pa.concat_arrays(
        [words.vocabulary for words in word_chunks]
    ).dictionary_encode()
    ids = encode_words(merged_vocab.dictionary)
    vocab_offsets = sizes_to_offsets([len(words.vocabulary) for words in word_chunks])
    ids_by_chunk = (
        ids.take(merged_vocab.indices[offset:].take(words.codes))
        for words, offset in zip(word_chunks, vocab_offsets)
    )
    return pa.concat_arrays(
        [
            pc.binary_join(build_list_array(words.bounds, chunk_ids), b"")
            for words, chunk_ids in zip(word_chunks, ids_by_chunk)
        ]
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain Latin-1 words and insert a space before their trailing punctuation. Other words are unchanged."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), "[!-?]+$", r" \0")
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalized, words
    )
