"""Document tokenization, batched into runs of bounded size for sequence packing."""

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from splitframe.errors import InputError
from splitframe.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    rebatch_by_size,
    to_list_array,
    parent_indices,
    concat_ranges,
)
from splitframe.llm.corpus import select_texts

ID_TYPE = np.dtype("<u4")
RUN_TOKENS = 2**23

_ENCODE_BATCH_BYTES = 2**23
_WORD_CACHE_SIZE = 1_000_000
_STEMS_PER_TEXT = 64
# Latin letters followed by optional ASCII punctuation.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"
_PROBE_TEXT = " Éclair, THE dog's  bone?!\n\tin 1984 (ok). naïve;\r\n漢字 a-b dogs' "

# Maps texts to a flat array of token ids and the offsets of each text within it.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class _TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_offsets(
            [len(ids) for ids in id_lists]
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self.encode(texts.to_pylist())


class _WordEncoder(_TextEncoder):
    """Encoder that caches token ids per word. The tokenizer must mark word ends and ignore case and whitespace."""

    def __init__(self, tokenizer: Tokenizer, word_end_ids: np.ndarray):
        super().__init__(tokenizer)
        self.word_ends = word_end_ids
        self.known = pa.array([], pa.string())
        self.encoded = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        word_dict = words.flatten().dictionary_encode()
        stems, remainders = _split_trailing_punctuation(word_dict.dictionary)
        if len(self.known) > _WORD_CACHE_SIZE:
            self.known, self.encoded = self.known[:0], self.encoded[:0]

        # Dictionary indices are assigned in order: cached entries, then new stems, then new remainders.
        n_cached = len(self.known)
        cache_dict = pa.concat_arrays(
            [self.known, stems, remainders]
        ).dictionary_encode()
        stems, remainders = (
            cache_dict.indices.slice(n_cached, len(stems)),
            cache_dict.indices[n_cached + len(stems) :],
        )
        stems_end = max(n_cached, stems.fill_null(-1).to_numpy().max(initial=-1) + 1)
        self.known = cache_dict.dictionary
        new_encodings = self._encode_stems(self.known[n_cached:stems_end]), self.encode(
            self.known[stems_end:].to_pylist()
        )
        self.encoded = pa.concat_arrays(
            [self.encoded, *(to_binary_array(*part) for part in new_encodings)]
        )

        encoded_parts = self.encoded.take(stems).fill_null(b""), self.encoded.take(
            remainders
        )
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(*encoded_parts, b"").take(word_dict.indices)
        )
        return data.view(ID_TYPE), offsets[words.offsets.to_numpy()] // ID_TYPE.itemsize

    def _encode_stems(self, stems: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode stems in space-joined groups, then split on end-of-word tokens, since each stem has exactly one."""
        groups = to_list_array(
            stems, np.append(np.arange(0, len(stems), _STEMS_PER_TEXT), len(stems))
        )
        ids, _ = self.encode(pc.binary_join(groups, " ").to_pylist())
        offsets = np.append(0, np.flatnonzero(np.isin(ids, self.word_ends)) + 1)
        return (
            (ids, offsets)
            if len(offsets) == len(stems) + 1
            else self.encode(stems.to_pylist())
        )


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split each plain word into (lowercase letters, trailing punctuation). Other words become (null, word)."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    stems = pc.if_else(is_plain, pc.ascii_rtrim(words, string.punctuation), None)
    data, offsets = flatten_bytes(words)
    stem_lengths = pc.binary_length(stems).fill_null(0).to_numpy()
    lengths = np.diff(offsets) - stem_lengths
    remainders = to_binary_array(
        data[concat_ranges(offsets[:-1] + stem_lengths, lengths)],
        lengths_to_offsets(lengths),
    )
    return pc.utf8_lower(stems), remainders.cast(pa.string())


@dataclass(frozen=True)
class Vocabulary:
    """A serialized ``tokenizers`` definition, shipped with each task, and the end-of-document token id."""

    definition: str = field(repr=False)
    size: int
    end_id: int
    word_ends: np.ndarray | None = field(default=None, repr=False)

    @classmethod
    def load(cls, name: str, end_id: int, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer JSON file. Relative names resolve against ``directory``, by default ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        if not path.is_file():
            raise InputError(
                f"No tokenizer at {path}; give its folder or set TOKENIZER_DIR."
            )
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        return cls(
            definition,
            max(tokenizer.get_vocab_size(), end_id + 1),
            end_id,
            _find_word_end_ids(tokenizer, suffix),
        )

    def encoder(self) -> Encoder:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        return (
            _TextEncoder(tokenizer)
            if self.word_ends is None
            else _WordEncoder(tokenizer, self.word_ends)
        )


def _find_word_end_ids(tokenizer: Tokenizer, suffix: str | None) -> np.ndarray | None:
    """Return the end-of-word token ids if per-word and whole-text encoding match on the probe text, else None."""
    if not suffix:
        return None
    word_end_ids = np.array(
        [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ],
        ID_TYPE,
    )
    probe = pa.array([_PROBE_TEXT])
    encodings_match = np.array_equal(
        _WordEncoder(tokenizer, word_end_ids)(probe)[0],
        _TextEncoder(tokenizer)(probe)[0],
    )
    return word_end_ids if encodings_match else None


@dataclass(frozen=True)
class TokenRun:
    """The concatenated token ``ids`` of consecutive documents, end-of-document tokens included, with offsets in ``bounds``."""

    doc_ids: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray

    def pieces(self, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's document index, start and length. Only documents longer than ``capacity`` are split."""
        lengths = np.diff(self.bounds)
        chunks_per_doc = -(-lengths // capacity)
        doc_idx = parent_indices(chunks_per_doc)
        starts = concat_ranges(0, chunks_per_doc) * capacity
        return doc_idx, starts, np.minimum(lengths[doc_idx] - starts, capacity)


def _iter_token_runs(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, run_tokens: int
) -> Iterator[TokenRun]:
    def flush_buffer() -> TokenRun:
        doc_ids, ids, lengths = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return TokenRun(doc_ids, ids, lengths_to_offsets(lengths))

    buffer, encode = [], None
    for batch in rebatch_by_size(batches, min(_ENCODE_BATCH_BYTES, run_tokens)):
        encode = encode or vocabulary.encoder()
        ids, offsets = encode(batch["text"])
        buffer.append(
            (
                batch["doc_id"].to_numpy(),
                np.insert(ids, offsets[1:], vocabulary.end_id),
                np.diff(offsets) + 1,
            )
        )
        if sum(len(ids) for _, ids, _ in buffer) >= run_tokens:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def map_token_runs(
    docs: DataFrame,
    vocabulary: Vocabulary,
    run_tokens: int,
    pack_fn: Callable[[Iterator[TokenRun]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Tokenize each partition without a shuffle and pass runs of about ``run_tokens`` tokens to ``pack_fn``.

    Documents are sorted by id within each partition, so task retries produce the same rows.
    """
    sorted_docs = select_texts(docs).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(
        lambda batches: pack_fn(_iter_token_runs(batches, vocabulary, run_tokens)),
        schema,
    )
