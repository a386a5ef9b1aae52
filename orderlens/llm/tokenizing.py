"""Token ids and counts that match the `tokenizers` library exactly, using fewer merge operations.

Before the job runs, each vocabulary entry is tokenized on its own. Entries that encode to a single
token go into a lookup table, and the merge rules are only applied to pre-tokens missing from that
table. Each task also caches the words it has already encoded.
"""

import codecs
import json
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice, starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orderlens.llm.arrays import offsets, concat_ranges, unpack_binary
from orderlens.llm.frames import map_text_batches
from orderlens.llm.words import SPACE, dictionary_encode_spans

MEMO_BYTES = 64 * 2**20

_CACHE_ENTRY_BYTES = 120
_CLAUSE_MARKS = np.isin(np.arange(256), list(b".,;:!?"))
_is_latin_word = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+").fullmatch
# Byte-level tokenizers map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
# These texts encode differently if a tokenizer uses context across word boundaries.
_PROBE_TEXTS = [
    "Of the in a, U.S.A; no:yes! so? it's  1 23 .\n\n New\tYork ! ? ",
    " a \u00a0 b \u0301 \n c\r\n d",
]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer with precomputed metadata for fast encoding."""

    definition: str
    whole_tokens: dict[str, int]
    added_tokens: tuple[str, ...]
    splits_after_words: bool

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a `tokenizer.json` on the driver; executors do not need a copy of the file.

        Truncation, padding and dropout are disabled.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        config["model"].pop("dropout", None)
        definition = json.dumps(config)
        tokenizer = Tokenizer.from_str(definition)
        model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder().values()

        word_suffix = getattr(model, "end_of_word_suffix", None) or ""
        entries = {
            entry.removesuffix(word_suffix)
            for entry in tokenizer.get_vocab(with_added_tokens=False)
        }
        whole_tokens = {
            entry: tokens[0].id
            for entry in entries
            if len(tokens := model.tokenize(entry)) == 1
        }
        vocabulary = cls(
            definition,
            whole_tokens,
            tuple(token.content for token in added_tokens),
            True,
        )

        expected_ids = [
            token_id
            for text in _PROBE_TEXTS
            for token_id in tokenizer.encode(text, add_special_tokens=False).ids
        ]
        ids_match = (
            CachingEncoder(vocabulary).ids(pa.array(_PROBE_TEXTS))[0].tolist()
            == expected_ids
        )
        crosses_boundary = (
            token.rstrip
            or _find_word_boundaries(
                np.frombuffer(token.content.encode(), np.uint8)
            ).any()
            for token in added_tokens
        )
        return replace(
            vocabulary, splits_after_words=ids_match and not any(crosses_boundary)
        )


class CachingEncoder:
    """Per-task tokenizer that splits texts at word boundaries and caches the encoding of each distinct part."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokenizer = tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._normalise = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = (
            tokenizer.pre_tokenizer.pre_tokenize_str
            if tokenizer.pre_tokenizer is not None
            else None
        )
        self._byte_level = (
            isinstance(pre_tokenizer := tokenizer.pre_tokenizer, ByteLevel)
            and not pre_tokenizer.add_prefix_space
        )
        self._merge = tokenizer.model.tokenize
        # Disable the library's cache: it outlives its tokenizer, so a reused worker would leak memory with every task.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        self._has_added_token = re.compile(
            "|".join(map(re.escape, vocabulary.added_tokens)) or "(?!)"
        ).search
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        _, token_offsets, part_indices, part_offsets = self._encode_parts(texts)
        return np.diff(offsets(np.diff(token_offsets)[part_indices])[part_offsets])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, token_offsets, part_indices, part_offsets = self._encode_parts(texts)
        sizes = np.diff(token_offsets)[part_indices]
        return (
            ids[concat_ranges(token_offsets[part_indices], sizes)],
            offsets(sizes)[part_offsets],
        )

    def _encode_parts(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Split the texts into parts and encode each distinct part.

        Returns the token ids and token offsets of the distinct parts, the dictionary index of each
        part, and the offset of each text's first part.
        """
        data, text_offsets = unpack_binary(texts.fill_null(""), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._vocabulary.splits_after_words:
            is_boundary[:-1] |= _find_word_boundaries(data)
        boundaries = np.flatnonzero(is_boundary)
        parts, part_indices = dictionary_encode_spans(
            data, boundaries[:-1], boundaries[1:]
        )

        if self._memo_bytes > MEMO_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            self._memo = dict(islice(self._memo.items(), len(self._memo) // 2))
            self._memo_bytes = sum(starmap(_cache_entry_size, self._memo.items()))
        get_cached = self._memo.get
        encoded = [
            get_cached(part) or self._encode(part)
            for part in parts.to_numpy(zero_copy_only=False)
        ]
        return (
            *unpack_binary(pa.array(encoded, pa.large_binary()), np.uint32),
            part_indices,
            np.searchsorted(boundaries, text_offsets),
        )

    def _encode(self, part: str) -> bytes:
        normalised = self._normalise(part)
        ids = array("I")
        if self._split is None or self._has_added_token(part + normalised):
            ids.extend(self._tokenizer.encode(part, add_special_tokens=False).ids)
        else:
            for pre_token in self._pre_tokens(normalised):
                if (
                    token_id := self._vocabulary.whole_tokens.get(pre_token)
                ) is not None:
                    ids.append(token_id)
                else:
                    ids.extend([token.id for token in self._merge(pre_token)])
        self._memo[part] = encoded = ids.tobytes()
        self._memo_bytes += _cache_entry_size(part, encoded)
        return encoded

    def _pre_tokens(self, normalised: str) -> Sequence[str]:
        """Split normalised text into pre-tokens.

        A byte-level pre-tokenizer never splits a run of letters or its leading space, so it is skipped for those.
        """
        if self._byte_level and _is_latin_word(normalised):
            return codecs.charmap_decode(
                normalised.encode(), "strict", _BYTE_TO_UNICODE
            )[:1]
        return [pre_token for pre_token, _ in self._split(normalised)]


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each text, without truncation or BOS/EOS tokens.

    A special token's string inside a text counts as that token. Null text is treated as empty. The
    result depends only on the row's text, so duplicate rows get the same counts. Empty input returns
    no rows, and existing output columns are overwritten.
    """

    def count_partition(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        encoder = None
        for texts in batches:
            encoder = encoder or CachingEncoder(vocabulary)
            yield pc.binary_length(texts).fill_null(0), encoder.counts(texts)

    return map_text_batches(
        docs, text, count_partition, "n_bytes bigint, n_tokens bigint"
    )


def _cache_entry_size(part: str, encoded: bytes) -> int:
    return _CACHE_ENTRY_BYTES + len(part) + len(encoded)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces after a known non-whitespace character and clause punctuation after an ASCII letter.

    Non-ASCII whitespace is either two bytes with lead byte 0xC2 or three bytes with lead byte 0xE1 to 0xE3.
    """
    padded = np.pad(data, (3, 0))
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    after_non_whitespace = (
        (prev1 > SPACE) & (prev2 != 0xC2) & (prev3 - 0xE1 > 0xE3 - 0xE1)
    )
    after_letter = (prev1 | 0x20) - ord("a") < 26
    return (data == SPACE) & after_non_whitespace | _CLAUSE_MARKS[data] & after_letter
