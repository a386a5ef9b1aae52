"""Dense feature extraction for the toxicity classifier."""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.arrays import offsets
from orderlens.llm.words import Words

# One lexicon of whole words, plus one per stem length to cover inflections.
STEM_LENGTHS = (None, 4, 5, 7)
PROXIMITY = 3

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves you're u ur "
    "du dich dir dein deine deinen euch euer "
    "tu toi ton tes vous votre vos "
    "tú tus usted ustedes vosotros"
).split()

# Character substitutions used to evade filters.
LEETSPEAK_MAP = str.maketrans(
    {
        "0": "o",
        "1": "i",
        "!": "i",
        "3": "e",
        "4": "a",
        "@": "a",
        "5": "s",
        "$": "s",
        "7": "t",
    }
)

_OUTER_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_OBFUSCATED = r"\pL[013457!@$*]+\pL|^(\pL[-._]){2,}\pL$"
_SEPARATORS = re.compile(r"[-._]")


@dataclass(frozen=True)
class Lexicon:
    """Terms and their toxicity weights. `evidence` has a row per term and a column per view of the training data."""

    terms: pa.Array
    evidence: np.ndarray


@dataclass(frozen=True)
class Wording:
    """Dictionary-encoded words for a batch of texts.

    `written` holds the distinct raw words, and `plain` their lowercased, deobfuscated forms.
    """

    words: Words
    places: np.ndarray
    written: pa.Array
    plain: pa.Array
    obfuscated: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Wording":
        words = Words.of(texts)
        raw_words, word_indices = words.vocabulary()
        trimmed = pc.utf8_lower(pc.utf8_trim(raw_words, _OUTER_PUNCTUATION))
        is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATED)
        deobfuscated = [
            _SEPARATORS.sub("", word).translate(LEETSPEAK_MAP)
            for word in trimmed.filter(is_obfuscated).to_pylist()
        ]
        normalised = pc.replace_with_mask(
            trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
        )
        return cls(words, word_indices, raw_words, normalised, is_obfuscated)

    def terms(self) -> Iterator[pa.Array]:
        """Yield one array per lexicon with the term (whole word or stem) for each distinct word."""
        return (
            pc.utf8_slice_codeunits(self.plain, 0, length) if length else self.plain
            for length in STEM_LENGTHS
        )

    def features(self, lexicons: tuple[Lexicon, ...], views: np.ndarray) -> np.ndarray:
        """Build a feature matrix with one row per text. `views` selects the lexicon view for each text.

        Each lexicon contributes its term density, evidence-weighted density and maximum evidence.
        These are followed by the rates of second-person pronouns, lexicon matches near such a pronoun,
        all-caps words, words ending in "!" or "?" and obfuscated words, and finally the log word count.
        """
        rows, columns = self.words.rows, []
        is_hit = np.zeros(len(rows), bool)
        for lexicon, terms in zip(lexicons, self.terms()):
            term_indices = (
                pc.index_in(terms, lexicon.terms).fill_null(-1).to_numpy()[self.places]
            )
            hits = np.flatnonzero(term_indices >= 0)
            evidence = lexicon.evidence[term_indices[hits], views[rows[hits]]]
            max_evidence = np.zeros(len(views))
            np.maximum.at(max_evidence, rows[hits], evidence)
            is_hit[hits[evidence > 0]] = True
            columns += [
                self._rate(hits, evidence > 0),
                self._rate(hits, evidence),
                max_evidence,
            ]

        is_second_person = self._of_words(
            pc.is_in(self.plain, pa.array(SECOND_PERSON, self.plain.type))
        )
        is_all_caps = pc.and_(
            pc.utf8_is_upper(self.written), pc.greater(pc.utf8_length(self.plain), 1)
        )
        is_emphatic = pc.or_(
            pc.ends_with(self.written, "!"), pc.ends_with(self.written, "?")
        )
        style_masks = [
            is_second_person,
            *map(self._of_words, (is_all_caps, is_emphatic, self.obfuscated)),
        ]
        hits = np.flatnonzero(is_hit)
        columns += [
            self._rate(hits, self._near(hits, is_second_person)),
            *(self._rate(np.flatnonzero(mask)) for mask in style_masks),
        ]
        return np.column_stack([*columns, np.log1p(self.words.counts)])

    def _of_words(self, dictionary_values: pa.Array) -> np.ndarray:
        return dictionary_values.to_numpy(zero_copy_only=False)[self.places]

    def _rate(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        counts = self.words.counts
        return np.bincount(
            self.words.rows[positions], weights, len(counts)
        ) / np.maximum(counts, 1)

    def _near(self, positions: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return whether each position is within `PROXIMITY` words of a word flagged by `mask` in the same text."""
        prefix_sums = offsets(mask)
        rows = self.words.rows[positions]
        start = self.words.first[rows]
        end = self.words.first[rows + 1]
        return (
            prefix_sums[np.minimum(positions + PROXIMITY + 1, end)]
            > prefix_sums[np.maximum(positions - PROXIMITY, start)]
        )
