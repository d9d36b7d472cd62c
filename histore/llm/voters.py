"""Weak supervision labeling functions for toxicity: lexicons, regex patterns, and term extraction."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from histore.llm.words import Words, counts_to_bounds, distinct_per_run, sliding_uint64

# Seed lexicons of common English abuse, by category. Lexicons for other languages are mined from labeled data.
LEXICONS = {
    "insults": "clown coward creep cretin dimwit fool freak idiot idiots imbecile jerk loser losers moron morons",
    "contempt": "brainless disgusting dumb hideous pathetic repulsive stupid ugly useless vile worthless",
    "degrading": "filth garbage maggot parasite scum scumbag subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucking piss shit",
}
# Patterns for abusive phrases, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)you('re| are)? (such )?(an? )?(idiot|moron|loser|fool|joke|disgrace|stupid|pathetic)",
    "threats": r"(?i)(kill|hang) yourself|go (die|to hell)|i('ll| will) (kill|hurt|destroy) you",
    "dismissal": r"(?i)shut (up|your mouth)|nobody (likes|wants) you|get lost",
    "masked_profanity": r"(?i)f[*#@]{1,2}c?k|sh[*#@!1]t|b[*#@!1]tch|a[$*]{2}hole",
}

# A term is a whole word or a stem: a fixed-length byte prefix that also matches the word's other inflections.
STEM_BYTES = (4, 5, 6, 7)
TERM_KINDS = 1 + len(STEM_BYTES)
# Repeated use of a term is a stronger signal than a single use, so it is encoded as a separate term.
FREQUENT_TERM_THRESHOLD = 3

_FREQUENT_BIT = 8


class Terms:
    """Integer-encoded terms for a batch of texts. The lowest four bits hold the kind and the frequent-term flag."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, lower=True, bare=True)
        prefixes = sliding_uint64(words.data)[words.starts].view(np.int64)
        terms_by_kind = [
            words.hashes().view(np.int64),
            *(prefixes & (1 << 8 * length) - 1 for length in STEM_BYTES),
        ]
        counts = 1 + np.searchsorted(STEM_BYTES, words.ends - words.starts, "right")
        all_terms = np.stack(
            [terms << 4 | kind for kind, terms in enumerate(terms_by_kind)], axis=1
        )
        self.texts = texts
        self._bounds = counts_to_bounds(counts)[words.bounds]
        self._terms = all_terms[np.arange(TERM_KINDS) < counts[:, None]]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term) pairs."""
        terms, bounds, counts = distinct_per_run(self._terms, self._bounds)
        return _append_frequent_terms(
            np.repeat(np.arange(len(self.texts)), np.diff(bounds)), terms, counts
        )

    def found_in(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, ``vocabulary`` index) pairs of matching terms, in ascending order."""
        base_terms = vocabulary & ~_FREQUENT_BIT
        matches, vocab_indices = _look_up(self._terms, base_terms)
        pairs, counts = np.unique(
            (np.searchsorted(self._bounds, matches, "right") - 1) << 32 | vocab_indices,
            return_counts=True,
        )
        text_indices, terms = _append_frequent_terms(
            pairs >> 32, base_terms[pairs & 0xFFFFFFFF], counts
        )
        matches, vocab_indices = _look_up(terms, vocabulary)
        order = np.lexsort((vocab_indices, text_indices[matches]))
        return text_indices[matches][order], vocab_indices[order]


def get_term_kinds(terms: np.ndarray) -> np.ndarray:
    """Return each term's kind: 0 for a whole word, or the 1-based index of its stem length in `STEM_BYTES`."""
    return terms % _FREQUENT_BIT


def words_to_terms(words: str) -> np.ndarray:
    """Encode a word list as whole-word terms, excluding stems."""
    _, terms = Terms(pa.array([words])).distinct()
    return terms[get_term_kinds(terms) == 0]


def _append_frequent_terms(
    text_indices: np.ndarray, terms: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_frequent = counts >= FREQUENT_TERM_THRESHOLD
    return np.append(text_indices, text_indices[is_frequent]), np.append(
        terms, terms[is_frequent] | _FREQUENT_BIT
    )


def _look_up(
    terms: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the terms found in the vocabulary, and their vocabulary indices."""
    vocab_indices = pc.index_in(terms, pa.array(vocabulary, pa.int64()))
    return (
        np.flatnonzero(vocab_indices.is_valid()),
        vocab_indices.drop_null().to_numpy(),
    )


@dataclass(frozen=True)
class Voters:
    """Labeling functions that flag a text if it contains a lexicon term or matches a pattern anywhere."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def vocabulary(self) -> np.ndarray:
        return np.unique(
            np.concatenate([np.zeros(0, np.int64), *self.lexicons.values()])
        )

    def vote(self, terms: Terms) -> np.ndarray:
        """Return a binary vote matrix with one row per text and columns in the order of `names`."""
        votes = np.zeros((len(terms.texts), len(self.names)), np.int64)
        vocabulary = self.vocabulary()
        text_indices, vocab_indices = terms.found_in(vocabulary)
        for voter_index, lexicon in enumerate(self.lexicons.values()):
            votes[
                text_indices[np.isin(vocabulary[vocab_indices], lexicon)], voter_index
            ] = 1
        for voter_index, pattern in enumerate(
            self.patterns.values(), len(self.lexicons)
        ):
            votes[:, voter_index] = pc.match_substring_regex(
                terms.texts, pattern
            ).fill_null(False)
        return votes
