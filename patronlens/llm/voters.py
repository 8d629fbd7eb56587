"""Lexicon and regex voters: labeling functions that give noisy toxicity labels.

A lexicon is a list of terms. A term is either a normalized word or a stem such as `idiot*`, which
matches any longer word with that prefix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronlens.llm.arrays import (
    Words,
    count_distinct,
    to_list_array,
    normalize_words,
    sizes_to_segment_ids,
)

BENIGN, TOXIC = 0, 1

_STEM_LENGTHS = range(3, 9)


@dataclass(frozen=True)
class Lexicon:
    """Votes for `label` when between `least` and `most` of a text's words match its terms."""

    name: str
    terms: tuple[str, ...]
    least: int = 1
    most: float = np.inf
    label: int = TOXIC


@dataclass(frozen=True)
class Pattern:
    """Votes for `label` when the RE2 expression `regex` matches anywhere in a text."""

    name: str
    regex: str
    label: int = TOXIC


Voter = Lexicon | Pattern


def voter_of(fields: dict) -> Voter:
    """Deserialize a voter from its JSON fields."""
    if "regex" in fields:
        return Pattern(**fields)
    return Lexicon(**{**fields, "terms": tuple(fields["terms"])})


def _build_lexicon(name: str, terms: str, label: int = TOXIC) -> Lexicon:
    return Lexicon(name, tuple(terms.split()), label=label)


# Common abusive English terms by category, plus phrasing that signals toxic or benign text.
ENGLISH_VOTERS = (
    _build_lexicon(
        "stupidity",
        "cretin dimwit dumb halfwit idiot idiot* imbecile moron moron* stupid",
    ),
    _build_lexicon(
        "belittling", "clown coward fool jerk loser losers pathetic useless worthless"
    ),
    _build_lexicon(
        "revulsion",
        "despicable disgusting loathsome repulsive revolting sickening vile",
    ),
    _build_lexicon(
        "dehumanizing",
        "filth garbage lowlife parasite scum scumbag subhuman trash vermin",
    ),
    _build_lexicon(
        "profanity", "asshole bastard bitch bitch* bullshit crap fuck fuck* shit shitty"
    ),
    _build_lexicon(
        "courtesy", "appreciate grateful kindly please sincerely thank thanks", BENIGN
    ),
    Pattern(
        "name_calling",
        r"(?i)\byou(?:'re| are)? (?:such |so |just )?(?:an? )?"
        r"(?:disgrace|dumb|failure|fool|idiot|joke|loser|moron|stupid|ugly|worthless)\b",
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(?:get lost|go to hell|nobody likes you|screw you|shut up)\b",
    ),
    Pattern(
        "threat",
        r"(?i)\b(?:(?:beat|destroy|hurt|kill) you(?:rself)?|deserves? to die)\b",
    ),
    Pattern(
        "masked_profanity", r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)"
    ),
    Pattern("shouting", r"[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}!"),
)


class TermIndex:
    """An index of term occurrences in a batch of non-null texts."""

    def __init__(self, texts: pa.Array):
        self.texts, self.words = texts, Words.of(texts)
        self.owners = sizes_to_segment_ids(self.words.counts)
        normalized_words = normalize_words(self.words.vocabulary)
        lengths = pc.utf8_length(normalized_words).to_numpy()
        codes = [np.flatnonzero(lengths > length) for length in (0, *_STEM_LENGTHS)]
        stems = (
            pc.utf8_replace_slice(normalized_words.take(word_codes), length, 2**31, "*")
            for length, word_codes in zip(_STEM_LENGTHS, codes[1:])
        )
        # Parallel arrays: every term derived from a vocabulary word, and that word's code.
        self.terms = pa.concat_arrays([normalized_words.take(codes[0]), *stems])
        self.codes = np.concatenate(codes)

    def occurrences(self, query_terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch-wide word position and the index in `query_terms` of each match."""
        term_ids = pc.index_in(self.terms, query_terms).fill_null(-1).to_numpy()
        codes = self.codes[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        match_counts = np.bincount(codes, minlength=len(self.words.vocabulary))
        positions = np.flatnonzero(match_counts[self.words.codes])
        matched_codes = self.words.codes[positions]
        matched_term_ids = (
            to_list_array(term_ids[np.argsort(codes)], match_counts)
            .take(matched_codes)
            .flatten()
        )
        return (
            np.repeat(positions, match_counts[matched_codes]),
            matched_term_ids.to_numpy(),
        )

    def counts(
        self, query_terms: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text indices, term indices and counts of `query_terms`, ordered by text."""
        positions, term_ids = self.occurrences(query_terms)
        packed_keys, counts = count_distinct((self.owners[positions] << 32) | term_ids)
        return packed_keys >> 32, packed_keys & (2**32 - 1), counts

    def votes(self, voters: Sequence[Voter]) -> np.ndarray:
        """Return a boolean matrix of shape (texts, voters) marking where each voter fires."""
        all_terms = sorted(
            {t for voter in voters if isinstance(voter, Lexicon) for t in voter.terms}
        )
        all_terms = pa.array(all_terms, pa.string())
        positions, term_ids = self.occurrences(all_terms)

        def apply_voter(voter: Voter) -> np.ndarray:
            if isinstance(voter, Pattern):
                return np.asarray(pc.match_substring_regex(self.texts, voter.regex))
            in_lexicon = np.asarray(
                pc.is_in(all_terms, pa.array(voter.terms, pa.string()))
            )
            matched_positions = np.unique(positions[in_lexicon[term_ids]])
            match_counts = np.bincount(
                self.owners[matched_positions], minlength=len(self.texts)
            )
            return (match_counts >= voter.least) & (match_counts <= voter.most)

        return (
            np.array(list(map(apply_voter, voters)), bool)
            .reshape(len(voters), len(self.texts))
            .T
        )
