"""Lexicon and regex labelling functions (voters) for toxicity. Each is noisy on its own."""

import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import Words

# Common abusive English terms by category. Lexicons for other languages are mined from labels.
SEED_LEXICONS = {
    "insults": "clown cretin dumb dumbass fool idiot idiots imbecile jerk loser moron stupid",
    "contempt": "disgusting filth garbage parasite pathetic scum trash vermin vile worthless",
    "profanity": "asshole bastard bitch bullshit crap fuck fucking prick shit slut whore",
}
# Regular expressions for hostile phrases, matched case-insensitively.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|stupid|loser|ugly)",
    "threat": r"\b(?:kill|hurt|beat|shoot|destroy) (?:you|yourself)\b|\bgo die\b",
    "dismissal": r"\b(?:shut up|get lost|go to hell|nobody likes you|i hate you)\b",
    "masked_word": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[i1]d[i1]0t|m0r[o0]n)",
}
MINED_LEXICONS = ("sure_words", "likely_words", "sure_stems", "likely_stems")
LEXICONS = (*SEED_LEXICONS, *MINED_LEXICONS)

# A trailing space distinguishes stems from whole words.
STEM_MARKER = " "
_STEM_CHARS = 5
_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"
_HIT_DENSITY_THRESHOLD = 1 / 250


def extract_terms(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return distinct terms and the indices of each vocabulary entry's normalised word and stem."""
    normalised = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    prefixes = pc.utf8_slice_codeunits(normalised, 0, _STEM_CHARS)
    stems = pc.binary_join_element_wise(prefixes, "", STEM_MARKER)
    terms = pa.concat_arrays([normalised, stems]).dictionary_encode()
    return terms.dictionary, terms.indices.to_numpy().reshape(2, -1)


@dataclass(frozen=True)
class Cues:
    """Cue terms to match and their membership matrix over ``LEXICONS``. A term may be in none."""

    terms: pa.Array
    membership: np.ndarray

    @classmethod
    def of(
        cls, mined_lexicons: Mapping[str, Sequence[str]], extra_terms: Sequence[str]
    ) -> "Cues":
        lexicons = {
            name: words.split() for name, words in SEED_LEXICONS.items()
        } | dict(mined_lexicons)
        term_sets = [set(lexicons.get(name, ())) for name in LEXICONS]
        terms = sorted(set(extra_terms).union(*term_sets))
        membership = [[term in term_set for term_set in term_sets] for term in terms]
        return cls(pa.array(terms), np.array(membership))


@dataclass(frozen=True)
class Evidence:
    """Term and pattern match counts for a batch of texts.

    ``docs``, ``terms`` and ``counts`` form a sparse document-term matrix of cue terms in COO
    format. The other arrays have one entry per text: ``hits`` counts the words that match any
    lexicon, and ``variety`` counts the distinct matching words.
    """

    docs: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray
    hits: np.ndarray
    variety: np.ndarray
    lexicon_hits: Mapping[str, np.ndarray]
    pattern_hits: Mapping[str, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array, cues: Cues) -> "Evidence":
        words, num_cues = Words.of(texts), len(cues.terms)
        batch_terms, vocab_term_ids = extract_terms(words)
        cue_ids = (
            pc.index_in(batch_terms, cues.terms)
            .fill_null(-1)
            .to_numpy()[vocab_term_ids]
        )
        is_cue = (cue_ids >= 0).any(axis=0)[words.ids]
        matched_ids = cue_ids[:, words.ids[is_cue]]
        keys, counts = np.unique(
            (words.docs[is_cue] * num_cues + matched_ids)[matched_ids >= 0],
            return_counts=True,
        )
        doc_indices, term_ids = np.divmod(keys, num_cues)

        is_hit = ((cue_ids >= 0) & cues.membership.any(axis=1)[cue_ids]).any(axis=0)[
            words.ids
        ]
        hit_word_ids = vocab_term_ids[0, words.ids[is_hit]].astype(np.int64)
        distinct_hits = np.unique(hit_word_ids * len(texts) + words.docs[is_hit])
        return cls(
            doc_indices,
            term_ids,
            counts,
            n_words=words.count(),
            hits=words.count(is_hit),
            variety=np.bincount(distinct_hits % len(texts), minlength=len(texts)),
            lexicon_hits={
                name: np.bincount(
                    doc_indices, counts * in_lexicon[term_ids], len(texts)
                )
                for name, in_lexicon in zip(LEXICONS, cues.membership.T)
            },
            pattern_hits={
                name: pc.count_substring_regex(
                    texts, pattern, ignore_case=True
                ).to_numpy()
                for name, pattern in PATTERNS.items()
            },
        )


class Voter(NamedTuple):
    """A labelling function that votes ``label`` where ``fires`` is true and abstains otherwise."""

    name: str
    label: int
    fires: Callable[[Evidence], np.ndarray]


def _make_lexicon_voter(name: str) -> Voter:
    return Voter(
        name,
        1,
        lambda seen: seen.lexicon_hits[name]
        > _HIT_DENSITY_THRESHOLD / 4 * seen.n_words,
    )


def _make_pattern_voter(name: str) -> Voter:
    return Voter(name, 1, lambda seen: seen.pattern_hits[name] > 0)


def _has_high_hit_density(seen: Evidence) -> np.ndarray:
    return seen.hits > _HIT_DENSITY_THRESHOLD * seen.n_words


def _has_low_toxicity_signal(seen: Evidence) -> np.ndarray:
    return ~_has_high_hit_density(seen) & (sum(seen.pattern_hits.values()) == 0)


VOTERS = (
    *map(_make_lexicon_voter, LEXICONS),
    *map(_make_pattern_voter, PATTERNS),
    Voter(
        "repeated_abuse", 1, lambda seen: _has_high_hit_density(seen) & (seen.hits >= 2)
    ),
    Voter(
        "varied_abuse",
        1,
        lambda seen: _has_high_hit_density(seen) & (seen.variety >= 3),
    ),
    Voter("one_stray_word", 0, lambda seen: seen.variety == 1),
    Voter("little_abuse", 0, _has_low_toxicity_signal),
)
