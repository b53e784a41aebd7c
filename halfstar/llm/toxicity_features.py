"""Dense text features for toxicity classification."""

import math
import re
import string
from collections.abc import Iterable, Mapping
from itertools import compress

import numpy as np
from xxhash import xxh3_64_intdigest

# General English lexicons by category. The learned lexicon covers other languages and local slang.
# Words that are common in another language, such as the German article "die", are excluded.
LEXICONS = {
    "insult": frozenset(
        "bastard cretin dumb dumbass fool freak idiot idiotic idiots imbecile jerk loser losers moron morons "
        "scum stupid ugly".split()
    ),
    "profanity": frozenset(
        "asshole bitch bullshit crap damn dick fuck fucked fucking piss shit shitty".split()
    ),
    "threat": frozenset(
        "beat choke destroy hate hurt kill murder punch shoot stab strangle".split()
    ),
}

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu toi vous du dich dir dein deine tú usted".split()
)

# Maps digits and symbols to the letters they commonly replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

STEM_LENGTHS = range(3, 9)
STEM_SUFFIX = "-"
PROXIMITY_WINDOW_WORDS = 4

PUNCTUATION = string.punctuation.encode()
PUNCTUATION_TO_SPACE = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))
OBFUSCATION_PATTERN = re.compile(r"[013457@$!*][^\W\d_]")

FEATURE_NAMES = (
    *(f"{category}_density" for category in LEXICONS),
    "learned_density",
    "strongest_term",
    "total_strength",
    "flagged_words",
    "second_person_density",
    "second_person_proximity",
    "addressed_share",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
    "log_words",
)


def tokenize_words(text: bytes) -> list[str]:
    """Split a text into lowercase words on whitespace and ASCII punctuation."""
    return text.translate(PUNCTUATION_TO_SPACE).decode().lower().split()


def terms_of(word: str) -> list[str]:
    """Return the lexicon terms that would match a word: the word itself and its proper prefixes, ending in a dash."""
    return [
        word,
        *(word[:length] + STEM_SUFFIX for length in STEM_LENGTHS if len(word) > length),
    ]


def compute_minhash(words: list[str]) -> int:
    """Return the MinHash over three-word shingles, which is equal for duplicates and most near-duplicates."""
    shingles = (
        map(" ".join, zip(words, words[1:], words[2:]))
        if len(words) > 2
        else [" ".join(words)]
    )
    return min(map(xxh3_64_intdigest, map(str.encode, shingles))) >> 1


class LearnedLexicon:
    """A mapping from words and stems to their strengths."""

    def __init__(self, strengths: Mapping[str, float]) -> None:
        self.strengths = dict(strengths)
        self._openings = {term[: STEM_LENGTHS[0]] for term in strengths}

    def matches(self, words: Iterable[str]) -> dict[str, float]:
        """Map each word that matches the lexicon to the maximum strength of its matching terms."""
        prefix_length = STEM_LENGTHS[0]
        prefixes = self._openings
        candidates = [word for word in words if word[:prefix_length] in prefixes]
        strengths = {
            word: max(self.strengths.get(term, 0.0) for term in terms_of(word))
            for word in candidates
        }
        return {word: strength for word, strength in strengths.items() if strength}


def extract_features(text: bytes, learned_lexicon: LearnedLexicon) -> list[float]:
    """Compute the feature values for a full text, in ``FEATURE_NAMES`` order."""
    words = tokenize_words(text)
    distinct_words = set(words)
    n_words = len(words) or 1
    n_bytes = len(text) or 1

    def find_positions(vocabulary: Iterable[str]) -> np.ndarray:
        matched = distinct_words.intersection(vocabulary)
        return np.fromiter(
            (
                compress(range(len(words)), map(matched.__contains__, words))
                if matched
                else ()
            ),
            int,
        )

    def compute_char_rate(characters: bytes) -> float:
        return (len(text) - len(text.translate(None, characters))) / n_bytes

    deobfuscated = _deobfuscate_words(text)
    strengths = learned_lexicon.matches(distinct_words.union(deobfuscated))
    flagged = set(strengths).union(*LEXICONS.values())
    hit_positions = find_positions(flagged)
    pronoun_positions = find_positions(SECOND_PERSON)
    obfuscated_hits = sum(word in flagged for word in deobfuscated)
    distances = _nearest_distances(hit_positions, pronoun_positions)
    return [
        *(
            len(find_positions(lexicon)) / n_words
            for lexicon in (*LEXICONS.values(), strengths)
        ),
        max(strengths.values(), default=0.0),
        math.fsum(strengths.values()),
        len(hit_positions) + obfuscated_hits,
        len(pronoun_positions) / n_words,
        1 / (1 + distances.min()),
        np.mean(distances <= PROXIMITY_WINDOW_WORDS),
        compute_char_rate(string.ascii_uppercase.encode()),
        compute_char_rate(PUNCTUATION),
        compute_char_rate(b"!?"),
        len(deobfuscated) / n_words,
        obfuscated_hits,
        math.log1p(len(words)),
    ]


def _deobfuscate_words(text: bytes) -> list[str]:
    """Return the words that use a digit or symbol in place of a letter, with leetspeak decoded."""
    lowered = text.lower().decode()
    obfuscated = (
        filter(OBFUSCATION_PATTERN.search, lowered.split())
        if OBFUSCATION_PATTERN.search(lowered)
        else ()
    )
    return [
        word.rstrip(string.punctuation).translate(LEETSPEAK_TABLE)
        for word in obfuscated
    ]


def _nearest_distances(positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each position's distance to the nearest of the sorted ``targets``, or ``[inf]`` if either is empty."""
    if not len(positions) or not len(targets):
        return np.array([np.inf])
    next_idx = np.searchsorted(targets, positions).clip(max=len(targets) - 1)
    return np.minimum(
        abs(targets[next_idx] - positions),
        abs(targets[(next_idx - 1).clip(min=0)] - positions),
    )
