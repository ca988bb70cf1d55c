"""Dense feature extraction for the toxicity classifier."""

import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from freshet.llm.batches import lengths_to_offsets
from freshet.llm.words import WHITE_SPACE, EncodedWords, to_utf8_bytes, split_words

# Small general-purpose word lists. Corpus- and language-specific terms are learned from the labels.
WORD_LISTS = {
    "insult": "clown creep disgusting dumb dumbass fool freak idiot idiots imbecile jerk loser losers moron morons "
    "pathetic scum scumbag stupid trash ugly useless vile worthless".split(),
    "profanity": "asshole bastard bitch bullshit crap damn dickhead fuck fucker fucking piss prick shit".split(),
    "threat": "choke destroy die hate hurt kill murder punch shoot stab strangle".split(),
}
# English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = "you your yours yourself u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes".split()
STEM_LENGTHS = range(3, 9)
CONTEXT_WINDOW_WORDS = 4
PASSAGE_WORDS = 25

FEATURE_NAMES = (
    "hits",
    "hit_density",
    "hits_in_densest_passage",
    "learned_density",
    *[f"{name}_density" for name in WORD_LISTS],
    "second_person_density",
    "hits_near_second_person",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
)

_MASK_CHARS = "@$*_"
_PUNCTUATION = string.punctuation.encode()
_SEPARATORS = WHITE_SPACE + _PUNCTUATION.translate(None, _MASK_CHARS.encode())
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas", "*_")
_OBFUSCATION_PATTERN = (
    r"[a-z][013457@$*_]+[a-z]|^[013457@$][a-z]{3}|aaa|eee|iii|ooo|uuu"
)


def normalize_words(texts: pa.Array) -> tuple[EncodedWords, pa.Array, np.ndarray]:
    """Return the original words, plus each distinct word's normalized lowercase form and whether it was obfuscated."""
    words = split_words(texts, _SEPARATORS, lower=False)
    lowered = pc.utf8_lower(words.distinct)
    is_obfuscated = pc.match_substring_regex(lowered, _OBFUSCATION_PATTERN)
    unmasked = [
        word.translate(_LEETSPEAK_TABLE)
        for word in lowered.filter(is_obfuscated).to_pylist()
    ]
    deobfuscated = pa.array(
        [re.sub(r"(.)\1{2,}", r"\1", word) for word in unmasked], pa.string()
    )
    normalized = pc.ascii_trim(
        pc.replace_with_mask(lowered, is_obfuscated, deobfuscated), _MASK_CHARS
    )
    return words, normalized, _to_numpy_mask(is_obfuscated)


def iter_lexicon_candidates(
    normalized: pa.Array, stem_lengths: Sequence[int] = STEM_LENGTHS
) -> Iterator[pa.Array]:
    """Yield candidate lexicon entries: the words, then their ``stem-`` of each length (null unless the word is longer)."""
    yield normalized
    lengths = pc.utf8_length(normalized)
    for length in stem_lengths:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, length), "-", ""
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def extract_dense_features(texts: pa.Array, lexicon: Sequence[str]) -> pa.Array:
    """Compute ``FEATURE_NAMES`` for each text using a learned lexicon of words and stems. Empty texts get all zeros."""
    words, normalized, is_obfuscated = normalize_words(texts)
    stem_lengths = sorted({len(entry) - 1 for entry in lexicon if entry.endswith("-")})
    is_in_lexicon = np.any(
        [
            _is_in(entries, lexicon)
            for entries in iter_lexicon_candidates(normalized, stem_lengths)
        ],
        axis=0,
    )
    matches = {"learned": is_in_lexicon} | {
        name: _is_in(normalized, word_list) for name, word_list in WORD_LISTS.items()
    }
    is_hit = np.any(list(matches.values()), axis=0)[words.codes]
    is_second_person = _is_in(normalized, SECOND_PERSON_PRONOUNS)[words.codes]
    is_obfuscated = is_obfuscated[words.codes]
    is_all_caps = _to_numpy_mask(pc.utf8_is_upper(words.distinct)) & (
        pc.utf8_length(words.distinct).to_numpy() > 2
    )
    hit_counts = words.reduce(is_hit)
    utf8_texts = to_utf8_bytes(texts)

    def fraction_of_words(mask: np.ndarray) -> np.ndarray:
        return words.reduce(mask) / np.maximum(words.lengths, 1)

    def fraction_of_hits(mask: np.ndarray) -> np.ndarray:
        return words.reduce(is_hit & mask) / np.maximum(hit_counts, 1)

    def fraction_of_bytes(byte_set: bytes) -> list[float]:
        return [
            (len(text) - len(text.translate(None, byte_set))) / max(len(text), 1)
            for text in utf8_texts
        ]

    features = {
        "hits": hit_counts,
        "hit_density": fraction_of_words(is_hit),
        "hits_in_densest_passage": words.reduce(
            _count_nearby_words(words, is_hit, is_hit, PASSAGE_WORDS), np.maximum
        ),
        **{
            f"{name}_density": fraction_of_words(mask[words.codes])
            for name, mask in matches.items()
        },
        "second_person_density": fraction_of_words(is_second_person),
        "hits_near_second_person": fraction_of_hits(
            _count_nearby_words(words, is_hit, is_second_person, CONTEXT_WINDOW_WORDS)
            > 0
        ),
        "capital_rate": fraction_of_bytes(string.ascii_uppercase.encode()),
        "shouted_word_rate": fraction_of_words(is_all_caps[words.codes]),
        "punctuation_rate": fraction_of_bytes(_PUNCTUATION),
        "exclamation_rate": fraction_of_bytes(b"!"),
        "obfuscation_rate": fraction_of_words(is_obfuscated),
        "obfuscated_hit_rate": fraction_of_hits(is_obfuscated),
    }
    matrix = np.column_stack([features[name] for name in FEATURE_NAMES])
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(FEATURE_NAMES), matrix.ravel()
    )


def _count_nearby_words(
    words: EncodedWords, is_center: np.ndarray, is_counted: np.ndarray, radius: int
) -> np.ndarray:
    """Count the ``is_counted`` words within ``radius`` of each center word in the same text. Other words get 0."""
    centers = np.flatnonzero(is_center)
    prefix_sums = lengths_to_offsets(is_counted)
    text_indices = np.searchsorted(words.offsets, centers, "right") - 1
    starts = np.maximum(centers - radius, words.offsets[text_indices])
    ends = np.minimum(centers + radius + 1, words.offsets[text_indices + 1])
    counts = np.zeros(len(is_center))
    counts[centers] = prefix_sums[ends] - prefix_sums[starts]
    return counts


def _is_in(values: pa.Array, value_set: Sequence[str]) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(values, pa.array(value_set, pa.string())))


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
