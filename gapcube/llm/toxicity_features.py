"""Compute dense toxicity features for a batch of texts, processing each distinct word only once."""

import re
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gapcube.llm.batches import to_utf8_buffers

# Common English insults used to seed the learned lexicon.
SEED_WORDS = (
    "asshole bastard bitch dumb fool idiot imbecile jerk loser moron pathetic scum stupid worthless"
).split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves you're u ur du dich dir dein deine euch tu toi vous votre tú usted vosotros"
).split()

# Digits and symbols that replace letters in obfuscated words.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

STEM_LENGTH = 5
TERM_WEIGHT_THRESHOLDS = (0.3, 0.5, 0.65, 0.8, 0.9)
TOP_K_TERMS = 3
PROXIMITY_WINDOW_WORDS = 5

_OBFUSCATION_PATTERN = r"\pL[^\pL\pM'’-]+\pL|^[0-9@$]\pL|aaa|eee|iii|ooo|uuu"
_PUNCTUATION_CHARS = {"punctuation": punctuation, "exclamations": "!", "questions": "?"}


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights from 0 to 1. Each row of ``strengths`` is a separate estimate of all the term weights."""

    terms: pa.Array
    strengths: np.ndarray

    def of(self, terms: pa.Array) -> np.ndarray:
        """Look up the weights of ``terms``, with one row per estimate. Out-of-vocabulary terms get zero."""
        term_indices = (
            pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy()
        )
        return np.pad(self.strengths, [(0, 0), (0, 1)])[:, term_indices]


class TokenizedTexts:
    """A batch of texts split into words.

    For each word, ``text_of`` holds the index of its text and ``spelling_of`` the index of its distinct spelling.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = word_lists.flatten().dictionary_encode()
        self.text_of = pc.list_parent_indices(word_lists).to_numpy()
        self.spelling_of = encoded.indices.to_numpy()
        self.counts = pc.list_value_length(word_lists).to_numpy()
        self.shouted = _to_numpy_mask(pc.utf8_is_upper(encoded.dictionary)) & (
            pc.utf8_length(encoded.dictionary).to_numpy() > 2
        )
        normalized = pc.utf8_trim(
            pc.utf8_lower(encoded.dictionary),
            re.sub("[@$]", "", punctuation) + "‘’“”«»…¿¡",
        )
        is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
        deobfuscated = pa.array(
            map(_deobfuscate, normalized.filter(is_obfuscated).to_pylist()), pa.string()
        )
        self.disguised = _to_numpy_mask(is_obfuscated)
        self.plain = pc.replace_with_mask(normalized, is_obfuscated, deobfuscated)

    def terms(self) -> tuple[pa.DictionaryArray, pa.DictionaryArray]:
        """Return each spelling's two lexicon terms: the normalised word, and a prefix stem shared by its inflections."""
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(self.plain, 0, STEM_LENGTH), "-", " "
        )
        return self.plain.dictionary_encode(), stems.dictionary_encode()

    def uses(
        self, terms: pa.DictionaryArray, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, term index and count of each distinct (text, term) pair in the selected words."""
        vocab_size = max(len(terms.dictionary), 1)
        pair_keys = (
            self.text_of[selection] * vocab_size
            + terms.indices.to_numpy()[self.spelling_of[selection]]
        )
        unique_keys, counts = np.unique(pair_keys, return_counts=True)
        return *np.divmod(unique_keys, vocab_size), counts

    def share(self, selection: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words that are in ``selection``."""
        return np.bincount(
            self.text_of[selection], minlength=len(self.counts)
        ) / np.maximum(self.counts, 1)


def features(
    texts: pa.Array, lexicon: Lexicon, lexicon_rows: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute every feature for each text. ``lexicon_rows`` selects the row of lexicon weights used for each text."""
    words = TokenizedTexts(texts)
    pronoun_positions = np.flatnonzero(
        _to_numpy_mask(pc.is_in(words.plain, pa.array(SECOND_PERSON_PRONOUNS)))[
            words.spelling_of
        ]
    )
    # A word's weight is the maximum of its full-word and stem weights.
    word_terms, stems = words.terms()
    weight_matrix = lexicon.of(word_terms.dictionary)
    spelling_to_term = word_terms.indices.to_numpy()
    weight_matrix[:, spelling_to_term] = np.maximum(
        weight_matrix[:, spelling_to_term],
        lexicon.of(stems.dictionary)[:, stems.indices.to_numpy()],
    )
    weights = weight_matrix[
        lexicon_rows[words.text_of], spelling_to_term[words.spelling_of]
    ]
    hits = np.flatnonzero(weights)
    text_indices, term_indices, _ = words.uses(word_terms, hits)
    top_k_sums = _top_k_weights(
        text_indices,
        weight_matrix[lexicon_rows[text_indices], term_indices],
        len(texts),
    ).cumsum(axis=0)
    return {
        "log_words": np.log1p(words.counts),
        **{
            f"density_{threshold}": words.share(hits[weights[hits] >= threshold])
            for threshold in TERM_WEIGHT_THRESHOLDS
        },
        **{
            f"strongest_{k}": weight_sum
            for k, weight_sum in enumerate(top_k_sums, start=1)
        },
        "second_person": words.share(pronoun_positions),
        "aimed": _second_person_proximity_score(
            words, hits, weights[hits], pronoun_positions
        ),
        "shouted": words.share(words.shouted[words.spelling_of]),
        "disguised": words.share(words.disguised[words.spelling_of]),
        "disguised_terms": words.share(hits[words.disguised[words.spelling_of[hits]]]),
        **_character_ratios(texts),
    }


def _second_person_proximity_score(
    words: TokenizedTexts,
    hits: np.ndarray,
    weights: np.ndarray,
    pronoun_positions: np.ndarray,
) -> np.ndarray:
    """Return each text's maximum of weight divided by distance, over terms near a second-person pronoun."""
    scores = np.zeros(len(words.counts))
    if len(pronoun_positions):
        next_indices = np.searchsorted(pronoun_positions, hits)
        for neighbours in pronoun_positions.take(
            [next_indices - 1, next_indices], mode="clip"
        ):
            distances = np.maximum(np.abs(neighbours - hits), 1)
            in_window = (words.text_of[neighbours] == words.text_of[hits]) & (
                distances <= PROXIMITY_WINDOW_WORDS
            )
            np.maximum.at(
                scores,
                words.text_of[hits[in_window]],
                weights[in_window] / distances[in_window],
            )
    return scores


def _top_k_weights(
    text_indices: np.ndarray, weights: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's ``TOP_K_TERMS`` largest weights in descending order. ``text_indices`` must be sorted."""
    ranks = np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    in_top_k = ranks < TOP_K_TERMS
    result = np.zeros((TOP_K_TERMS, n_texts))
    result[ranks[in_top_k], text_indices[in_top_k]] = weights[
        np.lexsort((-weights, text_indices))
    ][in_top_k]
    return result


def _character_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the ratio of uppercase to all letters, and punctuation, exclamation and question marks per byte."""
    data, offsets = to_utf8_buffers(texts)
    histograms = np.array(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(data, offsets[1:-1])
        ]
    )

    def count_chars(chars: str) -> np.ndarray:
        return histograms[:, list(chars.encode())].sum(axis=1)

    ratios = {
        name: count_chars(chars) / np.maximum(np.diff(offsets), 1)
        for name, chars in _PUNCTUATION_CHARS.items()
    }
    return ratios | {
        "capitals": count_chars(ascii_uppercase)
        / np.maximum(count_chars(ascii_letters), 1)
    }


def _deobfuscate(word: str) -> str:
    return re.sub(
        r"(.)\1{2,}", r"\1", re.sub(r"[\W\d_]", "", word.translate(LEETSPEAK_TABLE))
    )


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
