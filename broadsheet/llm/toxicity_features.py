"""Dense features for toxicity detection. Each distinct word in a batch is classified once."""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from broadsheet.llm.arrays import list_sums, parent_indices
from broadsheet.llm.words import WHITESPACE, Texts, Words, slices

# General-purpose English lexicons. Corpus-specific abusive terms are learned from the labels.
LEXICONS = {
    "insult": """
        asshole bastard bitch clown creep cretin disgusting dumb dumbass filth fool freak idiot
        idiotic imbecile jerk loser moron moronic pathetic scum scumbag stupid trash ugly vermin
        worthless
    """.split(),
    "profanity": "ass bullshit crap damn dick fuck fucker piss shit shitty".split(),
    "threat": "choke kill murder punch shoot stab strangle".split(),
}
SECOND_PERSON = (
    "you your yours yourself yourselves youre u ur dich dein toi vous tú usted".split()
)
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

FEATURES = (
    "log_words",
    "abusive_words",
    "abusive_density",
    "most_abusive_in_passage",
    *(f"{name}_density" for name in LEXICONS),
    "learned_density",
    "second_person_density",
    "aimed_at_reader_density",
    "capital_rate",
    "shouted_density",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscated_density",
    "obfuscated_abusive_density",
)

_SEPARATORS = WHITESPACE + re.sub(r"[@$!*]", "", string.punctuation).encode()
_EDGE_PUNCTUATION_PATTERN = r"^[^\pL\pN]+|[^\pL\pN]+$"
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[0-9@$!*]+\pL",
        r"^[0-9@$]\pL",
        *(3 * letter for letter in string.ascii_lowercase),
    ]
)
_NEARBY_WORDS = 5
_PASSAGE_WORDS = 200
_SLICE_BYTES = 2 << 20


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    `written` and `plain` hold the raw and normalized forms of each distinct word, `codes` the
    dictionary index of each token in order, and `counts` the number of tokens per text.
    """

    written: pa.Array
    plain: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def tokenize(texts: Texts) -> Iterator[tuple[slice, Tokens]]:
    """Yield each row slice and its tokens. `plain` is lowercased, with edge punctuation removed."""
    for rows in slices(texts, _SLICE_BYTES):
        words = Words.of(texts[rows], _SEPARATORS)
        encoded = words.strings().dictionary_encode()
        normalized = pc.utf8_lower(encoded.dictionary)
        has_symbols = pc.invert(pc.utf8_is_alnum(normalized))
        trimmed = pc.replace_substring_regex(
            normalized.filter(has_symbols), _EDGE_PUNCTUATION_PATTERN, ""
        )
        normalized = pc.replace_with_mask(normalized, has_symbols, trimmed)
        yield rows, Tokens(
            encoded.dictionary, normalized, np.asarray(encoded.indices), words.counts
        )


def extract_features(texts: Texts, learned_stems: Sequence[str]) -> np.ndarray:
    """Return one row of `FEATURES` per whole text. Null and empty texts get all zeros."""
    matrix = np.zeros((len(texts), len(FEATURES)))
    for rows, tokens in tokenize(texts):
        columns = _word_features(tokens, learned_stems) | _character_features(
            texts[rows], tokens
        )
        matrix[rows] = np.transpose([columns[name] for name in FEATURES])
    return matrix


def _word_features(
    tokens: Tokens, learned_stems: Sequence[str]
) -> dict[str, np.ndarray]:
    masks = _classify_words(tokens, learned_stems)
    text_indices = parent_indices(tokens.counts)
    # Pad the positions between texts so that no window spans two of them.
    positions = np.arange(len(text_indices)) + text_indices * _PASSAGE_WORDS
    matches = {name: np.flatnonzero(mask[tokens.codes]) for name, mask in masks.items()}

    abusive_pos = positions[matches["abusive"]]
    pronoun_pos = positions[matches["second_person"]]
    bounds = np.searchsorted(
        pronoun_pos, [abusive_pos - _NEARBY_WORDS, abusive_pos + _NEARBY_WORDS + 1]
    )
    matches["aimed_at_reader"] = matches["abusive"][bounds[1] > bounds[0]]
    passage_counts = np.searchsorted(
        abusive_pos, abusive_pos + _PASSAGE_WORDS
    ) - np.arange(len(abusive_pos))
    max_passage_counts = np.zeros(len(tokens.counts), np.int64)
    np.maximum.at(max_passage_counts, text_indices[matches["abusive"]], passage_counts)

    totals = {
        name: np.bincount(text_indices[token_indices], minlength=len(tokens.counts))
        for name, token_indices in matches.items()
    }
    return {
        "log_words": np.log1p(tokens.counts),
        "abusive_words": totals["abusive"],
        "most_abusive_in_passage": max_passage_counts,
        **{
            f"{name}_density": total / tokens.counts.clip(1)
            for name, total in totals.items()
        },
    }


def _classify_words(
    tokens: Tokens, learned_stems: Sequence[str]
) -> dict[str, np.ndarray]:
    """Return a boolean mask over the distinct words for each word category."""
    lowered = pc.utf8_lower(tokens.written)
    is_obfuscated = _match_regex(lowered, _OBFUSCATION_PATTERN)
    deobfuscated = pa.array(
        map(_deobfuscate, lowered.filter(is_obfuscated).to_pylist()), pa.string()
    )
    masks = {}
    for name, words in LEXICONS.items():
        masks[name] = _match_regex(tokens.plain, _inflection_pattern(words))
        masks[name][is_obfuscated] |= _match_regex(
            deobfuscated, _inflection_pattern([*map(_deobfuscate, words)])
        )
    # A stem with a trailing space matches a whole word. The two-space sentinel never matches, so
    # the pattern matches nothing when there are no learned stems.
    stem_pattern = "|".join(rf"\Q{stem}\E" for stem in [*learned_stems, "  "])
    masks["learned"] = _match_regex(
        pc.binary_join_element_wise(tokens.plain, "", " "), f"^(?:{stem_pattern})"
    )
    is_abusive = np.any(list(masks.values()), axis=0)
    return masks | {
        "abusive": is_abusive,
        "second_person": np.asarray(pc.is_in(tokens.plain, pa.array(SECOND_PERSON))),
        "shouted": _match_regex(tokens.written, r"^\p{Lu}{3,}!*$"),
        "obfuscated": is_obfuscated,
        "obfuscated_abusive": is_obfuscated & is_abusive,
    }


def _character_features(texts: Texts, tokens: Tokens) -> dict[str, np.ndarray]:
    texts = texts.fill_null("")
    lengths = np.asarray(pc.utf8_length(texts)).clip(1)
    uppercase_counts = np.asarray(pc.count_substring_regex(tokens.written, r"\p{Lu}"))
    return {
        "capital_rate": list_sums(uppercase_counts[tokens.codes], tokens.counts)
        / lengths,
        "punctuation_rate": np.asarray(pc.count_substring_regex(texts, "[[:punct:]]"))
        / lengths,
        "exclamation_rate": np.asarray(pc.count_substring(texts, "!")) / lengths,
    }


def _match_regex(words: pa.Array, pattern: str) -> np.ndarray:
    return np.array(pc.match_substring_regex(words, pattern), bool)


def _inflection_pattern(words: Sequence[str]) -> str:
    return f"^(?:{'|'.join(words)})(?:s|es|ed|ing)?$"


def _deobfuscate(word: str) -> str:
    """Decode leetspeak and collapse repeated characters."""
    return re.sub(r"(.)\1+", r"\1", word.rstrip("!*").translate(LEETSPEAK_TABLE))
