"""Encode texts in two canonical forms: verbatim terms, and a template with typed slots."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from degreewatch.llm.ragged import Ragged
from degreewatch.llm.words import to_code_points, decode_utf8, case_fold, split_terms

LITERAL, NUMBER, NAME, UNIT = range(4)

NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    " sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety"
    " hundred thousand million billion dozen"
)
# Units of length, weight, volume, time and money. Plurals with a trailing "s" also match.
UNITS = (
    "mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch"
    " inches foot feet ft yard mile mph acre hectare mg g kg gram kilogram ton tonne ounce oz pound"
    " lb ml l liter litre milliliter gallon pint cup sec second min minute h hr hour day week month"
    " year cent dollar euro yen rupee peso franc usd eur percent degree celsius fahrenheit"
)
# Words that are capitalized because they start a sentence, not because they are names.
SENTENCE_STARTERS = (
    "a after all an and answer as assume at before but by calculate compute consider determine did"
    " do does during each every explain find for from given he her his how i if in is it let of on"
    " question she since solve suppose that the their then there these they this to today we what"
    " when where which while who why with write yesterday you"
)


@dataclass(frozen=True)
class EncodedTexts:
    """Texts encoded as rows of ``symbols``, with parallel arrays of ``kinds`` and ``values``."""

    symbols: Ragged
    kinds: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Space-separated word lists used to classify terms as slots or literals.

    Numbers consist of digits or number words, units of unit words, and names of capitalized words
    that are not in ``openers``. Case and punctuation are otherwise ignored.
    """

    number_words: str = NUMBER_WORDS
    units: str = UNITS
    openers: str = SENTENCE_STARTERS

    def forms(self, texts: pa.Array) -> tuple[EncodedTexts, EncodedTexts]:
        """Return the verbatim and template encodings of UTF-8 texts."""
        characters = to_code_points(decode_utf8(texts))
        folded = case_fold(characters)
        is_digit = (folded.values >= ord("0")) & (folded.values <= ord("9"))
        terms = split_terms(
            folded, breaks=np.flatnonzero(is_digit[:-1] & ~is_digit[1:]) + 1
        )
        starts, hashes = terms.starts, terms.hashes.values

        kinds = np.where(
            characters.values[starts] == folded.values[starts], LITERAL, NAME
        )
        kinds[is_digit[starts]] = NUMBER
        known_hashes, known_kinds = self._known_terms
        indices = np.searchsorted(known_hashes[:-1], hashes)
        kinds = np.where(
            known_hashes[indices] == hashes, known_kinds[indices], kinds
        ).astype(np.int8)

        # Merge slots of the same kind separated by a single character: "Mary Ann", "1,250.5".
        is_boundary = np.ones(len(kinds) + 1, bool)
        has_gap = starts[1:] > terms.ends[:-1] + 1
        is_boundary[1:-1] = (kinds[1:] == LITERAL) | (kinds[1:] != kinds[:-1]) | has_gap
        is_boundary[terms.hashes.offsets] = True
        first_idx = np.flatnonzero(is_boundary[:-1])
        last_idx = np.flatnonzero(is_boundary[1:])
        slot_kinds = kinds[first_idx]
        values = np.where(
            slot_kinds == NAME, hashes[last_idx], np.add.reduceat(hashes, first_idx)
        )
        symbols = np.where(slot_kinds == LITERAL, values, slot_kinds.astype(np.uint64))
        template = Ragged(symbols, np.searchsorted(first_idx, terms.hashes.offsets))
        return EncodedTexts(terms.hashes, np.zeros_like(kinds), hashes), EncodedTexts(
            template, slot_kinds, values
        )

    @cached_property
    def _known_terms(self) -> tuple[np.ndarray, np.ndarray]:
        plurals = " ".join(f"{unit}s" for unit in self.units.split() if len(unit) > 1)
        words_by_kind = {
            NUMBER: f"0 {self.number_words}",
            UNIT: f"{self.units} {plurals}",
        }
        words_by_kind[LITERAL] = self.openers
        hashes = split_terms(
            case_fold(to_code_points(list(words_by_kind.values())))
        ).hashes
        order = np.argsort(hashes.values)
        return hashes.values[order], hashes.spread(np.array(list(words_by_kind)))[order]
