"""Normalize texts into templates by replacing numbers, names and units with typed placeholders."""

from typing import NamedTuple

import numpy as np

from gaugeline.llm import words

WORD, NUMBER, NAME, UNIT = range(4)

# English number words, and common units with their plurals and abbreviations.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
_UNIT_WORDS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint gallon
    second minute hour day week month year cent dollar euro rupee degree watt volt joule calorie
""".split()
_OTHER_UNITS = """
    inch inches foot feet percent yen mm cm m km ft yd mi mg g kg oz lb lbs ml l sec min hr hrs mph
    kph kw kwh usd eur gbp
""".split()
# Unit symbols that precede or follow a number.
_PREFIX_UNIT_SYMBOLS = {
    "$": "dollars",
    "€": "euros",
    "£": "pounds",
    "¥": "yen",
    "₹": "rupees",
}
_SUFFIX_UNIT_SYMBOLS = {"%": "percent", "°": "degrees", "€": "euros"}

_UNITS = [*_UNIT_WORDS, *(f"{unit}s" for unit in _UNIT_WORDS), *_OTHER_UNITS]
_UNIT_HASHES = dict(zip(_UNITS, words.hash_words(_UNITS)))
_LEXICON_INDEX = words.HashIndex(words.hash_words([*_NUMBER_WORDS, *_UNITS]))
_LEXICON_TYPES = np.repeat([NUMBER, UNIT], [len(_NUMBER_WORDS), len(_UNITS)])
_PLACEHOLDERS = words.hash_words(["", "<number>", "<name>", "<unit>"])


class Tokens(NamedTuple):
    """Token spans, types, and literal and canonical hashes for a batch of texts."""

    spans: words.Spans
    types: np.ndarray
    literal: np.ndarray
    canonical: np.ndarray


def tokenize(text: words.Utf8Buffer) -> tuple[Tokens, Tokens]:
    """Return the verbatim and template tokenizations. Token hashes ignore case and punctuation.

    A number starts with a digit or is a number word, a unit is any word in the unit lexicon, and a
    name is any other capitalised word. In the template, a run of numbers ("1,250.5", "twenty one")
    or names ("Mary Ann") is merged into a single slot. A unit attached to its number ("7km", "$9",
    "5%") gets its own slot after the number, as if it were spelled out.
    """
    classes, lowered = text.classes(), text.lowered()
    spans = text.runs(classes >= words.DIGIT)
    literal = words.hash_spans(lowered, spans)
    first_char_classes = classes[spans.starts]
    types = np.zeros(len(literal), np.uint8)
    types[first_char_classes == words.DIGIT] = NUMBER
    capitalised = np.flatnonzero(first_char_classes == words.CAPITAL)
    types[capitalised[classes[spans.ends[capitalised] - 1] == words.LETTER]] = NAME
    lexicon_hits, entries = _LEXICON_INDEX.join(literal)
    types[lexicon_hits] = _LEXICON_TYPES[entries]
    verbatim = Tokens(spans, np.zeros_like(types), literal, literal)

    prefix_units, suffix_units = _hash_attached_units(text, classes, lowered, spans)
    continues_run = np.zeros(len(types) + 1, bool)
    continues_run[1:-1] = (
        (types[1:] == types[:-1]) & (types[1:] != WORD) & (types[1:] != UNIT)
    )
    continues_run[1:-1] &= (suffix_units[:-1] == 0) & (prefix_units[1:] == 0)
    continues_run[spans.bounds] = False
    run_bounds = np.flatnonzero(~continues_run)
    first_tokens, last_tokens = run_bounds[:-1], run_bounds[1:] - 1
    values = np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(literal)])[run_bounds]
    )
    bounds = np.searchsorted(run_bounds, spans.bounds)

    units = np.maximum(prefix_units[first_tokens], suffix_units[last_tokens])
    runs_with_unit = np.flatnonzero(units)
    types = np.insert(types[first_tokens], runs_with_unit + 1, UNIT)
    values = np.insert(values, runs_with_unit + 1, units[runs_with_unit])
    first_tokens, last_tokens = (
        np.insert(indices, runs_with_unit + 1, indices[runs_with_unit])
        for indices in (first_tokens, last_tokens)
    )
    bounds += np.searchsorted(runs_with_unit, bounds)

    canonical = values.copy()
    slots = np.flatnonzero(types)
    canonical[slots] = _PLACEHOLDERS[types[slots]]
    spans = words.Spans(spans.starts[first_tokens], spans.ends[last_tokens], bounds)
    return verbatim, Tokens(spans, types, values, canonical)


def _hash_attached_units(
    text: words.Utf8Buffer, classes: np.ndarray, lowered: np.ndarray, spans: words.Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the units before and after each token's digits, or 0 where absent."""
    prefix_units, suffix_units = np.zeros((2, len(spans.starts)), np.uint64)
    numeric_tokens = np.flatnonzero(classes[spans.starts] == words.DIGIT)
    starts = spans.starts[numeric_tokens]
    ends = spans.ends[numeric_tokens]
    rows = np.searchsorted(spans.bounds, numeric_tokens, "right") - 1

    def find_tokens_with_symbol(symbol: bytes, positions: np.ndarray) -> np.ndarray:
        is_match = (positions >= text.offsets[rows]) & (
            positions + len(symbol) <= text.offsets[rows + 1]
        )
        for offset, byte in enumerate(symbol):
            is_match &= text.data.take(positions + offset, mode="clip") == byte
        return numeric_tokens[is_match]

    for symbol, unit in _PREFIX_UNIT_SYMBOLS.items():
        prefix_units[
            find_tokens_with_symbol(symbol.encode(), starts - len(symbol.encode()))
        ] = _UNIT_HASHES[unit]
    for symbol, unit in _SUFFIX_UNIT_SYMBOLS.items():
        suffix_units[find_tokens_with_symbol(symbol.encode(), ends)] = _UNIT_HASHES[
            unit
        ]

    has_suffix = classes[ends - 1] > words.DIGIT
    digit_letter_bounds = 1 + np.flatnonzero(
        (classes[:-1] == words.DIGIT) & (classes[1:] > words.DIGIT)
    )
    suffix_starts = digit_letter_bounds[
        np.searchsorted(digit_letter_bounds, starts[has_suffix], "right")
    ]
    suffix_hashes = words.hash_spans(
        lowered, spans._replace(starts=suffix_starts, ends=ends[has_suffix])
    )
    is_unit = np.isin(suffix_hashes, list(_UNIT_HASHES.values()))
    suffix_units[numeric_tokens[has_suffix][is_unit]] = suffix_hashes[is_unit]
    return prefix_units, suffix_units
