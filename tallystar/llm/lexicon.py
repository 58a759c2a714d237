"""Match lexicon terms in text that may be obfuscated to evade detection."""

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import islice, product

import ahocorasick
import numpy as np

# Cyrillic and Greek homoglyphs mapped to their Latin equivalents.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx")),
    **dict(zip("αβεηικνορτυχω", "abenikvoptuxw")),
}
# Leetspeak digits and symbols mapped to the letters they replace.
_LEET_DIGITS = dict(zip("01345789", "oieastbg"))
_LEET_SYMBOLS = {"!": "i", "$": "s", "@": "a"}

_LEET_SYMBOL_PATTERN = re.compile(r"[!$@](?:(?<!!)|(?=\w))")
_NUMBER_PATTERN = re.compile(r"[0-9](?<!\w[0-9])[0-9]*+(?![\w$@])")
_SPACE, _INVISIBLE, _NOT_MET = ord(" "), 1, 0
_MAX_SPELLINGS = 16


class TextNormalizer:
    """Normalizes text to lowercase words, each with a single space before and after it.

    Homoglyphs and leetspeak digits within words are mapped to Latin letters, and invisible
    characters are removed. Accents are preserved because they distinguish words. A standalone number
    counts as a word but is replaced by a placeholder so it is not decoded as leetspeak.
    """

    def __call__(self, text: str) -> str:
        text = _NUMBER_PATTERN.sub("0", unicodedata.normalize("NFKC", text))
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        normalized = self._table.take(code_points)
        if normalized.min() <= _INVISIBLE:
            for code_point in set(code_points[normalized == _NOT_MET].tolist()):
                self._table[code_point] = _normalize_character(chr(code_point))
            normalized = self._table.take(code_points)
            normalized = normalized[normalized != _INVISIBLE]
        keep_mask = normalized != _SPACE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[0] = True
        return normalized[keep_mask].tobytes().decode("utf-32-le")

    @cached_property
    def _table(self) -> np.ndarray:
        return np.full(sys.maxunicode + 1, _NOT_MET, "<u4")


class Matcher:
    """Matches all terms and exception phrases with a single Aho-Corasick automaton.

    Terms match on word boundaries, except at a leading or trailing ``*`` wildcard. Matches
    contained in an exception phrase are ignored.
    """

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._terms = list(terms)
        self._exceptions = list(exceptions)
        self._fold = TextNormalizer()

    def __call__(self, text: str) -> tuple[Counter[int], int]:
        """Return the match counts, keyed by index in ``terms``, and the total word count."""
        normalized = self._fold(text)
        counts = self._count(normalized)
        # A symbol may be leetspeak or punctuation, so search both interpretations.
        decoded, n_substitutions = _LEET_SYMBOL_PATTERN.subn(
            lambda match: _LEET_SYMBOLS[match[0]], text
        )
        if n_substitutions:
            counts |= self._count(self._fold(decoded))
        return counts, normalized.count(" ") - 1

    def _count(self, normalized: str) -> Counter[int]:
        matches = list(self._automaton.iter(normalized)) if len(self._automaton) else []
        spans = [
            (end, length, entry_id)
            for end, (length, entry_ids) in matches
            for entry_id in entry_ids
        ]
        counts = Counter()
        exception_start = len(normalized)
        for end, length, entry_id in sorted(spans, reverse=True):
            if entry_id >= len(self._terms):
                exception_start = min(exception_start, end - length)
            elif end - length < exception_start:
                counts[entry_id] += 1
        return counts

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry_id, entry in enumerate([*self._terms, *self._exceptions]):
            for pattern in self._spellings(entry):
                _, existing_ids = automaton.get(pattern, (0, ()))
                automaton.add_word(pattern, (len(pattern), (*existing_ids, entry_id)))
        automaton.make_automaton()
        return automaton

    def _spellings(self, entry: str) -> Iterator[str]:
        """Yield variants with each "l" optionally replaced by "i", since "1" can stand for either."""
        if normalized := self._fold(entry).strip():
            pattern = " " * (entry[0] != "*") + normalized + " " * (entry[-1] != "*")
            choices = ("li" if letter == "l" else letter for letter in pattern)
            yield from map("".join, islice(product(*choices), _MAX_SPELLINGS))


def _normalize_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf":
        return _INVISIBLE
    if category[0] not in "LMN":
        return _SPACE
    lower = character.lower()[0]
    return ord(
        _HOMOGLYPHS.get(character)
        or _HOMOGLYPHS.get(lower)
        or _LEET_DIGITS.get(lower, lower)
    )
