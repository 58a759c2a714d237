"""Column expressions that generate keyed, format-preserving surrogates for PII.

An entity is a normalized mention, such as a lowercased address or a number without punctuation.
A surrogate is generated per entity and then formatted to match each mention.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.llm import pii_patterns as kinds

# Classes of interchangeable characters: digits, then the vowels and the consonants of the Latin,
# Cyrillic and Greek scripts, then the letters of Hebrew and Arabic.
_ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "áàâäéèêíîóôöúü",
    "аеиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
    "אבגדהוזחטיכלמנסעפצקרשת",
    "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
)
_HEX_ALPHABETS = ("0123456789", "abcdef")
# Surname suffixes that indicate gender in Slavic languages and in Greek.
_GENDERED_SUFFIX_PATTERN = (
    "ova|ov|eva|ev|ska|ski|ова|ов|ева|ев|ина|ин|ская|ский|ος|ου|ης|ας"
)

# Prefixes and suffixes that are copied unchanged from an entity to its surrogate.
_PRESERVED_PREFIX_PATTERNS = {
    kinds.PHONE: r"\A\+(?:[17]|\d\d)",
    kinds.CARD: r"\A\d",
    kinds.IBAN: r"\A\w{4}",
    kinds.SECRET: rf"\A(?:{kinds.SECRET_PREFIX_PATTERN})",
    kinds.SURNAME: r"\A(?:o['’]|mc(?=..))",
}
_PRESERVED_SUFFIX_PATTERNS = {
    kinds.EMAIL: r"\.[^.]+\z",
    kinds.SURNAME: rf"(?<=\p{{L}}{{3}})(?:{_GENDERED_SUFFIX_PATTERN})\z",
}
_PUNCTUATED_KINDS = (kinds.PHONE, kinds.CARD, kinds.SSN, kinds.IBAN)
_PUNCTUATION = " .-()"

# After this many collisions, assume the format has few unused values and relax it by one level.
ATTEMPTS_PER_FORMAT = 4


def normalize_mention(kind: Column, mention: Column) -> Column:
    """Return the canonical form shared by all mentions of an entity."""
    stripped = F.when(
        kind.isin(*_PUNCTUATED_KINDS), F.translate(mention, _PUNCTUATION, "")
    )
    return F.when(kind == kinds.SECRET, mention).otherwise(
        F.lower(stripped.otherwise(mention))
    )


def draw(kind: Column, entity: Column, seed: Column, attempt: int) -> Column:
    """Generate a deterministic surrogate from the string column ``seed``. Not for given names."""
    relaxation_level = attempt // ATTEMPTS_PER_FORMAT
    prefix, suffix = (
        _match_by_kind(patterns, kind, entity)
        for patterns in (_PRESERVED_PREFIX_PATTERNS, _PRESERVED_SUFFIX_PATTERNS)
    )
    middle = entity.substr(
        F.length(prefix) + 1, F.length(entity) - F.length(prefix) - F.length(suffix)
    )
    is_variable_length = kind.isin(kinds.EMAIL, kinds.SURNAME)
    middle = F.concat(
        F.when(is_variable_length, "ta" * relaxation_level).otherwise(""), middle
    )
    is_hex = kind.isin(kinds.IPV6, kinds.SECRET) & entity.rlike(r"\A[\p{XDigit}:]++\z")
    candidate = F.concat(prefix, _randomize_characters(middle, seed, is_hex), suffix)
    return _let(
        candidate,
        lambda value: F.when(
            kind == kinds.IPV4, _randomize_octets(entity, seed, relaxation_level > 0)
        )
        .when(kind == kinds.CARD, _with_luhn_digit(value))
        .when(kind == kinds.IBAN, _with_iban_check(value))
        .otherwise(value),
    )


def pick_surrogate_given_name(entity: Column, key: Column) -> Column:
    """Return the next name of the same script and gender, in a cyclic order determined by ``key``."""

    def with_sort_key(name: Column) -> Column:
        return F.struct(F.sha2(F.concat(key, name), 256), name.alias("name"))

    def get_next_name(names: list[str]) -> Column:
        names = F.split(F.lit(" ".join(names).lower()), " ")
        permuted_names = F.sort_array(F.transform(names, with_sort_key))["name"]
        next_name = F.get(
            permuted_names,
            (F.array_position(permuted_names, entity) % F.size(names)).cast("int"),
        )
        return F.when(F.array_contains(names, entity), next_name)

    return F.coalesce(*map(get_next_name, kinds.GIVEN_NAMES.values()))


def apply_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply the casing and punctuation of ``mention`` to the surrogate."""

    def substitute_character(character: Column, index: Column) -> Column:
        position = F.length(F.translate(F.left(mention, index + 1), _PUNCTUATION, ""))
        is_punctuation = F.contains(F.lit(_PUNCTUATION), character)
        return F.when(is_punctuation, character).otherwise(
            surrogate.substr(position, F.lit(1))
        )

    def restore_case(character: Column, index: Column) -> Column:
        return _match_case(mention.substr(index + 1, F.lit(1)), character)

    return (
        F.when(kind == kinds.SECRET, surrogate)
        .when(
            kind.isin(*_PUNCTUATED_KINDS),
            F.upper(_map_characters(mention, substitute_character)),
        )
        .otherwise(_map_characters(surrogate, restore_case))
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _match_by_kind(patterns: dict[str, str], kind: Column, entity: Column) -> Column:
    matches = [
        F.when(kind == name, F.regexp_extract(entity, p, 0))
        for name, p in patterns.items()
    ]
    return F.coalesce(*matches, F.lit(""))


def _map_characters(text: Column, func: Callable[..., Column]) -> Column:
    return F.array_join(F.transform(F.split(text, ""), func), "")


def _match_case(reference: Column, character: Column) -> Column:
    return F.when(reference == F.lower(reference), character).otherwise(
        F.upper(character)
    )


def _seeded_randint(upper_bound: Column, seed: Column, index: Column) -> Column:
    return F.pmod(F.xxhash64(seed, index), upper_bound).cast("int")


def _randomize_characters(text: Column, seed: Column, is_hex: Column) -> Column:
    def randomize_with(alphabets: tuple[str, ...]) -> Column:
        def randomize_character(character: Column, index: Column) -> Column:
            def sample_from(alphabet: str) -> Column:
                return F.lit(alphabet).substr(
                    _seeded_randint(F.lit(len(alphabet)), seed, index) + 1, F.lit(1)
                )

            lower = F.lower(character)
            replacements = [
                F.when(F.contains(F.lit(alphabet), lower), sample_from(alphabet))
                for alphabet in alphabets
            ]
            fallback_letter = F.when(
                character.rlike(r"\p{L}"), sample_from(_ALPHABETS[2])
            )
            return _match_case(
                character, F.coalesce(*replacements, fallback_letter, character)
            )

        return _map_characters(text, randomize_character)

    return F.when(is_hex, randomize_with(_HEX_ALPHABETS)).otherwise(
        randomize_with(_ALPHABETS)
    )


def _randomize_octets(address: Column, seed: Column, allow_any_width: bool) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        lower_bound = F.element_at(
            F.lit([0, 0, 0] if allow_any_width else [1, 10, 100]), F.length(octet)
        )
        upper_bound = F.element_at(
            F.lit([256] * 3 if allow_any_width else [10, 100, 255]), F.length(octet)
        )
        return (
            lower_bound + _seeded_randint(upper_bound - lower_bound, seed, index)
        ).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")


def _with_luhn_digit(number: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    payload = F.left(number, F.length(number) - 1)
    total = F.aggregate(
        F.transform(F.split(F.reverse(payload), ""), to_luhn_value), F.lit(0), add
    )
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_check(iban: Column) -> Column:
    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    digits = _map_characters(
        F.concat(account, country, F.lit("00")), lambda c: F.conv(c, 36, 10)
    )
    digits = F.split(digits, "").cast("array<int>")
    remainder = F.aggregate(
        digits, F.lit(0), lambda acc, digit: (acc * 10 + digit) % 97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
