"""Regex patterns for detecting PII in text. They use Java syntax, for Spark's built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EMAIL = "email"
PHONE = "phone"
CARD = "card"
SSN = "ssn"
IBAN = "iban"
IPV4 = "ipv4"
IPV6 = "ipv6"
SECRET = "secret"
GIVEN_NAME = "given_name"
SURNAME = "surname"

# Common given names that are not also everyday words, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claudia Elena Elizabeth Emily Emma Fatima Hannah Isabel "
        "Jane Jennifer Jessica Julia Laura Linda Lucía Maria María Marie Mary Monika Olivia "
        "Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andreas Antonio Bob Carlos Charles Daniel David François Hans Jacques James Javier "
        "John José Joseph Juan Jürgen Klaus Louis Luis Manuel Matthew Michael Miguel Mohammed Paul "
        "Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

# Honorifics in English, German, French and Spanish.
_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Herrn|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Sr|Sra"
# Self-introduction phrases in the same languages.
_INTRODUCTIONS = (
    "[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo"
)
# Particles that may precede a surname.
_PARTICLES = "da|de|de la|del|della|di|du|van|van den|van der|von|von der"

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTETS_PATTERN = r"\p{XDigit}{1,4}(?::\p{XDigit}{1,4})"
_NAME_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,30}+"
_SURNAME_PATTERN = rf"(?:O['’]|Mc|Mac)?{_NAME_WORD_PATTERN}(?:-{_NAME_WORD_PATTERN})?"

# The pattern for each entity kind, in order of precedence.
PATTERNS_BY_KIND = {
    EMAIL: r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}+",
    IPV4: rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)",
    CARD: r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
    SSN: r"\d{3}-\d\d-\d{4}",
    PHONE: (
        r"(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
    ),
    IBAN: r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
    IPV6: rf"{_HEXTETS_PATTERN}{{7}}|(?=[a-fA-F]{{0,3}}\d){_HEXTETS_PATTERN}{{0,5}}::{_HEXTETS_PATTERN}{{0,5}}",
    GIVEN_NAME: "|".join(ALL_GIVEN_NAMES),
    SURNAME: _SURNAME_PATTERN,
}
# API key prefixes used by well-known services.
SECRET_PREFIX_PATTERN = r"AKIA|gh[opsu]_|sk-|sk_live_|xox[bp]-"
_SECRET_ASSIGNMENT_LOOKBEHIND = (
    r"""(?<=(?i:token|secret|password|passwd|key)["']? ?[=:] ?["']?|Bearer )"""
)
_SECRET_PATTERN = rf"(?=[\w/+-]{{16}})(?:{SECRET_PREFIX_PATTERN}|(?=[a-zA-Z_/+-]{{0,99}}+\d){_SECRET_ASSIGNMENT_LOOKBEHIND})[\w/+-]{{16,}}+"

_WORD_START = r"(?<![\p{L}\d])"
_WORD_END = r"(?![\p{L}\d])"
# Most words are just a few letters followed by whitespace. Skip them without trying every pattern.
_NOT_PLAIN_WORD_LOOKAHEAD = r"(?![\p{L}]{0,15}+[.,]?+\s)"
_NUMERIC_IDENTIFIER_PATTERN = "|".join(
    PATTERNS_BY_KIND[kind] for kind in (IPV4, CARD, SSN, PHONE)
)
_IDENTIFIER_PATTERN = (
    rf"{_NOT_PLAIN_WORD_LOOKAHEAD}(?:{PATTERNS_BY_KIND[EMAIL]}|(?=[\d+(])(?:{_NUMERIC_IDENTIFIER_PATTERN})"
    rf"|{PATTERNS_BY_KIND[IBAN]}|{PATTERNS_BY_KIND[IPV6]}|{_SECRET_PATTERN})"
)
_TITLE = rf"(?:(?:{_TITLES})\.? )"
_PARTICLE = rf"(?:(?:{_PARTICLES}) )"
_NAME_PART_PATTERN = (
    rf"(?:\p{{Lu}}\. ){{0,3}}{_PARTICLE}?(?!{_TITLE}){_SURNAME_PATTERN}{_WORD_END}"
)
_FULL_NAME_PATTERN = (
    rf"(?={_NAME_WORD_PATTERN}\.? {_PARTICLE}?\p{{Lu}}){_WORD_START}"
    rf"(?:{_TITLE}{{1,4}}|(?=(?:{PATTERNS_BY_KIND[GIVEN_NAME]}) {_NAME_PART_PATTERN})|(?<=(?:{_INTRODUCTIONS}) ))"
    rf"({_NAME_PART_PATTERN}(?: {_NAME_PART_PATTERN}){{0,4}})"
)


def extract_names(text: Column) -> Column:
    """Return the distinct words of the person names in ``text`` as a regex alternation.

    A name is detected after a title. A multi-word name is also detected if it starts with a known
    given name or follows a phrase like "my name is". A name spans up to five capitalised words plus
    their initials and particles. Initials and particles are excluded from the result.
    """
    names = F.array_join(F.regexp_extract_all(text, F.lit(_FULL_NAME_PATTERN), 1), " ")
    words = F.array_distinct(F.regexp_extract_all(names, F.lit(_SURNAME_PATTERN), 0))
    return F.array_join(F.sort_array(words, asc=False), "|")


def build_mention_pattern(names: Column) -> Column:
    """Build a regex matching any identifier, or any word from :func:`extract_names` in any context."""
    name_alternatives = F.when(names == "", "").otherwise(F.concat(F.lit("|"), names))
    return F.concat(
        F.lit(f"{_WORD_START}(?:{_IDENTIFIER_PATTERN}"),
        name_alternatives,
        F.lit(f"){_WORD_END}"),
    )


def classify_mention(mention: Column) -> Column:
    """Return the entity kind of a mention matched by :func:`build_mention_pattern`."""
    kinds = [
        F.when(mention.rlike(rf"\A(?:{pattern})\z"), kind)
        for kind, pattern in PATTERNS_BY_KIND.items()
    ]
    return F.coalesce(*kinds, F.lit(SECRET))
