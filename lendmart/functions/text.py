"""Normalization of names and codes so that spelling variants compare equal."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    upper,
)

# Maps each decomposable accented Latin letter to its base letter.
_UNACCENTED_LETTERS = {
    letter: decomposed[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(decomposed := unicodedata.normalize("NFD", letter)) > 1
}

# Common abbreviations and stop words in public-sector borrower names.
_ABBREVIATIONS = {
    "admin": "administration",
    "auth": "authority",
    "co": "company",
    "corp": "corporation",
    "dept": "department",
    "dev": "development",
    "fin": "finance",
    "govt": "government",
    "intl": "international",
    "min": "ministry",
    "natl": "national",
    "rep": "republic",
}
_STOP_WORDS = (
    "and",
    "d",
    "de",
    "del",
    "des",
    "du",
    "et",
    "for",
    "inc",
    "l",
    "la",
    "le",
    "limited",
    "ltd",
    "of",
    "the",
)


def clean_code(code: Column | str) -> Column:
    """Trim and uppercase a code or status."""
    return upper(trim(code))


def clean_name(name: Column | str) -> Column:
    """Trim and lowercase a name and collapse repeated spaces, preserving accents and punctuation."""
    return regexp_replace(trim(lower(name)), " +", " ")


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip punctuation and accents (NFC or NFD). Fall back to ``clean_name`` if left empty."""
    unaccented = translate(
        lower(name), "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    # Remove acronym periods along with combining marks, so that an acronym stays a single token.
    stripped = regexp_replace(unaccented, r"\p{M}|(?<=\b\p{L})\.", "")
    normalized = trim(regexp_replace(stripped, r"[^\p{L}\p{N}]+", " "))
    return coalesce(nullif(normalized, lit("")), clean_name(name))


def name_key(normalized_name: Column | str) -> Column:
    """Expand abbreviations and drop stop words in ``normalize_name`` output. Fall back to the input if left empty."""
    words = F.filter(split(normalized_name, " "), lambda word: ~word.isin(*_STOP_WORDS))
    expansions = map_from_arrays(
        lit(list(_ABBREVIATIONS)), lit(list(_ABBREVIATIONS.values()))
    )
    key = array_join(
        transform(words, lambda word: coalesce(expansions[word], word)), " "
    )
    return coalesce(nullif(key, lit("")), normalized_name)
