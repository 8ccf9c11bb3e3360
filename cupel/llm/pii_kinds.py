"""Definitions of each PII kind: its candidate pattern and the rules used by the labelers.

The patterns use possessive quantifiers and match only from the start of a character run. They match
the same text as their plain equivalents, but in linear time and without recursion on long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)


def keyword_pattern(words: str) -> str:
    """Build a case-insensitive regex matching any of the words when not adjacent to a letter."""
    return rf"(?<!\p{{L}})(?iu:{'|'.join(words.split())})(?!\p{{L}})"


# Gazetteers of common English, German, French and Spanish words.
GIVEN_NAMES = """
    alice barbara carlos carmen charles claire daniel david elizabeth emily françois hans isabel
    jacques james javier jennifer john josé joseph juan julia jürgen klaus laura linda maria marie
    mary michael miguel patricia paul peter pierre richard robert sarah sophie susan thomas william
"""
SURNAMES = """
    anderson becker bernard brown davis dubois durand fernández fischer garcía gonzález johnson
    jones lópez martin martínez meyer miller moore moreau müller pérez rodríguez sánchez schmidt
    schneider smith taylor wagner weber williams wilson
"""
STREET_WORDS = (
    "ave avenue blvd boulevard court drive lane place rd road square st street way"
)
NAME_STOPWORDS = """
    and bank city company das der die el for general gmbh inc la las le les license los ltd new of
    public reserved rights street that the this und united university version
"""
ROLE_MAILBOXES = (
    "abuse admin contact help info noreply no-reply postmaster sales support webmaster"
)
MAIL_SUFFIXES = "ch com de edu es fr gov io net org uk"
# Context keywords indicating that the following number or code is not PII.
NON_PII_CUES = (
    "build checksum commit digest hash invoice isbn order release serial sku version"
)


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _has_valid_octets(text: Column) -> Column:
    def is_valid_octet(octet: Column) -> Column:
        return octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$")

    return forall(split(text, r"\."), is_valid_octet)


def _passes_luhn(text: Column) -> Column:
    def compute_term(digit: Column, idx: Column) -> Column:
        value = digit.cast("int") * (1 + idx % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(_extract_digits(text)), ""), compute_term)
    checksum = aggregate(terms, lit(0), lambda acc, value: acc + value)
    return when(
        length(_extract_digits(text)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``cues`` is a regex, and ``head``, ``tail`` and ``harmless`` are optional regexes. Matches of a
    ``base`` kind are PII if and only if they are ``well_formed``.
    """

    name: str
    pattern: str
    cues: str
    base: bool = False
    well_formed: Callable[[Column], Column] | None = None
    head: str | None = None
    tail: str | None = None
    harmless: str | None = None


_PHONE_CUES = keyword_pattern(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)

KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        keyword_pattern("contact correo courriel email mail mailto write"),
        base=True,
        well_formed=lambda text: lit(True),
        head=keyword_pattern(GIVEN_NAMES),
        tail=keyword_pattern(MAIL_SUFFIXES),
        harmless=f"^{keyword_pattern(ROLE_MAILBOXES)}@",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        keyword_pattern("address client host ip login"),
        base=True,
        well_formed=_has_valid_octets,
        harmless=r"^(0|10|127|255|192\.168)\.",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        keyword_pattern("amex card carte karte mastercard tarjeta visa"),
        base=True,
        well_formed=_passes_luhn,
        head=r"(4|5[1-5]|6011|62|65)[0-9 -]{12}",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        base=True,
        well_formed=lambda text: length(_extract_digits(text)).between(8, 15),
        head=r"\+(1|33|34|41|43|44|49|52)[ ().0-9-]{8}",
    ),
    PiiKind(
        "local_phone",
        r"(?=[0-9(])(?<![0-9+])(?<!\+[0-9]{1,3}[ .-])"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _PHONE_CUES,
        well_formed=lambda text: _extract_digits(text).rlike("^[2-9]..[2-9]"),
        harmless=r"^\(?8(00|66|77|88)",
    ),
    PiiKind(
        "national_id",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        keyword_pattern("insurance security ssn taxpayer"),
        well_formed=lambda text: ~text.rlike("^(000|666|9)|-00-|-0000"),
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        keyword_pattern(
            "apikey auth bearer credential key passwd password secret token"
        ),
        head=r"(AKIA|AIza|gh[ops]_|glpat-|sk[-_]|xox[bp]-)",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?!{keyword_pattern('call contact dear doctor dr frau herr madame mr mrs ms')})"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}",
        keyword_pattern(
            "dear doctor dr frau herr madame monsieur mr mrs ms name señor señora signed"
        ),
        head=keyword_pattern(GIVEN_NAMES),
        tail=keyword_pattern(SURNAMES),
        harmless=keyword_pattern(NAME_STOPWORDS),
    ),
    PiiKind(
        "address",
        r"[0-9]{1,5}+(?: \p{Lu}\p{Ll}++){2,4}",
        keyword_pattern("address deliver lives living resides ship"),
        tail=keyword_pattern(STREET_WORDS),
    ),
)
