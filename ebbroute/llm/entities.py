"""Detect personally identifiable information (PII) and secrets in text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

FEMALE = "female_name"
MALE = "male_name"
GIVEN = "given_name"
SURNAME = "surname"
NAME_KINDS = (FEMALE, MALE, GIVEN, SURNAME)

# Entity kinds compared by letters and digits only, since their punctuation is just formatting.
NUMBER_KINDS = ("card", "iban", "national_id", "phone")

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): "Alice Amélie Ana Anna Barbara Camille Carmen Claire Elena Elizabeth Emily "
    "Emma Fatima Hannah Isabel Jane Jennifer Julia Katrin Laura Linda Lucía Maria María Marie "
    "Mary Monika Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula",
    (
        "LATIN",
        MALE,
    ): "Ahmed Andreas Antonio Carlos Daniel David François Hans Jacques James Javier "
    "Jean John Jorge José Joseph Juan Jürgen Klaus Louis Luis Manuel Michael Miguel Mohammed "
    "Nicolas Pablo Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang",
    (
        "CYRILLIC",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "CYRILLIC",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("GREEK", FEMALE): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("GREEK", MALE): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νίκος Παναγιώτης",
}

# Honorifics, keyed by the kind of given name that follows them.
_TITLES = {
    FEMALE: "Frau Madame Miss Mme Mrs Ms Señora Sra",
    MALE: "Herr Monsieur Mr Señor Sr",
    GIVEN: "Dr Mx Prof",
}

_KIND_BY_NAME = {
    name: kind for (_, kind), names in GIVEN_NAMES.items() for name in names.split()
}
_KIND_BY_TITLE = {
    title: kind for kind, titles in _TITLES.items() for title in titles.split()
}
_TITLE = "|".join(_KIND_BY_TITLE)
_KNOWN_NAME = "|".join(_KIND_BY_NAME)
_NAME = r"\p{Lu}(?:['’]\p{Lu})?[\p{Ll}\p{M}]++(?:-?\p{Lu}[\p{Ll}\p{M}]++)?\b"
_PERSON = (
    rf"\b(?:(?P<title>{_TITLE})\.?|(?P<name>{_KNOWN_NAME}))"
    rf"(?: (?!(?:{_TITLE})\b)(?P<name>{_NAME})){{1,2}}"
)

# Cheap prefilters: text with an identifier matches the first, text with a person's name the second.
IDENTIFIER_PREFILTER = r"[0-9@]"
PERSON_PREFILTER = rf"(?:(?:{_TITLE})\.?|{_KNOWN_NAME}) \p{{Lu}}"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_IDENTIFIERS = rf"""
    (?<![\w.%+-])(?P<email>[\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{{2,}})
  | (?<![0-9A-Za-z])(?:
        (?i:api[_-]?key|access[_-]?key|passw(?:or)?d|secret|token)["']?[ ]?[:=][ ]?["']?
            (?P<secret>(?=[A-Za-z_/+-]*+[0-9])[0-9A-Za-z_/+-]{{8,}}+)(?![\w.]*+@)
      | (?:AKIA|gh[opsu]_|sk-|xox[bp]-)(?P<secret_prefixed>(?=[A-Za-z-]*+[0-9])[0-9A-Za-z-]{{16,}})
      | (?P<secret_hex>(?=[0-9]*+[A-Fa-f])(?=[A-Fa-f]*+[0-9])[0-9A-Fa-f]{{32,}}+)
      | (?P<iban>[A-Z]{{2}}[0-9]{{2}}(?:[ ]?[0-9A-Z]{{4}}){{3,7}}(?:[ ]?[0-9]{{1,3}})?)
      | (?<![0-9][.,])(?P<card>[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}
          | [0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}} | [0-9]{{13,19}})
      | (?<![0-9]\.)(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.[0-9])
      | (?<!:)(?=[0-9]|[Ff][C-Ec-e])(?P<ipv6>(?:{_HEXTET}:){{7}}{_HEXTET}
          | (?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})
      | (?P<national_id>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})
      | (?:\+1[ .-]?)?(?P<phone>(?:\([0-9]{{3}}\)[ ]?|[0-9]{{3}}[ .-])[0-9]{{3}}[.-][0-9]{{4}})
      | \+(?:[17]|[0-9]{{2}})[ .-]?
            (?P<phone_abroad>(?:\([0-9]{{1,4}}\)[ ]?)?[0-9](?:[ .-]?[0-9]){{5,11}})
    )(?![0-9A-Za-z])
"""


class Mention(NamedTuple):
    """An entity's span in a text. Mentions with equal `kind` and `value` refer to one entity."""

    start: int
    stop: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def find_identifiers(text: str) -> Iterator[Mention]:
    """Yield email and IP addresses, card, account, ID and phone numbers, and secrets.

    A 16-digit number counts as a card even if it fails the Luhn check, to allow for typos.
    """
    for match in re.finditer(_IDENTIFIERS, text, re.VERBOSE):
        kind = re.sub("_(prefixed|hex|abroad)", "", match.lastgroup)
        value = (
            match[match.lastgroup]
            if kind == "secret"
            else match[match.lastgroup].lower()
        )
        if kind in NUMBER_KINDS:
            value = "".join(filter(str.isalnum, value))
        if kind == "card" and len(value) != 16 and luhn_remainder(value):
            continue
        if kind != "iban" or iban_remainder(value) == 1:
            yield Mention(*match.span(match.lastgroup), kind, value)


def find_names(text: str) -> Iterator[Mention]:
    """Yield all mentions of names that appear at least once with a title or common given name."""
    kind_by_name = {}
    for match in regex.finditer(_PERSON, text):
        *given_names, surname = match.captures("name")
        kind = (
            _KIND_BY_TITLE[match["title"]]
            if match["title"]
            else _KIND_BY_NAME[given_names[0]]
        )
        for name in given_names:
            kind_by_name.setdefault(name, _KIND_BY_NAME.get(name, kind))
        kind_by_name.setdefault(surname, SURNAME)
    kind_by_name |= {name.upper(): kind for name, kind in kind_by_name.items()}
    for match in (
        regex.finditer(rf"\b(?:{_NAME}|\p{{Lu}}++\b)", text) if kind_by_name else ()
    ):
        if match[0] in kind_by_name:
            yield Mention(*match.span(), kind_by_name[match[0]], match[0].lower())
