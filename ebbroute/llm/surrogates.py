"""Pseudonymise entities with surrogates that preserve their kind, gender, script and format."""

from __future__ import annotations

import hmac
import random
import unicodedata
from string import ascii_lowercase, digits, hexdigits

from ebbroute.llm.entities import (
    FEMALE,
    GIVEN,
    GIVEN_NAMES,
    MALE,
    NAME_KINDS,
    NUMBER_KINDS,
    SURNAME,
    iban_remainder,
    luhn_remainder,
)

# Consonants and vowels used to generate synthetic names in each script.
_LETTERS_BY_SCRIPT = {
    "LATIN": ("bdfgklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδζκλμνπρστ", "αεηιο"),
}

# Suffixes for synthetic names in each script, followed by the feminine surname suffixes.
_NAME_SUFFIXES = {
    "LATIN": {FEMALE: "na", MALE: "no", GIVEN: "n", SURNAME: "ner"},
    "CYRILLIC": {FEMALE: "на", MALE: "мир", GIVEN: "ша", SURNAME: "нов"},
    "GREEK": {FEMALE: "νία", MALE: "νός", GIVEN: "νι", SURNAME: "νάκης"},
}
_FEMININE_SURNAMES = {
    "CYRILLIC": (("а", "я"), "нова"),
    "GREEK": (("α", "ά", "η", "ου"), "νάκη"),
}

_OCTETS_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}

# After this many collisions, treat the format as exhausted and extend surrogates by one character.
_ATTEMPTS_PER_LENGTH = 8


def _detect_script(char: str) -> str:
    script = unicodedata.name(char, "").partition(" ")[0]
    return script if script in _LETTERS_BY_SCRIPT else "LATIN"


def _randomise_characters(
    text: str, rng: random.Random, letters: str = ascii_lowercase
) -> str:
    """Replace each digit and letter with a random one, preserving letter script and case."""

    def randomise_char(char: str) -> str:
        if not char.isalpha():
            return rng.choice(digits) if char.isdigit() else char
        script = _detect_script(char)
        letter = rng.choice(
            letters if script == "LATIN" else "".join(_LETTERS_BY_SCRIPT[script])
        )
        return letter.upper() if char.isupper() else letter

    return "".join(map(randomise_char, text))


def _generate_name(kind: str, value: str, rng: random.Random, attempt: int) -> str:
    script = _detect_script(value[0])
    if attempt == 0 and (script, kind) in GIVEN_NAMES:
        return rng.choice(GIVEN_NAMES[script, kind].split()).lower()
    endings, feminine_suffix = _FEMININE_SURNAMES.get(script, ((), ""))
    suffix = (
        feminine_suffix
        if kind == SURNAME and value.endswith(endings)
        else _NAME_SUFFIXES[script][kind]
    )
    return (
        "".join(
            map(
                rng.choice,
                _LETTERS_BY_SCRIPT[script] * (1 + attempt + (kind == SURNAME)),
            )
        )
        + suffix
    )


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a deterministic surrogate that cannot be derived from `value` without `key`."""

    def make_rng(*parts: object) -> random.Random:
        return random.Random(
            hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256")
        )

    rng = make_rng(kind, value, attempt)
    extra_digits = "".join(rng.choices(digits, k=attempt // _ATTEMPTS_PER_LENGTH))
    if kind in NAME_KINDS:
        return _generate_name(kind, value, rng, attempt)
    if kind == "email":
        local_part, _, domain = value.rpartition("@")
        host, _, tld = domain.rpartition(".")
        host = _randomise_characters(host, make_rng(domain))
        return f"{_randomise_characters(local_part, rng)}{extra_digits}@{host}.{tld}"
    if kind == "ipv4":
        octets = (
            rng.choice(_OCTETS_BY_LENGTH[len(octet)]) for octet in value.split(".")
        )
        return ".".join(map(str, octets)) + extra_digits
    if kind == "card":
        payload = value[0] + _randomise_characters(value[1:-1], rng) + extra_digits
        return f"{payload}{-luhn_remainder(payload + '0') % 10}"
    if kind == "iban":
        account = _randomise_characters(value[4:], rng) + extra_digits
        return (
            f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        )
    is_hex = all(char in hexdigits for char in value if char.isalnum())
    return (
        _randomise_characters(value, rng, "abcdef" if is_hex else ascii_lowercase)
        + extra_digits
    )


def match_formatting(original: str, kind: str, surrogate: str) -> str:
    """Apply the casing and punctuation of the original mention to its surrogate."""
    if kind in NUMBER_KINDS:
        chars = iter(surrogate)
        formatted = "".join(
            [next(chars) if char.isalnum() else char for char in original]
        )
        surrogate = formatted + "".join(chars)
    if original.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if kind in NAME_KINDS else surrogate
