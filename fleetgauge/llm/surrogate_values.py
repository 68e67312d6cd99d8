"""Generate format-preserving surrogate values that match the original's kind, script and gender.

A surrogate is generated from a value's *shape*, in which letters and digits are masked, never from the value itself.
"""

import random
import unicodedata
from itertools import chain, cycle, islice
from string import ascii_uppercase, digits

from fleetgauge.llm.personal_data import (
    GIVEN_NAMES,
    canonicalise,
    iban_remainder,
    luhn_remainder,
)

# Consonants and vowels used to generate synthetic words, keyed by script.
ALPHABETS = {
    "latin": ("bcdfghklmnprstvz", "aeiou"),
    "cyrillic": ("бвгдзклмнпрстфхш", "аеиоу"),
    "greek": ("βγδζθκλμνπρτφχ", "αειου"),
}
# Family name suffixes that indicate gender. These are preserved in the surrogate.
GENDERED_SUFFIXES = (
    "ова",
    "ева",
    "ина",
    "ская",
    "ов",
    "ев",
    "ин",
    "ский",
    "ος",
    "ης",
    "ας",
    "ου",
    "ová",
    "ska",
    "ski",
)

# After this many collisions the format's value space may be exhausted, so the surrogate length is increased.
_ATTEMPTS_PER_LENGTH = 8
_SCRIPT_BY_MASK = {vowels[0]: script for script, (_, vowels) in ALPHABETS.items()}


def get_value_shape(kind: str, value: str, gender: str) -> str:
    """Return the shape of the canonical ``value``, which encodes the properties its surrogate must preserve."""
    if kind == "given_name":
        return f"{_detect_script(value[-1])} {gender}"
    if kind == "family_name":
        suffix = next(
            (suffix for suffix in GENDERED_SUFFIXES if value.endswith(suffix)), ""
        )
        return (
            f"{_detect_script(value[-1])} {max(len(value) - len(suffix), 3)} {suffix}"
        )
    # Preserve the card's network (first digit) and the IBAN's country code (first two letters).
    prefix_length = {"card": 1, "iban": 2}.get(kind, 0)
    return value[:prefix_length] + "".join(map(_mask_character, value[prefix_length:]))


def make_surrogate(kind: str, shape: str, seed: bytes, attempt: int) -> str:
    """Generate a value matching ``shape``. The result is deterministic for a given seed and attempt."""
    rng = random.Random(seed + attempt.to_bytes(4, "big"))
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    if kind == "given_name":
        script, gender = shape.split()
        genders = ("female", "male") if gender == "unknown" else (gender,)
        names = list(
            chain(*(GIVEN_NAMES[script, name_gender] for name_gender in genders))
        )
        # The name lists are short, so fall back to hyphenated names after only a few collisions.
        return "-".join(rng.choices(names, k=1 + attempt // 3))
    if kind == "family_name":
        script, length, suffix = shape.split(" ")
        stem = [
            rng.choice(letters)
            for letters in islice(cycle(ALPHABETS[script]), int(length) + extra_length)
        ]
        return ("".join(reversed(stem)) + suffix).capitalize()
    if kind == "ip":
        octet_ranges = [
            {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}[len(part)]
            for part in shape.split(".")
        ]
        return ".".join(
            str(rng.choice(values))
            for values in (
                [range(256)] * (3 + extra_length) if extra_length else octet_ranges
            )
        )
    if kind == "card":
        payload = shape[0] + _fill_mask(shape[2:] + "0" * extra_length, rng)
        return payload + str(-luhn_remainder(payload + "0") % 10)
    if kind == "iban":
        account = "".join(
            rng.choice(digits if mask == "0" else ascii_uppercase)
            for mask in shape[4:] + "0" * extra_length
        )
        return (
            f"{shape[:2]}{98 - iban_remainder(shape[:2] + '00' + account):02d}{account}"
        )
    return _fill_mask("0" * extra_length + shape, rng)


def apply_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Format the surrogate to match the spacing, punctuation and case of ``mention``."""
    if kind in ("given_name", "family_name", "ip"):
        return surrogate
    if kind == "email":
        cased_chars = (
            new.upper() if old.isupper() else new
            for old, new in zip(mention, surrogate)
        )
        return "".join(cased_chars) if len(mention) == len(surrogate) else surrogate
    surrogate_chars = iter(surrogate)
    return "".join(
        next(surrogate_chars) if canonicalise(kind, old) else old for old in mention
    ) + "".join(surrogate_chars)


def _detect_script(letter: str) -> str:
    """Return the letter's script, falling back to Latin for scripts not in ``ALPHABETS``."""
    script = unicodedata.name(letter, "").partition(" ")[0].lower()
    return script if script in ALPHABETS else "latin"


def _mask_character(character: str) -> str:
    if character.isalpha():
        return ALPHABETS[_detect_script(character)][1][0]
    return "0" if character.isalnum() else character


def _fill_mask(masked: str, rng: random.Random) -> str:
    """Fill the mask with random characters, alternating consonants and vowels to keep words pronounceable."""
    choices = (
        (
            ALPHABETS[_SCRIPT_BY_MASK[mask]][position % 2]
            if mask in _SCRIPT_BY_MASK
            else digits if mask == "0" else mask
        )
        for position, mask in enumerate(masked)
    )
    return "".join(map(rng.choice, choices))
