"""Detect personal data (PII) in text: email and IP addresses, phone, card, SSN and IBAN numbers, and person names."""

from collections.abc import Iterator
from typing import NamedTuple

import regex

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Ana Anna Barbara Camille Carmen Chloé Claire Elena Elizabeth Emily Emma Hannah Isabel
        Jennifer Jessica Julia Katharina Laura Linda Lucía Maria María Marie Mary Monika Olivia Patricia Sabine Sarah
        Sofia Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Alejandro Andreas Antonio Carlos Charles Daniel David François Hans James Javier Jean John
        José Joseph Juan Jürgen Klaus Louis Luis Michael Miguel Nicolas Pablo Paul Peter Pierre Richard Robert Stefan
        Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}
# Honorifics by implied gender.
TITLES = {
    "female": (
        "Miss",
        "Mrs",
        "Ms",
        "Frau",
        "Madame",
        "Mme",
        "Señora",
        "Sra",
        "Госпожа",
        "Κυρία",
    ),
    "male": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"),
    "unknown": ("Dr", "Prof"),
}

_GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_GENDER_BY_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_COUNTRY_CODE_PATTERN = r"\+(?:[17]|[0-9]{3}(?=[ .(-])|[0-9]{2})[ .-]?"
# Each named group is an entity kind. Country codes and top-level domains are not identifying, so they are not captured.
_IDENTIFIER_RE = regex.compile(
    rf"""
      (?<![\w.%+-]) (?P<email> [\w.%+-]++ @ [\w-]++ (?:\.[\w-]++)* ) \.\p{{L}}{{2,}}
    | (?<![\w+]) (?:
          (?<![0-9]\.) (?P<ip> {_OCTET_PATTERN} (?:\.{_OCTET_PATTERN}){{3}} ) (?!\.[0-9])
        | (?P<ssn> [0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}} )
        | (?P<card> [0-9]{{13,19}} | [0-9]{{4}} (?:[ -][0-9]{{4}}){{3}} | [0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}} )
        | (?:{_COUNTRY_CODE_PATTERN})? (?P<phone> (?:\([0-9]{{3}}\)[ ]?|[0-9]{{3}}[ .-]) [0-9]{{3}}[ .-][0-9]{{4}} )
        | {_COUNTRY_CODE_PATTERN} (?P<phone> \(?[0-9] (?:\)?[ .-]?[0-9]){{6,11}} )
        | (?P<iban> [A-Z]{{2}}[0-9]{{2}} (?:[ ]?[A-Z0-9]{{4}}){{2,7}} (?:[ ]?[A-Z0-9]{{1,3}})? )
      ) (?!\w)
    """,
    regex.VERBOSE,
)
_NAME_PATTERN = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
_PERSON_RE = regex.compile(
    rf"\b(?:(?P<title>\L<titles>)\.? (?:(?P<given>{_NAME_PATTERN}) )?|(?P<given>\L<names>) )(?P<family>{_NAME_PATTERN})\b",
    titles=list(_GENDER_BY_TITLE),
    names=list(_GENDER_BY_NAME),
)
_SINGLE_NAME_RE = regex.compile(rf"\b{_NAME_PATTERN}\b")

_PREFILTER_PARTS = (
    "@",
    r"[0-9](?:[ .)-]{0,2}[0-9]){6}",
    r"[0-9](?:\.[0-9]{1,3}){3}",
    "[A-Z]{2}[0-9]{2}",
    rf"(?:{'|'.join([*_GENDER_BY_TITLE, *_GENDER_BY_NAME])})\.? \p{{Lu}}",
)
# Java regex that matches every text containing personal data, with few false positives.
PREFILTER_PATTERN = rf"(?=[@0-9\p{{Lu}}])(?:{'|'.join(_PREFILTER_PARTS)})"


class Mention(NamedTuple):
    """A span of personal data. Offsets are in code points and ``end`` is exclusive. Only given names have a gender."""

    start: int
    end: int
    kind: str
    gender: str = "unknown"


def find_mentions(text: str) -> list[Mention]:
    """Return mentions sorted by position. Overlaps are resolved by earliest start, then by longest span."""
    mentions: list[Mention] = []
    for mention in sorted(
        [*_find_identifiers(text), *_find_names(text)], key=lambda m: (m.start, -m.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def canonicalise(kind: str, value: str) -> str:
    """Normalise a value so that differently formatted mentions of the same entity compare equal."""
    return (
        regex.sub(r"\W", "", value)
        if kind in ("phone", "card", "ssn", "iban")
        else value.lower()
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum remainder, which is 0 for a valid card number."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_identifiers(text: str) -> Iterator[Mention]:
    for match in _IDENTIFIER_RE.finditer(text):
        kind = match.lastgroup
        value = canonicalise(kind, match[kind])
        # Accept 16 digits without a Luhn check to allow for typos; other lengths would give too many false positives.
        if kind == "card" and len(value) != 16 and luhn_remainder(value):
            continue
        if kind == "iban" and iban_remainder(value) != 1:
            continue
        yield Mention(*match.span(kind), kind)


def _find_names(text: str) -> Iterator[Mention]:
    """Find names that start with a title or a known given name, then yield every occurrence of each name part."""
    name_parts: dict[str, tuple[str, str]] = {}
    for person in _PERSON_RE.finditer(text):
        title_gender = _GENDER_BY_TITLE.get(person["title"], "unknown")
        for name in filter(None, person.group("given", "family")):
            if name == person["given"] or name in _GENDER_BY_NAME:
                name_parts.setdefault(
                    name, ("given_name", _GENDER_BY_NAME.get(name, title_gender))
                )
            else:
                name_parts.setdefault(name, ("family_name", "unknown"))
    for match in _SINGLE_NAME_RE.finditer(text) if name_parts else ():
        if match[0] in name_parts:
            yield Mention(*match.span(), *name_parts[match[0]])
