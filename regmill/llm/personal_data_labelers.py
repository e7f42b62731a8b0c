"""Spans that might be personal data, and the weak labelers that vote on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import regex

YES, ABSTAIN, NO = 1, 0, -1

CONTEXT_CHARACTERS = 40
CONTEXT_WORDS = 3


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = _word_set("""
    alice ana andreas anna anne antonio barbara camille carlos carmen catherine charles claire
    daniel david elena elizabeth emily emma francisco françois george hans helen isabel isabelle
    jacques james jane javier jean jennifer john josé joseph juan julia jürgen karen klaus laura
    linda lucía luis manuel maria marie maría mary michael michel miguel monika nicolas patricia
    paul pedro peter petra philippe pierre richard robert sabine sarah sophie stefan susan thomas
    ursula william wolfgang
""")
SURNAMES = _word_set("""
    anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía
    gonzález gómez hoffmann jackson johnson jones lee lefebvre leroy lópez martin martínez meyer
    miller moore moreau müller petit pérez rodríguez schmidt schneider schulz smith sánchez taylor
    thompson wagner weber white williams wilson
""")
# Words often capitalized in sentences, organization names and titles, but not personal names.
NAME_STOPWORDS = _word_set("""
    agreement and bank company copyright das de der des die el en for foundation from general in
    institute is it la las le les license los of on public that the this to un und university
    version was with
""")
STREET_SUFFIXES = _word_set(
    "avenue boulevard court drive lane place road square street terrace way"
)
TOP_LEVEL_DOMAINS = _word_set(
    "at ca ch com de edu es eu fr gov info io it net nl org uk us"
)
IBAN_COUNTRIES = _word_set("at be ch de dk es fi fr gb ie it lu nl no pl pt se")
# Context words indicating that the following number is not a personal identifier.
NON_PII_CUES = _word_set("""
    article build chapter invoice isbn item model order page part release section serial sku version
""")

_DIGIT = regex.compile("[0-9]")
_TOKEN = regex.compile(r"\p{L}+|[0-9]+")
_PLACEHOLDER = regex.compile(
    r"(\w+)(?:\W+\1)+|([0-9])(?:\W*\2)+|127\..*|(?:no-?reply|info)@.*"
)


def extract_digits(text: str) -> list[int]:
    return list(map(int, _DIGIT.findall(text)))


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    ) % 10 == 0


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(text: str) -> bool:
    return 16 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_iban(text: str) -> bool:
    rotated = (text[4:] + text[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class PiiFormat:
    """One way in which a `kind` of personal data is written, and what speaks for a match.

    Only texts in which `needs` is found are searched for the `pattern`. `is_valid` is a stricter
    test of the format, and the gazetteers list likely first and last words. `cues` are words that
    tend to stand before the span; if it `needs_cue`, their absence counts against it.
    """

    kind: str
    needs: str
    pattern: str
    cues: frozenset[str]
    is_valid: Callable[[str], bool] | None = None
    first_words: frozenset[str] = frozenset()
    last_words: frozenset[str] = frozenset()
    needs_cue: bool = False


_EMAIL_CUES = _word_set("contact correo courriel email kontakt mail mailto reach write")
_PHONE_CUES = _word_set(
    "call cell dial fax mobile phone tel telefon telephone teléfono téléphone"
)
_CARD_CUES = _word_set("amex card carte credit debit karte mastercard tarjeta visa")

# A valid match of these formats is always PII, regardless of labeler votes. (*SKIP) does not
# change the matches: it stops the regex engine from retrying inside a run that has just failed.
CERTAIN_FORMATS = (
    PiiFormat(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        _EMAIL_CUES,
        is_valid=bool,
        last_words=TOP_LEVEL_DOMAINS,
    ),
    PiiFormat(
        "ip",
        r"[0-9]\.[0-9]",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        _word_set("address client from host ip login server"),
        is_valid=_is_ip_address,
    ),
    PiiFormat(
        "card", "[0-9]", r"[0-9](?:[\x20-]?[0-9]){15,}+", _CARD_CUES, is_valid=_is_card
    ),
    PiiFormat(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _PHONE_CUES,
        is_valid=lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
)

AMBIGUOUS_FORMATS = (
    PiiFormat(
        "email",
        r"[\[(]at[\])]",
        r"\b[\w.]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,8}",
        _EMAIL_CUES,
        is_valid=bool,
        last_words=TOP_LEVEL_DOMAINS,
    ),
    PiiFormat(
        "card",
        "[0-9]{4}",
        r"\b3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5}\b",
        _CARD_CUES,
        is_valid=lambda text: passes_luhn(extract_digits(text)),
    ),
    PiiFormat(
        "phone",
        "[0-9]{3}",
        r"(?:\([0-9]{2,5}\) ?|\b[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-][0-9]{3,4}\b",
        _PHONE_CUES,
        is_valid=lambda text: 10 <= len(extract_digits(text)) <= 11,
    ),
    PiiFormat(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        _word_set("account compte cuenta iban konto transfer"),
        is_valid=_is_iban,
        first_words=IBAN_COUNTRIES,
    ),
    PiiFormat(
        "national_id",
        "[0-9]-[0-9]",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _word_set("security ssn taxpayer"),
        is_valid=_is_social_security_number,
    ),
    PiiFormat(
        "birth_date",
        "[0-9]{4}",
        r"\b(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}"
        r"|[0-9]{1,2}[./][0-9]{1,2}[./](?:19|20)[0-9]{2})\b",
        _word_set("birth birthday born dob geboren nacida nacido naissance né née"),
        is_valid=lambda text: 0 < min(map(int, _TOKEN.findall(text))) <= 12,
        needs_cue=True,
    ),
    PiiFormat(
        "address",
        r"[0-9] \p{Lu}",
        r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}{1,30}){2,4}\b",
        _word_set("address at deliver lives resides ship to"),
        is_valid=lambda text: not text.startswith("0"),
        last_words=STREET_SUFFIXES,
    ),
    # Consume only the first word, so that every adjacent pair in a longer sequence is tried.
    PiiFormat(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        r"\p{Lu}(?<!\w.)\p{Ll}{1,30}+(?=( \p{Lu}\p{Ll}{1,30}+)\b)",
        _word_set(
            "am contact dear dr frau herr madame monsieur mr mrs ms name señor señora signed"
        ),
        first_words=GIVEN_NAMES,
        last_words=SURNAMES,
    ),
)

PII_FORMATS = CERTAIN_FORMATS + AMBIGUOUS_FORMATS


class Candidate(NamedTuple):
    """A matched span with code point offsets, plus its lowercased tokens and context tokens."""

    form: PiiFormat
    start: int
    end: int
    text: str
    words: list[str]
    before: list[str]
    after: list[str]

    @property
    def is_certain(self) -> bool:
        return self.form in CERTAIN_FORMATS and self.form.is_valid(self.text)


def extract_candidates(text: str, pii_format: PiiFormat) -> Iterator[Candidate]:
    """Yield a candidate per match. If the pattern has a capture group, the span ends with it."""
    for match in regex.finditer(pii_format.pattern, text):
        start, end = match.start(), match.end(match.lastindex or 0)
        words, before, after = (
            _TOKEN.findall(text[max(low, 0) : high].lower())
            for low, high in (
                (start, end),
                (start - CONTEXT_CHARACTERS, start),
                (end, end + CONTEXT_CHARACTERS),
            )
        )
        yield Candidate(
            pii_format,
            start,
            end,
            text[start:end],
            words,
            before[-CONTEXT_WORDS:],
            after[:1],
        )


def _label_by_format(candidate: Candidate) -> int:
    if candidate.form.is_valid is None:
        return ABSTAIN
    return YES if candidate.form.is_valid(candidate.text) else NO


def _label_by_placeholder(candidate: Candidate) -> int:
    is_short = len(candidate.text) <= CONTEXT_CHARACTERS
    return NO if is_short and _PLACEHOLDER.fullmatch(candidate.text) else ABSTAIN


def _label_by_first_word(candidate: Candidate) -> int:
    return (
        YES if candidate.form.first_words.intersection(candidate.words[:1]) else ABSTAIN
    )


def _label_by_last_word(candidate: Candidate) -> int:
    if candidate.form.last_words.intersection(candidate.words[-1:]):
        return YES
    return NO if candidate.form.kind == "address" else ABSTAIN


def _label_by_stopword(candidate: Candidate) -> int:
    has_stopword = candidate.form.kind == "name" and NAME_STOPWORDS.intersection(
        candidate.words
    )
    return NO if has_stopword else ABSTAIN


def _label_by_cue(candidate: Candidate) -> int:
    if candidate.form.cues.intersection(candidate.before):
        return YES
    return NO if candidate.form.needs_cue else ABSTAIN


def _label_by_non_pii_cue(candidate: Candidate) -> int:
    return NO if NON_PII_CUES.intersection(candidate.before[-2:]) else ABSTAIN


# Two pattern-based, three gazetteer-based and two context-based labelers.
LABELERS = {
    "format": _label_by_format,
    "placeholder": _label_by_placeholder,
    "first_word": _label_by_first_word,
    "last_word": _label_by_last_word,
    "ordinary_word": _label_by_stopword,
    "cue": _label_by_cue,
    "impersonal_cue": _label_by_non_pii_cue,
}


def apply_labelers(candidate: Candidate) -> list[int]:
    return [labeler(candidate) for labeler in LABELERS.values()]
