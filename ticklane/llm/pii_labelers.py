"""Heuristic labeling functions that vote on a candidate span: 1 for PII, -1 for not PII, 0 to abstain.

Labelers can be noisy, since ``pii`` learns how reliable each one is.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Labeler = Callable[[Column], Column]


def _any_of(words: str) -> str:
    return f"(?iu:{'|'.join(words.split())})"


# Gazetteers: names that are not common words, street types, top-level domains, card prefixes, public entity keywords.
_GIVEN_NAMES = _any_of(
    "ahmed alice ana andrea anna antonio bob carlos carmen claire daniel david elizabeth emily emma fatima hans "
    "james jane jean jennifer john jose josé juan julia klaus laura linda luis maria maría marie mary michael "
    "mohammed paul peter pierre priya robert sarah sophie stefan susan thomas wei william"
)
_FAMILY_NAMES = _any_of(
    "bernard chen davis doe dubois fischer garcia garcía gonzalez johnson jones khan kim lee lopez lópez "
    "martin martinez miller moreau müller nguyen patel rodriguez rossi schmidt schneider singh smith taylor wang "
    "weber williams wilson"
)
_STREET_TYPES = _any_of(
    "ave avenue blvd boulevard court drive lane place rd road square st street way"
)
_TOP_LEVEL_DOMAINS = _any_of(
    "ca ch co com de edu es eu fr gov info io it net nl org uk us"
)
_CARD_ISSUER_PREFIXES = _any_of("2[2-7] 3[04-8] 4 5 6")
_PUBLIC_ENTITY_WORDS = _any_of(
    "agency apache bank city commons company corporation department foundation general inc institute "
    "international licence license ltd public reserved rights states the united university"
)

# High-confidence format for each span kind.
_STRICT_PATTERNS = {
    "email": r"^[\w.%+-]+\W.*\b\p{L}{2,}$",
    "ip": r"^(([1-9]?\d|1\d\d|2[0-4]\d|25[0-5])(\.|$)){4}$|::|^(\w+:){7}",
    "phone": r"^\+[1-9]|^\(?[02-9]\d\d\D{1,2}[2-9]",
    "national_id": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)",
    "credential": r"^(?=\D*\d)(?=\P{L}*\p{L}).{8}",
}
_KNOWN_PREFIXES = {"person": rf"^{_GIVEN_NAMES} "}
_KNOWN_SUFFIXES = {
    "person": rf" {_FAMILY_NAMES}$",
    "address": rf" {_STREET_TYPES}$",
    "email": rf"\W{_TOP_LEVEL_DOMAINS}$",
}

# Context keywords that precede each span kind. Negative cues precede numbers that are not PII.
_CUES = {
    "email": "contact e-?mail mail reach write",
    "ip": "address client host ip login",
    "card": "amex card carte karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone",
    "national_id": "security ssn taxpayer",
    "iban": "account compte cuenta iban konto",
    "address": "address deliver lives? resides? ship",
    "person": "contact dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed",
}
_REQUIRED_CUES = {
    "birth_date": "birth birthday born dob geboren nacid[oa] née?",
    "credential": "key passphrase passwd password pwd secret token",
}
_NEGATIVE_CUES = _any_of(
    "build invoice isbn order part ref release section serial sku ticket tracking version"
)


def checksum(span: Column) -> Column:
    """Vote on the span's checksum or validation result. Abstain if it has none."""
    return _to_vote(span["passes_check"])


def strict_form(span: Column) -> Column:
    """Vote on whether the span matches the strict format for its kind."""
    return _to_vote(_matches(span, "text", _STRICT_PATTERNS))


def filler(span: Column) -> Column:
    """Vote against placeholders, such as a single repeated digit or masking characters."""
    return (
        -span["text"]
        .rlike(r"^\W*(\d)(\W*\1){7,20}$|(?i)xxxx|\*{4}|example$")
        .cast("int")
    )


def known_start(span: Column) -> Column:
    """Vote on whether a person span starts with a known given name."""
    return _to_vote(_matches(span, "text", _KNOWN_PREFIXES))


def known_end(span: Column) -> Column:
    """Vote on whether the span ends with a known family name, street type or top-level domain."""
    return _to_vote(_matches(span, "text", _KNOWN_SUFFIXES))


def unknown_issuer(span: Column) -> Column:
    """Vote against card numbers with an unknown issuer prefix."""
    return -(
        (span["kind"] == "card") & ~span["text"].rlike(f"^{_CARD_ISSUER_PREFIXES}")
    ).cast("int")


def public_name(span: Column) -> Column:
    """Vote against person spans that name an organisation, place or licence."""
    return -(
        (span["kind"] == "person")
        & span["text"].rlike(rf"(^| ){_PUBLIC_ENTITY_WORDS}( |$)")
    ).cast("int")


def cue(span: Column) -> Column:
    """Vote for spans that closely follow a context keyword, and against birth dates and credentials that do not."""
    optional_cues = {
        kind: rf"(?<!\p{{L}}){_any_of(words)}\W+(\w+\W+){{0,2}}$"
        for kind, words in _CUES.items()
    }
    required_cues = {
        kind: rf"(?<!\p{{L}}){_any_of(words)}\W+(\w{{2}}\W+)?$"
        for kind, words in _REQUIRED_CUES.items()
    }
    return F.when(_matches(span, "before", optional_cues), 1).otherwise(
        _to_vote(_matches(span, "before", required_cues))
    )


def counter_cue(span: Column) -> Column:
    """Vote against spans that directly follow a negative cue such as "version" or "invoice"."""
    return (
        -span["before"]
        .rlike(rf"\b{_NEGATIVE_CUES}\W+((?i:no|number|id)\W+)?$")
        .cast("int")
    )


REGEX_LABELERS = (checksum, strict_form, filler)
GAZETTEER_LABELERS = (known_start, known_end, unknown_issuer, public_name)
CONTEXT_LABELERS = (cue, counter_cue)
LABELERS = REGEX_LABELERS + GAZETTEER_LABELERS + CONTEXT_LABELERS


def _matches(span: Column, field: str, patterns: Mapping[str, str]) -> Column:
    """Return whether ``field`` matches the pattern for the span's kind, or null if the kind has no pattern."""
    return F.coalesce(
        *(
            F.when(span["kind"] == kind, span[field].rlike(pattern))
            for kind, pattern in patterns.items()
        )
    )


def _to_vote(condition: Column) -> Column:
    return F.coalesce(condition.cast("int") * 2 - 1, F.lit(0))
