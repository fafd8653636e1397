"""Extract candidate PII spans and their surrounding context from text.

Base spans match a strict pattern, pass its validation check and are always treated as PII. Other
candidates come from high-recall patterns and are classified by ``pii``. Every pattern runs in time
linear in the text length.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from ticklane.llm.texts import make_text_udf

_CONTEXT_CHARS = 32
_SPAN_FIELDS = {
    "kind": "string",
    "start": "int",
    "end": "int",
    "text": "string",
    "before": "string",
    "after": "string",
    "passes_check": "boolean",
    "is_base": "boolean",
}
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "boolean": pa.bool_()}


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(text: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(_extract_digits(text)))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def _has_valid_octets(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_mod_97(text: str) -> bool:
    iban = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


class _SpanFinder(NamedTuple):
    """A rule that extracts the ``span`` group of each match. Texts that do not match ``trigger`` are skipped."""

    kind: str
    trigger: str
    pattern: str
    check: Callable[[str], bool | None] = lambda text: None


_NAME_PATTERN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_AT = r" ?[\[(](?:at|AT)[\])] ?"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?|\.)"

# A trailing alternative without a span group consumes a run of characters in which no match can start.
_BASE_FINDERS = (
    _SpanFinder(
        "email",
        "@",
        r"(?P<span>[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)|[A-Za-z0-9._%+-]+",
        lambda text: True,
    ),
    _SpanFinder(
        "ip", "[0-9]", r"(?P<span>[0-9]++(?:\.[0-9]++){3})|[0-9]+", _has_valid_octets
    ),
    _SpanFinder(
        "card",
        "[0-9]",
        r"(?P<span>[0-9](?:[ -]?[0-9])++)",
        lambda text: 16 <= len(_extract_digits(text)) <= 19 and _passes_luhn(text),
    ),
    _SpanFinder(
        "phone",
        "[0-9]",
        r"(?P<span>\+[0-9][ ().0-9-]+[0-9])",
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
)
_OTHER_FINDERS = (
    _SpanFinder(
        "email",
        r"[\[(]",
        rf"(?<![\w.])(?P<span>[\w.]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{2,63}}){{1,4}})",
    ),
    _SpanFinder(
        "ip",
        "[0-9]",
        r"(?<![\w.])(?P<span>[0-9]{1,4}(?:\.[0-9]{1,4}){3})\b",
        _has_valid_octets,
    ),
    _SpanFinder(
        "ip", ":", r"(?<![\w:])(?P<span>[0-9a-fA-F]{4}(?:::?[0-9a-fA-F]{1,4}){2,7})\b"
    ),
    _SpanFinder(
        "card",
        "[0-9]",
        r"(?<![\w+-])(?P<span>[0-9](?:[ -]?[0-9]){12,18}+)(?![ -]?[0-9])",
        _passes_luhn,
    ),
    _SpanFinder(
        "phone",
        "[0-9]",
        r"(?<![\w.-])(?P<span>(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4})\b",
    ),
    _SpanFinder(
        "national_id",
        "[0-9]",
        r"(?<![\w-])(?P<span>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
    ),
    _SpanFinder(
        "iban",
        "[0-9]",
        r"\b(?P<span>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        _passes_mod_97,
    ),
    _SpanFinder(
        "birth_date",
        "[0-9]",
        r"(?<![\w./-])(?P<span>[0-9]{1,4}([./-])[0-9]{1,2}\2[0-9]{2,4})(?![./-]?\w)",
    ),
    _SpanFinder(
        "address",
        "[0-9]",
        rf"(?<![\w.-])(?P<span>[0-9]{{1,5}}(?: {_NAME_PATTERN}){{2,4}})\b",
    ),
    _SpanFinder(
        "credential", "[=:]", r"""[=:] ?["']?(?P<span>[\w+!$%&*#-][\w+/!$%&*#-]{5,})"""
    ),
    _SpanFinder(
        "person",
        "",
        rf"(?<!\w)(?=(?P<span>({_NAME_PATTERN}) (?!\2\b){_NAME_PATTERN})\b)",
    ),
)

BASE_KINDS = tuple(finder.kind for finder in _BASE_FINDERS)
KINDS = tuple(dict.fromkeys(finder.kind for finder in _BASE_FINDERS + _OTHER_FINDERS))


def find_candidate_spans(text: Column | str) -> Column:
    """Return an array of candidate spans, sorted in ``KINDS`` order, then by ``start``. Offsets are in code points."""
    arrow_type = pa.list_(
        pa.struct({name: _ARROW_TYPES[dtype] for name, dtype in _SPAN_FIELDS.items()})
    )
    fields_ddl = ", ".join(f"`{name}`: {dtype}" for name, dtype in _SPAN_FIELDS.items())

    def extract_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_candidates(text) for text in texts.to_pylist()], arrow_type
        )

    return make_text_udf(extract_spans, f"array<struct<{fields_ddl}>>")(text)


def _find_candidates(text: str) -> list[tuple]:
    triggers = {finder.trigger for finder in _BASE_FINDERS + _OTHER_FINDERS}
    matched_triggers = {trigger for trigger in triggers if re.search(trigger, text)}

    def iter_spans(finders: tuple[_SpanFinder, ...]) -> Iterator[tuple]:
        for finder in finders:
            for match in (
                re.finditer(finder.pattern, text)
                if finder.trigger in matched_triggers
                else ()
            ):
                if span_text := match["span"]:
                    start, end = match.span("span")
                    context = (
                        text[max(start - _CONTEXT_CHARS, 0) : start],
                        text[end : end + _CONTEXT_CHARS],
                    )
                    yield finder.kind, start, end, span_text, *context, finder.check(
                        span_text
                    )

    base_spans = [(*span, True) for span in iter_spans(_BASE_FINDERS) if span[-1]]
    base_mask = bytearray(len(text))
    for _, start, end, *_ in base_spans:
        base_mask[start:end] = b"\1" * (end - start)
    other_spans = [
        (*span, False)
        for span in iter_spans(_OTHER_FINDERS)
        if 1 not in base_mask[span[1] : span[2]]
    ]
    return sorted(
        base_spans + other_spans, key=lambda span: (KINDS.index(span[0]), span[1])
    )
