"""Generate candidate PII spans from text and extract numeric features for each.

Everything is a Spark SQL expression. The patterns use possessive quantifiers and never restart
inside a run that has already failed, so they take linear time and constant stack on any input.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat_ws,
    flatten,
    forall,
    get,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from wordgrove.llm.expressions import bind, prefix_scan

CONTEXT_CHARS = 40


class CandidateGenerator(NamedTuple):
    """A regex for one kind of span, applied only to text containing the character class ``needs``.

    If the ``is_certain`` validator is set, spans that pass it are PII and the rest are dropped.
    Otherwise spans go to the classifier, which uses ``cues`` as context keywords for the kind.
    """

    kind: str
    pattern: str
    needs: str | None = None
    is_certain: Callable[[Column], Column] | None = None
    cues: str | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        return when(i % 2 == 0, digit).otherwise(
            digit * 2 - (digit > 4).cast("int") * 9
        )

    reversed_digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    return (
        aggregate(transform(reversed_digits, weight_digit), lit(0), operator.add) % 10
        == 0
    )


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(16, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


_DIGIT = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_BRACKETED = r" ?[(\[]{}[)\]] ?"
_DATE = r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b"
_CAPITALIZED = r"\p{Lu}\p{Ll}++"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_certain=lambda _: lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _DIGIT, _is_ip_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _DIGIT, _is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _DIGIT, _is_phone),
    CandidateGenerator(
        "mailbox",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_BRACKETED.format('at')}[a-z0-9-]++"
        rf"(?:(?:\.|{_BRACKETED.format('dot')})[a-z0-9-]++)++",
        needs=r"[(\[]",
        cues="mail|email|contact|write",
    ),
    CandidateGenerator(
        "host",
        r"(?i)(?<![\w:])[0-9a-f]{1,4}+(?:::?[0-9a-f]{1,4}+){2,7}+(?![\w:])",
        _DIGIT,
        cues="ip|ipv6|host|address|mac|client",
    ),
    CandidateGenerator(
        "account",
        r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
        r"|\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        _DIGIT,
        cues="card|visa|mastercard|amex|account|iban|konto|karte|carte|compte|tarjeta|cuenta",
    ),
    CandidateGenerator(
        "telephone",
        r"(?<![0-9(])\(?[0-9](?:(?:\) ?|[ ./-])?[0-9]){6,11}(?![0-9])",
        _DIGIT,
        cues="phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    ),
    CandidateGenerator(
        "identity",
        r"\b(?:[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}|[A-Z]{1,2}[0-9]{6,9}[A-Z]?)\b",
        _DIGIT,
        cues="ssn|social security|passport|taxpayer|ausweis|passeport|pasaporte|dni",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}",
        _DIGIT,
        cues="token|key|secret|password|passwd|bearer|credential",
    ),
    CandidateGenerator(
        "birthdate",
        _DATE,
        _DIGIT,
        cues="born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
    CandidateGenerator(
        "person",
        rf"{_CAPITALIZED}(?: {_CAPITALIZED}){{1,2}}+",
        cues=r"mr|mrs|ms|dr|prof|name|patient|signed|regards|nom|nombre",
    ),
)
KINDS = [generator.kind for generator in GENERATORS]
VALIDATED_KINDS = [generator.kind for generator in GENERATORS if generator.is_certain]

# Preceding keywords and trailing units that indicate a value is not PII.
NON_PII_CUES = (
    "order|invoice|isbn|ean|serial|tracking|ticket|part|sku|version|build|commit|checksum|hash|sha"
    "|md5|published|released|total|price|population|timestamp|pages"
)
UNITS = "%|€|km|kg|ms|bytes|usd|eur|dollars|euros|people|items|views"


def candidates(text: Column) -> Column:
    """Return all candidate spans in a non-null text, ordered by generator and then by start.

    Each has the generator's index as ``kind``, its ``value``, ``start`` and ``end`` in code
    points, its byte offsets as ``bytes``, and the context ``before`` and ``after`` it.
    """
    prefilters = sorted({generator.needs for generator in GENERATORS} - {None})

    def find_matches(generator: CandidateGenerator, flags: Column) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = split(text, generator.pattern, -1).alias("gaps")
            return when(size(values) > 0, struct(values.alias("values"), gaps))

        matches = bind(regexp_extract_all(text, lit(generator.pattern), 0), with_gaps)
        return (
            when(flags[prefilters.index(generator.needs)], matches)
            if generator.needs
            else matches
        )

    prefilter_flags = array(*map(text.rlike, prefilters))
    by_generator = bind(
        prefilter_flags,
        lambda flags: array(*(find_matches(g, flags) for g in GENERATORS)),
    )
    candidates_by_kind = transform(
        by_generator,
        lambda m, kind: when(m.isNotNull(), _matches_to_candidates(m, kind)),
    )
    return flatten(array_compact(candidates_by_kind))


def validate_candidate(candidate: Column) -> Column:
    """Return whether a candidate passes its kind's validator, or null if the kind has none."""
    return _dispatch_by_kind(
        candidate, lambda g: g.is_certain and g.is_certain(candidate.value)
    )


def features(candidate: Column) -> Column:
    """Return the candidate's kind, format and context features as an array of doubles."""
    value = candidate.value
    before = candidate.before
    after = candidate.after

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"
        )

    classifier_kinds = (kind for kind, g in enumerate(GENERATORS) if not g.is_certain)
    feature_cols = [
        *(candidate.kind == kind for kind in classifier_kinds),
        length(value),
        count_matches("[0-9]"),
        count_matches(r"\p{L}"),
        count_matches(r"\p{Lu}"),
        count_matches("[0-9]+"),
        count_matches("[./]"),
        value.rlike(_DATE),
        value.rlike(r"^[0-9]{3}-[0-9]{2}-"),
        value.rlike(r"(?i)^[0-9a-f-]++\z"),
        (length(value) < 40) & _passes_luhn(value),
        before.rlike(r"(?:[\p{L}\p{N}_#]|[0-9][.,/-])\z"),
        after.rlike(r"^(?:[\p{L}\p{N}_]|[.,/-][0-9])"),
        before.rlike(r"[0-9] \z") | after.rlike(r"^ [0-9]"),
        after.rlike(rf"(?i)^ ?(?:{UNITS})(?!\p{{L}})"),
        _dispatch_by_kind(candidate, lambda g: g.cues and is_preceded_by(g.cues)),
        is_preceded_by(NON_PII_CUES),
    ]
    return array(*(feature.cast("double") for feature in feature_cols))


def _dispatch_by_kind(
    candidate: Column, build_expr: Callable[[CandidateGenerator], Column | None]
) -> Column:
    exprs = enumerate(map(build_expr, GENERATORS))
    return coalesce(
        *(
            when(candidate.kind == kind, expr)
            for kind, expr in exprs
            if expr is not None
        )
    )


def _matches_to_candidates(matches: Column, kind: Column) -> Column:
    """Convert a pattern's matches and the gaps between them into candidates."""
    values, gaps = matches["values"], matches.gaps

    def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        deltas = transform(
            values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
        )
        return prefix_scan(deltas, operator.add)

    def build_candidate(ends: Column, value: Column, i: Column) -> Column:
        end, byte_end = ends.chars[i], ends.bytes[i]
        byte_start = byte_end - octet_length(value)
        before = concat_ws("", get(gaps, i - 1), get(values, i - 1), gaps[i])
        after = concat_ws("", gaps[i + 1], get(values, i + 1))
        return struct(
            kind.alias("kind"),
            (end - length(value)).alias("start"),
            end.alias("end"),
            struct(byte_start.alias("start"), byte_end.alias("end")).alias("bytes"),
            value.alias("value"),
            right(before, lit(CONTEXT_CHARS)).alias("before"),
            left(after, lit(CONTEXT_CHARS)).alias("after"),
        )

    end_offsets = struct(
        compute_end_offsets(length).alias("chars"),
        compute_end_offsets(octet_length).alias("bytes"),
    )
    return bind(
        end_offsets,
        lambda ends: transform(
            values, lambda value, i: build_candidate(ends, value, i)
        ),
    )
