"""Candidate span generation and feature extraction for PII detection.

Each pattern scans the full text independently, so spans may overlap. The patterns are possessive
and anchored at the start of a run, which keeps matching time linear and stack depth constant.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendtrail.llm.boosting import FEATURE_LEVELS
from spendtrail.llm.columns import extract_all_matches, let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone")


class CandidatePattern(NamedTuple):
    """A regex for one PII kind. ``sign`` names the prefilter a text must match to be searched."""

    kind: str
    sign: str
    pattern: str


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL_CHAR = "[A-Za-z0-9-]"
# Prefilters. Every email has an @, a bracketed "at", or " at " before a label and any form of dot.
_SIGNS = {
    "digit": "[0-9]",
    "address": rf"(?i)[@\[({{< ](?:(?<=@)|(?<! )at|at {_DOMAIN_LABEL_CHAR}++(?:\.{_DOMAIN_LABEL_CHAR}| ?[\[({{< ]dot))",
}

# Standard formats. Matches are treated as PII if they pass `is_valid`.
STRICT_PATTERNS = (
    CandidatePattern(
        "email",
        "address",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_DOMAIN_LABEL_CHAR}++(?:\.{_DOMAIN_LABEL_CHAR}++)++",
    ),
    CandidatePattern("ip", "digit", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    CandidatePattern("card", "digit", r"[0-9](?:[ -]?[0-9]){13,}+"),
    CandidatePattern("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]"),
)
# Obfuscated, national and unseparated formats. The model filters out the many false positives.
LOOSE_PATTERNS = (
    CandidatePattern(
        "email",
        "address",
        rf"(?i)(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++(?: ?[\[({{<]at[\])}}>] ?| ?@ ?| at ){_DOMAIN_LABEL_CHAR}++"
        rf"(?:(?:\.| ?[\[({{<]dot[\])}}>] ?| dot ){_DOMAIN_LABEL_CHAR}++)++",
    ),
    CandidatePattern(
        "ip",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]{0,2}(?:(?:\.|[\[(]\.[\])]| dot )[0-9]{1,3}){3}(?![0-9])",
    ),
    CandidatePattern(
        "ip", "digit", r"(?i)[2f](?<![\w:].)[0-9a-f]{3}(?::[0-9a-f]{0,4}){2,7}(?![\w:])"
    ),
    CandidatePattern(
        "card",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]{3}(?:[0-9]{9,15}|(?:[ ./_-]{1,3}[0-9]{4,6}){2,3})(?![0-9])",
    ),
    CandidatePattern(
        "phone",
        "digit",
        r"(?=[+(0-9])(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])"
        r"[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidatePattern(
        "phone", "digit", r"[+(0-9](?<![0-9].)(?:(?:[ ./-]|\) ?| ?\()?[0-9]){6,}+"
    ),
)

_CONTEXT_CHARS = 32
# Context keywords for each PII kind, in English, German, French and Spanish.
_PII_KEYWORDS = {
    "email": "e?-?mail|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|ipv[46]|host|server|client|address|adresse|login",
    "card": "card|visa|mastercard|amex|credit|debit|(?:kredit)?karte|carte|tarjeta",
    "phone": "tel|(?:tele)?phone|call|mobile?|cell|fax|telefon|téléphone|teléfono|whatsapp",
}
# Context keywords that indicate non-personal numbers, such as order or product IDs.
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|ean|sku|serial|ref|tracking|version|build|part|item|id|total|section"
    "|rechnung|bestellung|facture|commande|factura|pedido"
)
_CHAR_COUNT_PATTERNS = ("[0-9]", "[A-Za-z]", " ", r"\.", "-", "/", ":", r"[\[({<]")
_FORMAT_PATTERNS = (
    r"^\+",
    r"^\(?0",
    "^[2-6]",
    "@|::",
    r"(?i)\bdot\b",
    r"(?i)\W(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$",
    r"^(?:(?:19|20)\d\d([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2(?:19|20)\d\d)\b",
    r"^\d{1,3}(?:[ .]\d{3})++$",
)


def kind_index(kind: Column) -> Column:
    """Return the 1-based index of ``kind`` in ``PII_KINDS``."""
    return F.array_position(F.lit(list(PII_KINDS)), kind).cast("int")


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters."""
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10 (0 if valid), or null unless there are 1 to 19 digits."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.when(
        F.length(digits).between(1, 19), F.aggregate(terms, F.lit(0), _add) % 10
    )


def _add(one: Column, other: Column) -> Column:
    return one + other


def _has_valid_octets(value: Column) -> Column:
    return ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


def is_valid(candidate: Column) -> Column:
    """Check whether a strict match passes the validation rule for its kind."""
    kind = candidate["kind"]
    digits = extract_digits(candidate["value"])
    return (
        F.when(kind == "ip", _has_valid_octets(candidate["value"]))
        .when(
            kind == "card",
            F.length(digits).between(14, 19) & (luhn_remainder(digits) == 0),
        )
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _locate_matches(scan: Column) -> Column:
    """Convert regex matches to candidate spans with offsets and surrounding context.

    Spark does not report match positions, so they are cumulative sums of gap and match lengths.
    """
    values, gaps = scan["values"], scan["gaps"]

    def build_candidate(end: Column, i: Column) -> Column:
        left_context = F.concat_ws(
            "", F.get(gaps, i - 1), F.get(values, i - 1), gaps[i]
        )
        right_context = F.concat_ws("", gaps[i + 1], F.get(values, i + 1))
        return F.struct(
            scan["kind"].alias("kind"),
            scan["is_strict"].alias("is_strict"),
            (end - F.length(values[i])).alias("start"),
            end.alias("end"),
            values[i].alias("value"),
            F.substring(left_context, -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
            F.substring(right_context, 1, _CONTEXT_CHARS).alias("after"),
        )

    segment_lengths = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    return F.transform(prefix_scan(segment_lengths, _add), build_candidate)


def find_candidate_spans(
    text: Column,
    patterns: Sequence[CandidatePattern] = STRICT_PATTERNS + LOOSE_PATTERNS,
) -> Column:
    """Return an array of ``(kind, is_strict, start, end, value, before, after)`` candidates.

    Offsets are in code points.
    """

    def scan_patterns(prefilter_flags: Column) -> Column:
        def scan_pattern(spec: CandidatePattern) -> Column:
            result = F.struct(
                F.lit(spec.kind).alias("kind"),
                F.lit(spec in STRICT_PATTERNS).alias("is_strict"),
                F.lit(spec.pattern).alias("pattern"),
                extract_all_matches(text, spec.pattern).alias("values"),
            )
            return F.when(prefilter_flags[spec.sign], result)

        return F.array(*map(scan_pattern, patterns))

    prefilter_flags = F.struct(
        *(text.rlike(pattern).alias(name) for name, pattern in _SIGNS.items())
    )
    nonempty_scans = F.filter(
        let(prefilter_flags, scan_patterns),
        lambda scan: F.array_size(scan["values"]) > 0,
    )
    scans_with_gaps = F.transform(
        nonempty_scans,
        lambda scan: scan.withField("gaps", F.split(text, scan["pattern"])),
    )
    return F.flatten(F.transform(scans_with_gaps, _locate_matches))


def features(candidate: Column) -> Column:
    """Build a candidate's feature vector from its kind, format and surrounding context."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iu)\b(?:{keywords})\b")

    feature_cols = [
        kind_index(kind),
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in _CHAR_COUNT_PATTERNS),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
        luhn_remainder(extract_digits(value)).eqNullSafe(0),
        _has_valid_octets(value),
        before.rlike(r"[\w+#/=]\z"),
        after.rlike(r"^\w"),
        before.rlike(r"[0-9)][ .,/-]\z"),
        after.rlike("^[.,:/-][0-9]"),
        after.rlike("^ [0-9]"),
        F.coalesce(
            *(
                F.when(kind == name, is_preceded_by(keywords))
                for name, keywords in _PII_KEYWORDS.items()
            )
        ),
        is_preceded_by(_NON_PII_KEYWORDS),
    ]
    levels = F.array(*(feature.cast("int") for feature in feature_cols))
    return F.transform(levels, lambda level: F.least(level, F.lit(FEATURE_LEVELS - 1)))
