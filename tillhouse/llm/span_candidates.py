"""Spark SQL expressions that extract candidate PII spans, with format and context features, from a `text` column.

The regexes use possessive quantifiers and only match from the start of a run of their characters. They match the same
text as their backtracking equivalents, but in linear time and without a stack overflow on one very long run.
"""

from dataclasses import dataclass

from tillhouse.llm.arrays import let, running
from tillhouse.llm.boosting import MAX_FEATURE_VALUE

KINDS = ("email", "ip", "card", "phone")

_MIN_SPAN_LENGTH = 28
_SHORTEST_SPAN = len("a@b.c")

# Context keywords that often precede each kind of PII, and those that precede non-PII numbers.
_CONTEXT_PATTERNS = {
    "email": "mail|contact|write|reach|correo|courriel",
    "ip": r"\bip|address|host|client|login",
    "card": r"card|visa|amex|\bpay|karte|carte|tarjeta",
    "phone": r"phone|\btel|\btél|call|mobil|\bfax|\bcell|\bruf|llam|appel",
}
_NON_PII_CONTEXT_PATTERN = r"order|invoice|isbn|\bref|serial|track|version|\bid\b|total|price|date|time|year|\bmac\b|\bean\b"

_DIGIT_COUNT_SQL = "regexp_count(value, '[0-9]')"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IS_IPV4_SQL = rf"value RLIKE r'^(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$'"
_HAS_DIGIT_SQL = "text RLIKE '[0-9]'"


def luhn_remainder_sql(value: str) -> str:
    """Build SQL for the Luhn checksum of a string's digits, which is 0 if they pass the check."""
    digits = f"reverse(regexp_extract_all({value}, '[0-9]', 0))"
    terms = f"transform({digits}, (digit, place) -> int(digit) * (1 + place % 2))"
    return f"aggregate({terms}, 0, (total, term) -> (total + IF(term > 9, term - 9, term)) % 10)"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates the leftmost non-overlapping matches of a pattern in texts that pass the cheap prefilter `worth_it`.

    A match whose `value` satisfies the `certain` predicate is a *base* span: it is PII regardless of model output.
    """

    kind: str
    pattern: str
    worth_it: str
    certain: str = "false"


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
        certain="true",
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _HAS_DIGIT_SQL,
        certain=_IS_IPV4_SQL,
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[\x20-]?+[0-9])++",
        _HAS_DIGIT_SQL,
        certain=f"{_DIGIT_COUNT_SQL} BETWEEN 16 AND 19 AND {luhn_remainder_sql('value')} = 0",
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "contains(text, '+')",
        certain=f"{_DIGIT_COUNT_SQL} BETWEEN 8 AND 15",
    ),
    # Internationalized email addresses, and obfuscated ones such as name [at] host [dot] org.
    CandidateGenerator(
        "email",
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
        "contains(text, '@')",
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+",
        "contains(text, '[') OR contains(text, '(')",
    ),
    # IPv6 addresses and any other colon-separated hexadecimal digits.
    CandidateGenerator(
        "ip",
        r"(?<![\p{XDigit}:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}+",
        "contains(text, ':')",
    ),
    # Card numbers in standard digit groups, even next to other numbers or with a mistyped digit.
    CandidateGenerator(
        "card",
        r"\d{4}(?<!\d{5})(?:(?:[ .-]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})(?!\d)",
        _HAS_DIGIT_SQL,
    ),
    # Phone numbers without a country code.
    CandidateGenerator(
        "phone",
        r"[0-9(](?<![0-9].)[0-9]{1,5}\)?(?:[ ./-]?[0-9]{2,8}){1,4}(?![0-9])",
        _HAS_DIGIT_SQL,
    ),
)

_FEATURES = {
    "kind": "kind",
    "generator": "generator",
    "length": "length(value)",
    "digits": _DIGIT_COUNT_SQL,
    "letters": r"regexp_count(value, r'\p{L}')",
    "spaces": "regexp_count(value, ' ')",
    "dashes": "regexp_count(value, '-')",
    "dots": "regexp_count(value, '(?i)[.]|dot')",
    "colons": "regexp_count(value, ':')",
    "brackets": "regexp_count(value, '[(]')",
    "double_colon": "contains(value, '::')",
    "first_group": "length(regexp_extract(value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(value), '[0-9]+', 0))",
    "leading_zero": "startswith(value, '0')",
    "passes_luhn": f"{_DIGIT_COUNT_SQL} BETWEEN 13 AND 19 AND {luhn_remainder_sql('value')} = 0",
    "glued_before": r"before RLIKE r'(?:[\p{L}\p{N}_/#$]|[0-9][ .,:-])\z'",
    "glued_after": r"after RLIKE r'^(?:[\p{L}\p{N}_/]|[.,:-][0-9])'",
    "own_cue": f"""array({", ".join(f"lower(before) RLIKE r'{_CONTEXT_PATTERNS[kind]}'" for kind in KINDS)})[kind]""",
    "other_cue": f"lower(before) RLIKE r'{_NON_PII_CONTEXT_PATTERN}'",
}


def candidates_sql() -> str:
    """Build SQL for an array of all candidate spans, which may overlap.

    Each span has `start`, `end`, `kind` (an index into `KINDS`), `base` and `features`.
    """
    candidates = f"concat({', '.join(_generator_matches_sql(index, generator) for index, generator in enumerate(CANDIDATE_GENERATORS))})"
    features = f"array({', '.join(f'least(int({value}), {MAX_FEATURE_VALUE})' for value in _FEATURES.values())})"
    features = let(
        {
            field: f"span.{field}"
            for field in ("kind", "generator", "value", "before", "after")
        },
        features,
    )
    filtered_candidates = (
        f"filter({candidates}, span -> span.end - span.start >= {_SHORTEST_SPAN})"
    )
    fields = ", ".join(
        f"span.{field} AS {field}" for field in ("start", "end", "kind", "base")
    )
    return f"transform({filtered_candidates}, span -> struct({fields}, {features} AS features))"


def _generator_matches_sql(generator_index: int, generator: CandidateGenerator) -> str:
    """Build SQL for the spans matched by one generator.

    Spark doesn't return match offsets, so they are computed as a running total of match and gap lengths.
    """
    pattern = f"r'{generator.pattern}'"
    span = f"""struct(
        ends[i] - length(value) AS start, ends[i] AS end, {KINDS.index(generator.kind)} AS kind,
        {generator_index} AS generator, {generator.certain} AS base, value AS value,
        right(gaps[i], {_MIN_SPAN_LENGTH}) AS before, left(gaps[i + 1], {_MIN_SPAN_LENGTH}) AS after)"""
    end_offsets = running(
        "transform(found, (value, i) -> length(gaps[i]) + length(value))", "a + b"
    )
    spans = let(
        {"gaps": f"split(text, {pattern})", "ends": end_offsets},
        f"transform(found, (value, i) -> {span})",
    )
    matches = (
        f"IF({generator.worth_it}, regexp_extract_all(text, {pattern}, 0), array())"
    )
    return let({"found": matches}, f"IF(size(found) = 0, array(), {spans})")
