"""PII detection: regexes find candidate spans, validators confirm them, and context words adjust their scores.

All logic uses built-in, row-level Spark expressions, so there is no shuffle and no Python UDF. The patterns are
possessive and don't restart inside a failed run, which keeps matching linear on adversarial input.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.llm.corpus import pack_columns, unpack_columns, text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.3, 0.2
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sample",
    "dummy",
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0)


def passes_luhn(value: Column) -> Column:
    """Validate a payment card checksum: from the right, every second digit counts as the digit sum of its double."""

    def luhn_term(digit: Column, idx: Column) -> Column:
        product = digit.cast("long") * (1 + idx % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.reverse(_extract_digits(value)), luhn_term)
    return F.aggregate(terms, F.lit(0).cast("long"), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN checksum: move the first four characters to the end, map A-Z to 10-35, and check mod 97 is 1."""

    def update_remainder(acc: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (acc * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _is_card(value: Column) -> Column:
    return F.size(_extract_digits(value)).between(14, 19) & passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.size(_extract_digits(value)).between(10, 15)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """A detector for one kind of PII: the leftmost non-overlapping matches of a Java regex that pass `is_valid`.

    A match starts at `score`, gains `SUPPORT` if one of the `context` words is nearby, and loses `DOUBT` if one of the
    `NEGATIVE_CONTEXT_WORDS` is. Texts containing none of the `needs` characters can't match and are skipped.
    """

    kind: str
    pattern: str
    needs: str
    score: float
    context: tuple[str, ...]
    is_valid: Callable[[Column], Column] = F.isnotnull


_DIGITS = "0123456789"
_PHONE_CONTEXT_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "call", "fax")
# These score high enough to be reported in any context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.9,
        ("email", "mail", "contact", "write"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _DIGITS,
        0.7,
        ("ip", "address", "host", "client"),
        _is_ip,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        _DIGITS,
        0.8,
        ("card", "credit", "debit", "payment"),
        _is_card,
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.7, _PHONE_CONTEXT_WORDS, _is_phone
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)(?!\w)",
        _DIGITS,
        0.8,
        ("iban", "account", "bank", "transfer"),
        passes_mod_97,
    ),
    # These two are prone to false positives, so they are only reported when a context word is nearby.
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "-",
        0.3,
        ("ssn", "social security"),
        _is_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        _DIGITS,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply `fn` to `value`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it on each reference."""
    return F.transform(F.array(value), lambda x: fn(x))[0]


def _prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute running sums or maxima of non-negative values in O(n log n) by doubling the stride.

    Appending one result at a time would copy the array n times.
    """
    strides = F.transform(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")),
        lambda step: F.pow(2, step),
    )

    def scan_step(acc: Column, stride: Column) -> Column:
        offset = stride.cast("int")
        return F.transform(
            acc,
            lambda x, idx: combine(x, F.coalesce(F.get(acc, idx - offset), F.lit(0))),
        )

    return F.aggregate(strides, values, scan_step)


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    return context.rlike(rf"(?i)\b(?:{'|'.join(words) or '(?!)'})\b").cast("int")


def _find_valid_matches(text: Column, recognizer: Recognizer, order: int) -> Column:
    """Return a recognizer's valid matches as (start, order, end, kind, score) structs.

    The text is split into matches and the gaps around them. Offsets come from their lengths, and context from the gaps.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, idx: Column) -> Column:
            context_size = F.lit(CONTEXT_CHARACTERS)
            context = F.concat_ws(
                " ",
                F.right(gaps[idx], context_size),
                F.left(gaps[idx + 1], context_size),
            )
            score_delta = SUPPORT * _contains_any_word(
                context, recognizer.context
            ) - DOUBT * _contains_any_word(context, NEGATIVE_CONTEXT_WORDS)
            span = F.struct(
                (end - F.length(matches[idx])).alias("start"),
                F.lit(order).alias("order"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.round(F.least(recognizer.score + score_delta, F.lit(1.0)), 2).alias(
                    "score"
                ),
            )
            return F.when(recognizer.is_valid(matches[idx]), span)

        offset_deltas = F.transform(
            matches, lambda match, idx: F.length(gaps[idx]) + F.length(match)
        )
        return F.array_compact(
            F.transform(
                _evaluate_once(
                    offset_deltas, lambda deltas: _prefix_scan(operator.add, deltas)
                ),
                build_span,
            )
        )

    def build_spans_if_matched(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            _evaluate_once(
                F.split(text, recognizer.pattern),
                lambda gaps: build_spans(matches, gaps),
            ),
        )

    may_match = F.exists(
        F.lit(list(recognizer.needs)), lambda character: F.contains(text, character)
    )
    spans = F.when(
        may_match,
        _evaluate_once(
            F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
            build_spans_if_matched,
        ),
    )
    return F.coalesce(spans, F.array())


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return PII spans (start, end, kind, score) in code points, end exclusive, sorted by start and then recognizer."""
    candidates = F.concat(
        *(
            _find_valid_matches(text, recognizer, order)
            for order, recognizer in enumerate(recognizers)
        )
    )
    accepted = F.sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    return F.transform(accepted, lambda span: span.dropFields("order"))


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `pii` column with the result of `pii_spans`, replacing any existing column of that name.

    Texts are searched in full regardless of length, and null and empty texts have no spans. Spans of different kinds
    may overlap. Other columns and duplicate rows are preserved, and an empty corpus produces no rows.
    """
    # Wrap the search in a generator so Spark doesn't inline it into every downstream expression that uses the result.
    spans = F.explode(F.array(pii_spans(text_or_empty(), recognizers, min_score)))
    return unpack_columns(pack_columns(docs, pii=spans), "pii")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as "[EMAIL]". Nested spans get no placeholder."""

    def redact(characters: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            # A slice would copy the whole array each time.
            repeated_start = F.array_repeat(start, end - start)
            return F.array_join(
                F.transform(
                    repeated_start,
                    lambda base, offset: F.get(characters, base + offset),
                ),
                "",
            )

        def redact_span(span: Column, idx: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, idx - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["end"] > prev_end,
                F.concat(substring(prev_end, span["start"]), placeholder),
            )

        suffix = substring(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    running_max_ends = _prefix_scan(F.greatest, spans["end"])
    redacted = _evaluate_once(
        F.split(text, ""),
        lambda characters: _evaluate_once(
            running_max_ends, lambda ends: redact(characters, ends)
        ),
    )
    return F.when(text.isNotNull() & (F.size(spans) > 0), redacted).otherwise(text)
