"""Detect and redact credentials using only built-in expressions, without a shuffle.

Three regexes match well-known formats. In addition, a sliding window scans every long run of a character class. The
run is reported if any window's Shannon entropy is too high for natural language and no allow-list pattern matches it.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column, prevent_inlining
from tallyworks.llm.tasks import spread


class SecretRule(NamedTuple):
    """A regex rule: capture ``group`` of ``pattern`` is a secret if it has at least ``min_length`` characters.

    The group must end where the match ends.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """A run of ``alphabet`` is a secret if ``window`` consecutive characters reach ``min_entropy`` bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# Each threshold is slightly below the typical entropy of a random window of that class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass("entropy_base36", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_base36_lower", string.ascii_lowercase + string.digits, 20, 3.5
    ),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.6
    ),
)
# High-entropy false positives: words, numbers, slugs and paths, UUIDs, integrity hashes, alphabets, placeholders.
ALLOW_LIST = (
    "^[^0-9]+$",
    "^[0-9]+$",
    "^(?=.*[/_-])(?!.*([A-Za-z][0-9]|[0-9][A-Za-z]))",
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "^sha(1|256|384|512)-",
    "(?i)abcdefghij|0123456789",
    "(?i)example|placeholder|changeme|xxxxxx",
)

_UTF32_BYTES = 4
_UTF32_BOM = b"\x00\x00\xfe\xff"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; a lambda would otherwise re-evaluate it for every element."""
    return F.transform(F.array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of non-negative integers in O(log n) passes, doubling the stride each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(initial) + 1))),
            initial,
            scan_step,
        )

    return _let(values, scan)


def _find_match_spans(
    text: Column,
    rule: SecretRule,
    rank: int,
    is_secret: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return spans for the leftmost non-overlapping matches of ``rule`` whose captured value satisfies ``is_secret``.

    A span covers the captured value, or the full match if ``whole_matches`` is set. Spark's functions do not expose
    match offsets, so they are derived from the cumulative lengths of the matches and the gaps between them.
    """

    def build_spans(values: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
        gaps = F.split(text, rule.pattern)
        segment_lengths = F.zip_with(
            matches, gaps, lambda match, gap: F.length(gap) + F.length(match)
        )
        secrets = F.zip_with(
            values, matches if whole_matches else values, keep_if_secret
        )
        spans = F.zip_with(
            secrets, _prefix_scan(segment_lengths, operator.add), make_span
        )
        return F.when(F.exists(values, is_secret), F.array_compact(spans)).otherwise(
            F.array()
        )

    def keep_if_secret(value: Column, span_text: Column) -> Column:
        return F.when(is_secret(value), span_text)

    def make_span(span_text: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(span_text),
            "rank": F.lit(rank),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        span = F.struct(*(field.alias(name) for name, field in fields.items()))
        return F.when(span_text.isNotNull(), span)

    return _let(
        F.regexp_extract_all(text, F.lit(rule.pattern), rule.group), build_spans
    )


def max_window_entropy(candidate: ColumnOrName, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window entropy in bits per character, or null for a string shorter than ``window``.

    A window's entropy is ``log2(window) - sum(c * log2(c)) / window`` over its character counts ``c``. The sum is
    updated incrementally, as each step changes only the terms for the outgoing and incoming characters.
    """
    weights = [
        count * math.log2(count) if count else 0.0 for count in range(window + 1)
    ]
    weight_deltas = F.lit(
        [after - before for before, after in zip(weights, weights[1:])]
    )

    def make_state(counts: Column, weight: Column, min_weight: Column) -> Column:
        return F.struct(
            counts.alias("counts"), weight.alias("weight"), min_weight.alias("least")
        )

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        removed_weight = F.when(
            outgoing >= 0, weight_deltas[counts[outgoing] - 1]
        ).otherwise(0.0)
        weight = (
            state["weight"]
            - removed_weight
            + weight_deltas[counts[incoming] - (incoming == outgoing).cast("int")]
        )
        return make_state(
            F.transform(
                counts,
                lambda n, code: n
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            ),
            weight,
            F.when(step["full"], F.least(state["least"], weight)),
        )

    def build_steps(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: F.struct(
                code.alias("enters"),
                F.ifnull(F.get(codes, i - window), F.lit(-1)).alias("leaves"),
                (i >= window - 1).alias("full"),
            ),
        )

    candidate = as_column(candidate)
    codes = F.transform(
        F.split(candidate, ""),
        lambda character: F.instr(F.lit(alphabet), character) - 1,
    )
    initial_state = make_state(
        F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(None).cast("double")
    )
    min_weight = F.aggregate(_let(codes, build_steps), initial_state, slide_window)[
        "least"
    ]
    return F.when(
        F.length(candidate) >= window, math.log2(window) - min_weight / window
    )


def _rule_spans(
    text: Column, rule: SecretRule, rank: int, whole_matches: bool
) -> Column:
    return _find_match_spans(
        text,
        rule,
        rank,
        lambda value: F.length(value) >= rule.min_length,
        whole_matches,
    )


def _entropy_spans(
    text: Column, char_class: CharacterClass, rank: int, allow_list: Sequence[str]
) -> Column:
    def is_secret(candidate: Column) -> Column:
        allowed = (
            candidate.rlike("|".join(f"(?:{entry})" for entry in allow_list))
            if allow_list
            else F.lit(False)
        )
        return ~allowed & (
            max_window_entropy(candidate, char_class.alphabet, char_class.window)
            >= char_class.min_entropy
        )

    char_pattern = f"[{re.escape(char_class.alphabet)}]"
    return _find_match_spans(
        text,
        SecretRule(
            char_class.kind,
            f"(?<!{char_pattern}){char_pattern}{{{char_class.window},}}",
        ),
        rank,
        is_secret,
    )


def secret_spans(
    text: ColumnOrName,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Find the secrets in a text as ``(kind, start, end)`` spans, with zero-based, end-exclusive code point offsets.

    Spans are sorted by start, then by the order of the rules and classes. Rule spans are always kept, even if they
    overlap. An entropy span is dropped if an earlier span covers it or an ``allow_list`` pattern matches within it.
    A rule span covers only the secret, or with ``whole_matches`` the full regex match, including the keyword.
    A null or empty text has no spans. Runtime is roughly linear in the text length.
    """
    text = F.ifnull(as_column(text), F.lit(""))
    span_arrays = [
        _rule_spans(text, rule, rank, whole_matches) for rank, rule in enumerate(rules)
    ]
    span_arrays += [
        _entropy_spans(text, char_class, rank, allow_list)
        for rank, char_class in enumerate(classes, len(rules))
    ]

    def drop_covered_spans(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["rank"] < len(rules)) | (span["end"] > max_ends[i]),
        )

    filtered_spans = _let(
        F.sort_array(F.concat(*span_arrays)),
        lambda spans: _let(
            _running_max_end(spans),
            lambda max_ends: drop_covered_spans(spans, max_ends),
        ),
    )
    return F.transform(
        filtered_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0)


def redact_spans(text: ColumnOrName, spans: Column, replacement: str) -> Column:
    """Replace ``spans`` in ``text`` with ``replacement``, merging overlaps. The spans must be sorted by start."""
    text = as_column(text)

    def replace_spans(
        sorted_spans: Column, max_ends: Column, utf32_text: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = F.substring(
                utf32_text, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), part), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            gap = slice_text(max_ends[i], span["start"])
            return F.when(
                span["start"] >= max_ends[i], F.concat(gap, F.lit(replacement))
            )

        return F.concat(
            F.array_join(F.transform(sorted_spans, redact_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    def redact_if_needed(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so a substring can be extracted without scanning the text from its start.
        redacted = _let(
            _running_max_end(sorted_spans),
            lambda max_ends: _let(
                F.encode(text, "UTF-32"),
                lambda utf32_text: replace_spans(sorted_spans, max_ends, utf32_text),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    return _let(spans, redact_if_needed)


def scan_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST, whole_matches: bool = False
) -> DataFrame:
    """Scan each row's full ``text`` and return ``doc_id`` with the ``spans`` found by ``secret_spans``.

    Returns one row per input row, including rows with null or duplicate ids; empty input gives empty output. Other
    columns are ignored.
    """
    spans = secret_spans("text", allow_list=allow_list, whole_matches=whole_matches)
    return spread(docs).select("doc_id", prevent_inlining(spans).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    replacement: str = "[REDACTED]",
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Redact the secrets in the ``text`` column of ``docs``, preserving all rows, null texts and other columns."""
    return spread(docs).withColumn(
        "text",
        redact_spans("text", secret_spans("text", allow_list=allow_list), replacement),
    )
