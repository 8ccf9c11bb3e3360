"""Detect personal data (PII) with weak supervision, using only DataFrame operations.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each or abstain.
Expectation-maximization estimates each labeler's reliability from their agreement (Dawid and
Skene, 1979; Ratner et al., "Data programming", 2016). The resulting soft labels train a logistic
regression span classifier, which also uses the span's kind and shape as features.

Candidates are extracted and classified within their document's row, so texts are never shuffled.
Both models are fitted to candidate counts grouped by profile: a combination of kind, votes and
shape. There are fewer than 250,000 profiles regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    call_function,
    coalesce,
    col,
    concat,
    count,
    element_at,
    exp,
    explode_outer,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from cupel.functions.evaluation import let
from cupel.llm.pii_kinds import KINDS, NON_PII_CUES, PiiKind, keyword_pattern
from cupel.storage import materialize

CONTEXT_CHARS = 40

# Prior reliability of a labeler, and the weight of that prior as a pseudo-count of votes.
_ASSUMED_RELIABILITY, _ASSUMED_VOTES = 0.9, 10
_L2_PENALTY = 0.01
_SHAPE_LEVELS = 8
_PLACEHOLDER_PATTERN = r"^(\S++)(?: \1)++$|([0-9Xx])(?:[ -]?\2){6}|123-?45-?678"
_CUE_GAP_PATTERN = r"\P{L}*+(?:(?i:at|is|no|number|me|on|to)\P{L}++){0,2}$"


def _vote(value: int, text: Column, pattern: str | None) -> Column:
    return when(text.rlike(pattern), value).otherwise(0) if pattern else lit(0)


def _vote_on_format(
    kind: PiiKind, span: Column, before: Column, after: Column
) -> Column:
    return when(kind.well_formed(span), 1).otherwise(-1) if kind.well_formed else lit(0)


def _vote_on_boundaries(
    kind: PiiKind, span: Column, before: Column, after: Column
) -> Column:
    return least(
        _vote(-1, before, r"[\p{L}\p{N}/]\z"), _vote(-1, after, r"^[\p{L}\p{N}/]")
    )


# Each labeler returns 1 for PII, -1 for non-PII, or 0 to abstain.
LABELERS: dict[str, Callable[[PiiKind, Column, Column, Column], Column]] = {
    "regex_form": _vote_on_format,
    "regex_filler": lambda kind, span, *_: _vote(-1, span, _PLACEHOLDER_PATTERN),
    "gazetteer_head": lambda kind, span, *_: _vote(
        1, span, kind.head and f"^{kind.head}"
    ),
    "gazetteer_tail": lambda kind, span, *_: _vote(
        1, span, kind.tail and f"{kind.tail}$"
    ),
    "gazetteer_harmless": lambda kind, span, *_: _vote(-1, span, kind.harmless),
    "context_cue": lambda kind, span, before, _: _vote(
        1, before, kind.cues + _CUE_GAP_PATTERN
    ),
    "context_other": lambda kind, span, before, _: _vote(
        -1, before, keyword_pattern(NON_PII_CUES) + _CUE_GAP_PATTERN
    ),
    "context_glued": _vote_on_boundaries,
}


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of non-negative integers in O(n log n) by stride doubling."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda value, idx: combine(value, coalesce(get(acc, idx - stride), lit(0))),
        )

    def scan(initial: Column) -> Column:
        exponents = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        return aggregate(exponents, initial, scan_step)

    return let(values, scan)


def _span_shape(span: Column) -> Column:
    """Return the span's length bucket, digit ratio bucket and whether it contains a separator."""
    length = F.length(span)
    return array(
        least(log2(length).cast("int"), lit(_SHAPE_LEVELS - 1)),
        (3 * regexp_count(span, lit("[0-9]")) / length).cast("int"),
        span.rlike(r"[^\p{L}\p{N}]").cast("int"),
    )


def _find_candidates_for_kind(kind_idx: int, kind: PiiKind, text: Column) -> Column:
    """Extract candidates of one kind, deriving offsets from the lengths of matches and gaps."""

    def build_candidate(match: Column, end: Column) -> Column:
        span = match["span"]
        context = right(match["before"], lit(CONTEXT_CHARS)), left(
            match["after"], lit(1)
        )
        return struct(
            lit(kind_idx).alias("kind"),
            (end - F.length(span)).alias("start"),
            end.alias("end"),
            (kind.well_formed(span) if kind.base else lit(False)).alias("base"),
            array(
                *(labeler(kind, span, *context) for labeler in LABELERS.values())
            ).alias("votes"),
            _span_shape(span).alias("shape"),
        )

    def locate_matches(matches: Column) -> Column:
        offset_deltas = transform(
            matches, lambda match: F.length(match["before"]) + F.length(match["span"])
        )
        return zip_with(matches, _prefix_scan(offset_deltas, add), build_candidate)

    def attach_context(spans: Column) -> Column:
        def zip_with_gaps(gaps: Column) -> Column:
            before, after = (F.slice(gaps, start, size(spans)) for start in (1, 2))
            zipped = arrays_zip(spans, before, after)
            return zipped.cast(
                "array<struct<span: string, before: string, after: string>>"
            )

        gaps = when(size(spans) > 0, split(text, kind.pattern))
        return let(gaps.otherwise(array(lit(""))), zip_with_gaps)

    return let(
        let(regexp_extract_all(text, lit(kind.pattern), 0), attach_context),
        locate_matches,
    )


def find_candidate_spans(text: Column) -> Column:
    """Return an array of all candidate spans with their votes, ordered by kind and start offset.

    Within each kind, spans are the leftmost non-overlapping matches. A null text has no spans.
    """
    text = coalesce(text, lit(""))
    return concat(
        *(
            _find_candidates_for_kind(kind_idx, kind, text)
            for kind_idx, kind in enumerate(KINDS)
        )
    )


def _feature_indices(candidate: Column) -> Column:
    """Return the active one-hot feature indices for a candidate's kind, votes and shape."""
    shape_offset = len(KINDS) + 3 * len(LABELERS)
    return concat(
        array(candidate["kind"]),
        transform(
            candidate["votes"], lambda vote, idx: len(KINDS) + 3 * idx + vote + 1
        ),
        transform(
            candidate["shape"],
            lambda bucket, idx: shape_offset + _SHAPE_LEVELS * idx + bucket,
        ),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each profile's soft label using EM.

    Two assumptions prevent label switching: labelers are better than chance, and a span with no
    positive votes is not PII.
    """
    reliabilities = np.full(votes.shape[1], _ASSUMED_RELIABILITY)
    priors = np.full(len(KINDS), 0.5)
    has_positive_vote = (votes > 0).any(axis=1)
    for _ in range(200):
        labels = has_positive_vote * _sigmoid(
            _logit(priors)[kinds] + votes @ _logit(reliabilities)
        )
        n_correct = (counts * labels) @ (votes > 0) + (counts * (1 - labels)) @ (
            votes < 0
        )
        n_correct += _ASSUMED_RELIABILITY * _ASSUMED_VOTES
        reliabilities = np.clip(
            n_correct / (counts @ (votes != 0) + _ASSUMED_VOTES), 0.55, 0.99
        )
        n_positive, n_total = (
            np.bincount(kinds, n, len(KINDS)) for n in (counts * labels, counts)
        )
        priors = np.clip((n_positive + 1) / (n_total + 2), 0.05, 0.95)
    return reliabilities, labels


def _train_classifier(
    design_matrix: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression to soft labels using damped Newton steps."""
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(60):
        predicted = _sigmoid(design_matrix @ weights)
        gradient = (
            design_matrix.T @ (counts * (predicted - labels)) + _L2_PENALTY * weights
        )
        hessian = (
            design_matrix.T * (counts * predicted * (1 - predicted))
        ) @ design_matrix
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return weights


@dataclass(frozen=True)
class SpanClassifier:
    """PII span classifier holding labeler reliabilities and weights trained on soft labels."""

    reliabilities: dict[str, float]
    weights: list[float]

    @classmethod
    def fit(cls, df: DataFrame, candidates: Column) -> SpanClassifier:
        """Fit to ``candidates``, the possibly empty output of :func:`find_candidate_spans`."""
        candidate = col("one")
        profiles = (
            df.select(explode_outer(candidates).alias("one"))
            .filter(candidate.isNotNull())
            .groupBy(
                "one.kind", "one.votes", _feature_indices(candidate).alias("features")
            )
            .agg(count("*").alias("n"))
            .collect()
        )
        profiles.sort()
        kinds = np.array([row.kind for row in profiles], int)
        votes = np.array([row.votes for row in profiles], int).reshape(
            -1, len(LABELERS)
        )
        counts = np.array([row.n for row in profiles], float)
        design_matrix = np.zeros(
            (len(profiles), len(KINDS) + 3 * len(LABELERS) + 3 * _SHAPE_LEVELS)
        )
        for feature_vector, row in zip(design_matrix, profiles):
            feature_vector[row.features] = 1
        reliabilities, labels = estimate_reliabilities(kinds, votes, counts)
        weights = _train_classifier(design_matrix, labels, counts)
        return cls(dict(zip(LABELERS, reliabilities.tolist())), weights.tolist())

    def spans(self, candidates: Column, min_probability: float = 0.5) -> Column:
        """Return ``(kind, start, end, base, probability)`` for each candidate classified as PII.

        Matches of base kinds are PII if and only if they are well-formed. The classifier decides
        for all other kinds. Offsets are in code points, and end offsets are exclusive.
        """
        n_base_kinds = sum(kind.base for kind in KINDS)

        def classify(candidate: Column) -> Column:
            logit = aggregate(
                _feature_indices(candidate),
                lit(0.0),
                lambda acc, idx: acc + get(lit(self.weights), idx),
            )
            probability = 1 / (1 + exp(-logit))
            is_predicted_pii = (candidate["kind"] >= n_base_kinds) & (
                probability > min_probability
            )
            span = struct(
                get(lit([kind.name for kind in KINDS]), candidate["kind"]).alias(
                    "kind"
                ),
                *(candidate[name].alias(name) for name in ("start", "end", "base")),
                probability.alias("probability"),
            )
            return when(candidate["base"] | is_predicted_pii, span)

        return array_compact(transform(candidates, classify))


def with_personal_data(docs: DataFrame, output_col: str = "spans") -> DataFrame:
    """Fit a :class:`SpanClassifier` to all texts and add each row's PII spans as ``output_col``.

    Each row is scanned independently and in full, regardless of its id or any duplicates; a null
    or empty text has no spans. Spans of different kinds may overlap. Other columns pass through,
    except that an existing ``output_col`` column is replaced. Empty input produces empty output.
    """
    candidates = find_candidate_spans(col("text"))
    return docs.withColumn(
        output_col, SpanClassifier.fit(docs, candidates).spans(candidates)
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return only ``(doc_id, spans)`` as in :func:`with_personal_data`, in one pass, not two."""
    candidates_df = materialize(
        docs.select("doc_id", find_candidate_spans(col("text")).alias("found"))
    )
    spans = SpanClassifier.fit(candidates_df, col("found")).spans(col("found"))
    return candidates_df.select("doc_id", spans.alias("spans"))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in brackets, merging overlapping spans."""

    def redact_sorted(sorted_spans: Column) -> Column:
        def build_text(max_ends: Column) -> Column:
            def build_segment(span: Column, idx: Column) -> Column:
                gap_length = span["start"] - get(max_ends, idx)
                gap_text = substring(text, get(max_ends, idx) + 1, gap_length)
                return when(
                    gap_length >= 0, concat(gap_text, lit("["), span["kind"], lit("]"))
                )

            suffix = substr(text, element_at(max_ends, -1) + 1)
            return concat(
                array_join(transform(sorted_spans, build_segment), ""), suffix
            )

        return let(
            _prefix_scan(array_prepend(sorted_spans["end"], 0), greatest), build_text
        )

    def to_sort_key(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    return let(sort_array(transform(spans, to_sort_key)), redact_sorted)
