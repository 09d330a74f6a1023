"""Detect and mask personally identifiable information (PII) using column expressions and joins.

Fixed regexes match email addresses, IP addresses, card numbers and phone numbers. These matches, along with values that
follow a credential keyword, seed Snowball-style bootstrapping (Agichtein and Gravano, 2000): the words around known
identifiers become context patterns, patterns and identifiers are scored against each other over a few passes, and
high-confidence patterns are used to discover identifiers in other formats.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.llm.corpus import read_documents
from emberledger.llm.expressions import (
    bind,
    prefix_scan,
    unique_column_name,
    with_column_once,
)
from emberledger.operators.joins import null_safe_join, salted_join
from emberledger.scratch import materialize

MIN_CONFIDENCE = 0.5
MAX_PASSES = 4
MIN_IDENTIFIER_CHARS = 5
DISCOVERED_PREFIX = "context_"
# Keywords that precede a credential. Without one, a long alphanumeric string may just be a checksum.
CREDENTIAL_WORDS = ("apikey", "bearer", "key", "passwd", "password", "secret", "token")
_OPAQUE_TOKEN_PATTERN = r"\A(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9._+/-]{20,}={0,2}\z"
_CONTEXT_CHARS = 64
_CONFIDENCE_Z = 1.96
_BLOCK_CHARS = 1024


@dataclass(frozen=True)
class PiiType:
    """A fixed-format PII type. A match of ``pattern`` is accepted only if it passes ``valid``."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    reversed_digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    luhn_sum = F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, term: acc + term
    )
    return F.length(_extract_digits(value)).between(12, 19) & (luhn_sum % 10 == 0)


# Lookbehinds and possessive quantifiers don't change the matches. They keep matching time linear and stack depth
# constant on very long runs.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PiiType("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets),
    PiiType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)

# Candidate identifiers are digit groups, Base64 strings, or words containing a digit, "@" or "_".
_PREFILTER_PATTERN = "[0-9@_]"
_IDENTIFIER_CHAR = r"[\p{L}\p{N}._%+@-]"
_IDENTIFIER_END = rf"(?!{_IDENTIFIER_CHAR}*?[\p{{L}}\p{{N}}])"
# A card number or IP address is self-contained, so adjacent numbers are separate candidates.
_CARD_OR_IP_PATTERN = (
    r"(?:[0-9]{12,19}|[3-6][0-9]{3}(?:[\x20-][0-9]{4}){3}|[0-9]{1,3}(?:\.[0-9]{1,3}){3})"
    + _IDENTIFIER_END
)
# Only Base64 candidates may contain a slash, so the segments of a URL or ordinary path remain separate candidates.
_BASE64_CHAR = "[A-Za-z0-9+/]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64_CHAR}*?[{char_range}])" for char_range in ("A-Z", "a-z", "0-9")
)
_BASE64_PATTERN = f"(?<!/)(?={_BASE64_CHAR}{{20}}){_MIXED_CHARS_LOOKAHEAD}{_BASE64_CHAR}++={{0,2}}+{_IDENTIFIER_END}"
_CANDIDATE_PATTERN = (
    rf"(?<!{_IDENTIFIER_CHAR})(?:{_BASE64_PATTERN}|{_CARD_OR_IP_PATTERN}"
    rf"|\+?\(?[0-9](?:[0-9\x20().-]*?(?<=[0-9])(?=\.?\x20{_CARD_OR_IP_PATTERN})|[0-9\x20().-]*[0-9]{_IDENTIFIER_END})"
    rf"|(?={_IDENTIFIER_CHAR}*?{_PREFILTER_PATTERN}){_IDENTIFIER_CHAR}*[\p{{L}}\p{{N}}])"
)


def detect_pii(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    max_passes: int = MAX_PASSES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``spans`` with the ``start``, exclusive ``end`` and ``kind`` of each PII match.

    Offsets are in code points. Each fixed-format type is matched independently, leftmost first and without overlap.
    An identifier discovered from context is tagged at every occurrence with its inferred kind, prefixed by
    ``context_``. The same applies to credentials (kind ``secret``) and to seeds that their fixed regex misses because
    of adjacent digits. ``seeds`` can supply additional known identifiers as ``value`` and ``kind`` columns. Spans are
    sorted by start offset, then in ``PII_TYPES`` order, with discovered spans last. A ``min_confidence`` above 1
    restricts the result to fixed-format types.

    Null or empty text has no spans, and long text is not truncated. All rows are preserved regardless of ID, so empty
    input gives empty output. Duplicate texts add no evidence, since a pattern counts each distinct identifier once.
    """
    key_col = unique_column_name(documents, "_document")
    discovered_col = unique_column_name(documents, "_discovered")
    keyed = documents.withColumn(
        key_col, F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    )
    mentions = materialize(
        _extract_mentions(keyed.select(key_col, text_col).toDF("document", "text")),
        "mentions",
    )
    identifiers = discover_identifiers(mentions, seeds, min_confidence, max_passes)

    matched = salted_join(
        mentions.select("document", "start", "end", "value"),
        identifiers,
        ["value"],
        "document",
        "inner",
    )
    adjacent = mentions.filter("crowded AND fixed_kind IS NOT NULL")
    adjacent = adjacent.withColumns(
        {"kind": F.col("fixed_kind"), "reliability": F.lit(1.0)}
    ).select(matched.columns)
    accepted = matched.union(adjacent).filter(F.col("reliability") >= min_confidence)
    span = _span_struct(
        F.col("start"),
        len(PII_TYPES),
        F.col("end"),
        F.concat(F.lit(DISCOVERED_PREFIX), "kind"),
    )
    discovered = accepted.groupBy(F.col("document").alias(key_col)).agg(
        F.collect_set(span).alias(discovered_col)
    )
    joined = null_safe_join(keyed, materialize(discovered, "discovered"), [key_col])
    spans = F.sort_array(
        F.concat(
            _find_fixed_spans(F.col(text_col)), F.coalesce(discovered_col, F.array())
        )
    )
    return with_column_once(joined, "spans", bind(spans, _deduplicate_spans)).drop(
        key_col, discovered_col
    )


def discover_identifiers(
    mentions: DataFrame, seeds: DataFrame | None, min_confidence: float, max_passes: int
) -> DataFrame:
    """Return the ``value``, ``kind`` and ``reliability`` of identifiers that match no fixed format.

    A pattern's confidence is the Wilson lower bound on the fraction of its identifiers that belong to one kind,
    weighted by reliability. An identifier's reliability is the confidence of its best pattern, or 1 for a seed.
    """
    edges = mentions.select(
        F.explode("patterns").alias("pattern"), "value", "fixed_kind"
    )
    graph = materialize(edges.distinct(), "graph")
    all_seeds = (
        _find_credentials(graph)
        if seeds is None
        else _find_credentials(graph).union(seeds.select("value", "kind"))
    )
    scored_seeds = all_seeds.withColumn("reliability", F.lit(1.0)).dropna()
    identifiers = _select_most_reliable(scored_seeds)
    num_discovered = None
    for _ in range(max_passes):
        accepted_patterns = _score_patterns(graph, identifiers).filter(
            F.col("reliability") >= min_confidence
        )
        candidates = salted_join(
            graph.filter("fixed_kind IS NULL"),
            accepted_patterns,
            ["pattern"],
            "value",
            "inner",
        )
        identifiers = materialize(
            _select_most_reliable(
                scored_seeds.unionByName(candidates.select(scored_seeds.columns))
            ),
            "identifiers",
        )
        prev_num_discovered = num_discovered
        num_discovered = identifiers.filter("reliability < 1").count()
        if num_discovered in (0, prev_num_discovered):
            break
    return identifiers.filter(_match_fixed_type(F.col("value")).isNull())


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its kind, such as ``[EMAIL]``. Overlapping spans are merged, and null text stays null."""

    def mask(lookup: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Seeking to a code point is linear in its offset, so scan only the blocks that cover the range.
            first_block, last_block = (
                F.floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
            )
            block_text = F.array_join(
                F.slice(lookup.blocks, first_block + 1, last_block - first_block + 1),
                "",
            )
            return F.substring(block_text, start % _BLOCK_CHARS + 1, end - start)

        def mask_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(lookup.reach, index - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, mask_segment),
            F.substr(text, F.array_max(lookup.reach) + 1),
        )

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    lookup_struct = F.struct(
        blocks.alias("blocks"), prefix_scan(spans["end"], F.greatest).alias("reach")
    )
    return F.when(F.size(spans) > 0, bind(lookup_struct, mask)).otherwise(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of fixed-format matches, plus all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    fixed_kinds = [pii_type.name for pii_type in PII_TYPES]
    return detect_pii(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_kinds
        ),
        F.sha2(format_spans(filter_spans(*fixed_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, ``end``, ``value``, ``previous`` match, and ``before`` and ``after`` gaps."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            value = values[index]
            previous = F.get(values, index - 1).alias("previous")
            context = (
                previous,
                gaps[index].alias("before"),
                gaps[index + 1].alias("after"),
            )
            return F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                *context,
            )

        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_match)

    def locate_if_nonempty(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            bind(F.split(text, pattern), functools.partial(locate_matches, values)),
        )

    return F.coalesce(
        bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_nonempty),
        F.array(),
    )


def _span_struct(start: Column, rank: int, end: Column, kind: Column) -> Column:
    return F.struct(
        start.alias("start"),
        F.lit(rank).alias("rank"),
        end.alias("end"),
        kind.alias("kind"),
    )


def _deduplicate_spans(sorted_spans: Column) -> Column:
    """Remove discovered spans that are contained in the preceding span, and drop the ``rank`` field."""

    def should_keep(span: Column, index: Column) -> Column:
        return (span.rank < len(PII_TYPES)) | (
            span.end > F.coalesce(F.get(sorted_spans, index - 1).end, F.lit(0))
        )

    return F.transform(
        F.filter(sorted_spans, should_keep), lambda span: span.dropFields("rank")
    )


def _find_fixed_spans(text: Column) -> Column:
    def find_type_spans(rank: int, pii_type: PiiType) -> Column:
        valid_matches = F.filter(
            _find_matches(text, pii_type.pattern),
            lambda match: pii_type.valid(match.value),
        )
        return F.transform(
            valid_matches,
            lambda match: _span_struct(
                match.start, rank, match.end, F.lit(pii_type.name)
            ),
        )

    spans = F.concat(
        *(find_type_spans(rank, pii_type) for rank, pii_type in enumerate(PII_TYPES))
    )
    return F.when(text.rlike(_PREFILTER_PATTERN), spans).otherwise(F.array())


def _match_fixed_type(value: Column) -> Column:
    """Return the name of the fixed-format type that matches the entire value, or null if none does."""
    return F.coalesce(
        *(
            F.when(
                value.rlike(rf"\A{pii_type.pattern}\z") & pii_type.valid(value),
                pii_type.name,
            )
            for pii_type in PII_TYPES
        )
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract candidate identifiers with their offsets and context ``patterns``.

    A pattern holds the surrounding words, with ``_`` in place of the candidate. ``crowded`` is true if the gap to the
    adjacent candidate on either side contains only number separators (spaces, parentheses, dots or hyphens).
    """
    matches = texts.filter(F.col("text").rlike(_PREFILTER_PATTERN)).select(
        "document", F.inline(_find_matches(F.col("text"), _CANDIDATE_PATTERN))
    )
    # A name such as API_KEY is itself a candidate, but its words are also context for the value assigned to it.
    left_context = F.concat_ws(
        "", F.when(~F.col("previous").rlike("[0-9@]"), F.col("previous")), "before"
    )
    contexts = {
        "before": F.right(left_context, F.lit(_CONTEXT_CHARS)),
        "after": F.left("after", F.lit(_CONTEXT_CHARS)),
    }
    words = {
        name: F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)
        for name, context in contexts.items()
    }
    is_adjacent = F.exists(F.array(*contexts), lambda gap: ~gap.rlike(r"[^\x20().-]"))
    candidates = matches.filter(F.length("value") >= MIN_IDENTIFIER_CHARS).withColumns(
        {**words, "crowded": is_adjacent}
    )

    def build_pattern(num_before: int, num_after: int) -> Column:
        pattern = F.concat_ws(
            " ",
            F.slice("before", -max(num_before, 1), num_before),
            F.lit("_"),
            F.slice("after", 1, num_after),
        )
        return F.when(
            (F.size("before") >= num_before) & (F.size("after") >= num_after), pattern
        )

    patterns = F.array_compact(
        F.array(
            build_pattern(1, 0),
            build_pattern(2, 0),
            build_pattern(3, 0),
            build_pattern(1, 1),
            build_pattern(0, 2),
        )
    )
    fixed_kind = _match_fixed_type(F.col("value")).alias("fixed_kind")
    return candidates.select(
        "document",
        "start",
        "end",
        "value",
        "crowded",
        fixed_kind,
        patterns.alias("patterns"),
    )


def _find_credentials(graph: DataFrame) -> DataFrame:
    """Return the ``value`` and ``kind`` of long opaque tokens that follow one of ``CREDENTIAL_WORDS`` at least once."""
    candidates = graph.filter(
        F.col("pattern").isin([f"{word} _" for word in CREDENTIAL_WORDS])
    )
    return candidates.filter(F.col("value").rlike(_OPAQUE_TOKEN_PATTERN)).select(
        "value", F.lit("secret").alias("kind")
    )


def _score_patterns(graph: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Return each ``pattern`` with its best-supported ``kind`` and the confidence for that kind as ``reliability``."""
    labelled = salted_join(graph, identifiers, ["value"], "pattern").selectExpr(
        "pattern",
        "nvl(fixed_kind, kind) AS kind",
        "nvl2(fixed_kind, 1.0, nvl(reliability, 0.0)) AS reliability",
    )
    by_kind = labelled.groupBy("pattern", "kind").agg(
        F.sum("reliability").alias("support"), F.count("*").alias("n")
    )
    best = by_kind.groupBy("pattern").agg(
        F.max(F.struct("support", "kind")).alias("best"), F.sum("n").alias("n")
    )
    support = F.col("best.support")
    n = F.col("n")
    z = _CONFIDENCE_Z
    lower_bound = (
        support + z**2 / 2 - z * F.sqrt(support * (n - support) / n + z**2 / 4)
    ) / (n + z**2)
    return best.filter(support > 0).select(
        "pattern", "best.kind", lower_bound.alias("reliability")
    )


def _select_most_reliable(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("value").agg(
        F.max(F.struct("reliability", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.reliability")
