"""Detect each repository file's license from its own notice, falling back to the nearest ancestor license file.

Passages are matched to templates by cosine similarity of sparse TF-IDF vectors. IDF is computed over the templates
only, so each file is scored within its partition and no text is shuffled.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.llm.expressions import bind, with_column_once
from emberledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from emberledger.operators.joins import salted_join
from emberledger.scratch import materialize

MIN_COSINE = 0.75
UNRECOGNIZED = "NOASSERTION"
TERM_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
LICENSE_FILE_PATTERN = (
    r"(?i)(?:\A|/)(?:(?:un)?licen[sc]e|copying)(?:-[\w.-]+|\.(?:txt|md|rst|lesser))?\z"
)
# Years and names do not identify a license, so copyright statements are stripped before matching.
COPYRIGHT_PATTERN = (
    r"copyright\W{1,4}(?:c\W{1,3})?[0-9]{4}[^\n.]{0,80}?(?=all rights|[\n.]|\z)"
)
# The Lesser GPL was originally the Library GPL. Elsewhere in a notice, "library" does not distinguish licenses.
FORMER_LGPL_NAME_PATTERN = r"library(?=\W++general\W++public)"
# A line that is blank or contains only comment markers.
PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+(?=\n)"
# Batch file and m4 comment keywords, which would otherwise be tokenized as terms.
COMMENT_KEYWORD_PATTERN = r"(?im)^[ \t@]*+(?:rem|dnl)\b"

_TOLERANCE = 1e-6
_FILE_COLUMNS = ("id", "repository", "path")
# Words so common that almost any text would pass the anchor prefilter. This list only affects performance.
_STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with".split()
)


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
    id_col: str = "doc_id",
    repository_col: str = "repository",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, repository and path with its detected ``license`` and the supporting evidence.

    ``templates`` holds (license name, text) pairs. A header is any line, paragraph or range of adjacent paragraphs,
    regardless of position or length. Paragraphs are separated by lines that are blank or contain only comment
    markers. ``origin`` is ``header``, ``license_file`` or ``inherited``; ``license_path`` is the file that declares
    the license, and ``cosine`` is the similarity score. All four columns are null if no license applies. A license
    file that matches no template is reported as ``NOASSERTION`` and overrides those in ancestor directories.

    Among a file's notices, or a directory's license files, a license grant takes precedence over "all rights
    reserved". Ties are broken by highest cosine, then template order, then smallest path. Null text is treated as
    empty. A file with a null path inherits no license, and a null repository is treated as a regular key. All input
    rows are returned, including duplicates. Other columns are ignored.
    """
    input_cols = (id_col, repository_col, path_col, text_col)
    input_df = (
        files_df.select(*input_cols)
        .toDF(*_FILE_COLUMNS, "text")
        .withColumn("dedicated", F.col("path").rlike(LICENSE_FILE_PATTERN))
    )
    matched_df = _TemplateMatcher(
        files_df.sparkSession, templates, min_cosine
    ).with_best_finding(input_df)
    fallback_finding = F.when(
        F.col("dedicated"),
        _evidence_struct(F.lit(2), F.lit(None), F.lit(None), F.lit(UNRECOGNIZED)),
    )
    path_segments = F.array_remove(F.split("path", "/"), "")
    folder = F.slice(path_segments, 1, F.greatest(F.size(path_segments) - 1, F.lit(0)))
    own_finding = F.coalesce("finding", fallback_finding)
    findings_df = materialize(
        matched_df.withColumns({"own": own_finding, "folder": folder}).drop("finding")
    )

    resolved_df = salted_join(
        findings_df,
        _find_nearest_license_files(findings_df),
        ["repository", "folder"],
        "struct(id, path)",
    )
    finding = F.coalesce("own", "above.own")
    has_own_finding = F.isnotnull("own")
    origin = (
        F.when(F.col("dedicated"), "license_file")
        .when(has_own_finding, "header")
        .when(F.isnotnull("above"), "inherited")
    )
    return resolved_df.select(
        *(F.col(column).alias(name) for column, name in zip(_FILE_COLUMNS, input_cols)),
        finding["license"].alias("license"),
        origin.alias("origin"),
        F.when(has_own_finding, F.col("path"))
        .otherwise(F.col("above.path"))
        .alias("license_path"),
        (-finding["shortfall"]).alias("cosine"),
    )


def _evidence_struct(
    rank: Column, cosine: Column, template_idx: Column, license_name: Column
) -> Column:
    """Build a struct that sorts the strongest evidence first in ascending order."""
    neg_cosine = -cosine.cast("double")
    return F.struct(
        rank.alias("weakness"),
        neg_cosine.alias("shortfall"),
        template_idx.alias("template"),
        license_name.alias("license"),
    )


def _find_nearest_license_files(findings_df: DataFrame) -> DataFrame:
    """Return the nearest license file as ``above`` for each directory that contains or inherits one."""
    license_files = findings_df.filter("dedicated").groupBy(
        "repository", F.col("folder").alias("ancestor")
    )
    license_files = license_files.agg(F.min(F.struct("own", "path")).alias("above"))
    ancestors_expr = "explode(transform(sequence(0, size(folder)), depth -> slice(folder, 1, depth))) AS ancestor"
    folders_df = (
        findings_df.filter("path IS NOT NULL")
        .select("repository", "folder")
        .distinct()
        .selectExpr("*", ancestors_expr)
    )
    candidates_df = salted_join(
        folders_df, license_files, ["repository", "ancestor"], "folder", "inner"
    )
    return candidates_df.groupBy("repository", "folder").agg(
        F.max_by("above", F.size("ancestor")).alias("above")
    )


def _tokenize(text: Column) -> Column:
    normalized = F.regexp_replace(F.lower(text), COPYRIGHT_PATTERN, " ")
    normalized = F.regexp_replace(normalized, FORMER_LGPL_NAME_PATTERN, "lesser")
    return F.regexp_extract_all(
        F.replace(normalized, F.lit("licenc"), F.lit("licens")), F.lit(TERM_PATTERN), 0
    )


def _term_frequencies(terms: Column) -> Column:
    """Return each distinct ``term`` with its sublinear ``frequency``, ``1 + log(count)``."""

    def count_sorted_terms(sorted_terms: Column) -> Column:
        def build_entries(run_starts: Column) -> Column:
            def build_entry(start: Column, idx: Column) -> Column:
                count = (
                    F.coalesce(F.get(run_starts, idx + 1), F.size(sorted_terms)) - start
                )
                return F.struct(
                    sorted_terms[start].alias("term"),
                    (1 + F.log(count)).alias("frequency"),
                )

            return F.transform(run_starts, build_entry)

        boundaries = F.transform(
            sorted_terms,
            lambda term, idx: F.when(
                ~term.eqNullSafe(F.get(sorted_terms, idx - 1)), idx
            ),
        )
        return bind(F.array_compact(boundaries), build_entries)

    return bind(F.sort_array(terms), count_sorted_terms)


def _build_template_vectors(
    spark: SparkSession, texts: list[str]
) -> tuple[list[dict[str, float]], dict[str, float]]:
    """Return the templates' L2-normalized TF-IDF vectors and the inverse document frequency of each term."""
    templates_df = spark.range(1, numPartitions=1).select(F.posexplode(F.lit(texts)))
    term_freqs = [
        terms
        for _, terms in sorted(
            templates_df.select(
                "pos", _term_frequencies(_tokenize(F.col("col")))
            ).collect()
        )
    ]
    doc_freqs = Counter(entry.term for terms in term_freqs for entry in terms)
    idf = {term: _rarity(count, len(texts)) for term, count in doc_freqs.items()}
    vectors = [
        {entry.term: entry.frequency * idf[entry.term] for entry in terms}
        for terms in term_freqs
    ]
    norms = [math.hypot(*vector.values()) for vector in vectors]
    return [
        {term: weight / norm for term, weight in vector.items()}
        for vector, norm in zip(vectors, norms)
    ], idf


def _rarity(doc_freq: int, num_templates: int) -> float:
    return 1 + math.log((1 + num_templates) / (1 + doc_freq))


def _anchors(vectors: list[dict[str, float]], min_cosine: float) -> list[str]:
    """Select prefilter terms: a passage must contain at least one to reach ``min_cosine`` with any template.

    Cosine similarity is bounded by the norm of the template vector restricted to the shared terms. Long terms are
    selected first because they are rare in ordinary text.
    """
    anchors = set()
    for vector in vectors:
        remaining_sq_norm = 1.0
        for term in sorted(vector, key=lambda term: (term in _STOP_WORDS, -len(term))):
            if remaining_sq_norm < min_cosine**2 - 1e-6:
                break
            anchors.add(term)
            remaining_sq_norm -= vector[term] ** 2
    return sorted(anchors)


def _other_version_tag(license_names: Sequence[str]) -> str:
    """Build a regex for SPDX ids that differ from a known id only by a number, which barely affects the cosine."""
    known_pattern = "|".join(map(re.escape, sorted(set(license_names))))
    return rf"(?i)(spdx-license-identifier:[ \t(]*+)(?!{known_pattern})(?:{re.sub('[0-9]+', '[0-9]+', known_pattern)})"


def _array_sum(entries: Column, value_fn: Callable[[Column], Column]) -> Column:
    return F.aggregate(entries, F.lit(0.0), lambda acc, entry: acc + value_fn(entry))


def _build_term_table(weights: dict[str, float]) -> list[dict[str, float]]:
    """Hash terms into buckets of small maps, because Spark map lookups are linear scans."""
    buckets = [{} for _ in range(len(weights) // 4 + 1)]
    for term, weight in weights.items():
        buckets[zlib.crc32(term.encode()) % len(buckets)][term] = weight
    return buckets


def _look_up_term(table: Column, term: Column, default: float) -> Column:
    bucket = F.crc32(term.cast("binary")) % F.size(table).cast("long")
    return F.coalesce(table[bucket.cast("int")][term], F.lit(default))


def _paragraph_range_terms(paragraphs: Column, first: Column, last: Column) -> Column:
    """Return the terms of paragraphs ``first`` through ``last`` (zero-based, inclusive)."""
    return F.flatten(
        F.slice(paragraphs, first + 1, F.greatest(last - first + 1, F.lit(0)))
    )


class _TemplateMatcher:
    """Builds expressions that match text against templates embedded in the query plan as literals."""

    def __init__(
        self,
        spark: SparkSession,
        templates: Sequence[tuple[str, str]],
        min_cosine: float,
    ) -> None:
        names, texts = map(list, zip(*templates))
        vectors, idf = _build_template_vectors(spark, texts)
        table_schema = "array<map<string, double>>"
        self._min_cosine = F.lit(float(min_cosine))
        self._names = F.lit(names)
        self._vectors = F.from_json(
            F.lit(json.dumps(list(map(_build_term_table, vectors)))),
            f"array<{table_schema}>",
        )
        self._rarity = F.from_json(
            F.lit(json.dumps(_build_term_table(idf))), table_schema
        )
        self._unknown_rarity = _rarity(0, len(templates))
        self._other_version_tag = _other_version_tag(names)
        self._anchors = F.split(F.lit(" ".join(_anchors(vectors, min_cosine))), " ")

    def with_best_finding(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with the best ``finding`` among its lines, paragraphs and paragraph ranges, if any matches.

        Each step is a separate column because Spark cannot analyze them as one nested expression.
        """
        text = F.col("text")
        best_single = F.col("found")
        templates = F.col("templates")
        paragraphs = F.col("parts.paragraphs")
        passages = F.array_distinct(F.concat("parts.lines", paragraphs))
        cleaned_text = F.regexp_replace(
            F.regexp_replace(text, COMMENT_KEYWORD_PATTERN, ""),
            self._other_version_tag,
            "$1",
        )

        def split_and_tokenize(separator: str) -> Column:
            return F.filter(
                F.transform(F.split(cleaned_text, separator), _tokenize),
                lambda terms: F.size(terms) > 0,
            )

        def find_candidate_templates(vector: Column) -> Column:
            indices = F.sequence(F.lit(0), F.size(self._names) - 1)
            return F.filter(
                indices,
                lambda template_idx: self._shares_enough(
                    vector, template_idx, self._min_cosine
                ),
            )

        parts = F.struct(
            split_and_tokenize("\n").alias("lines"),
            split_and_tokenize(PARAGRAPH_BREAK_PATTERN).alias("paragraphs"),
        )
        vocabulary_vector = self._vector(
            F.array_distinct(F.flatten(F.concat("parts.lines", paragraphs)))
        )
        threshold = F.when(best_single.weakness == 0, -best_single.shortfall).otherwise(
            self._min_cosine
        )
        single_findings = F.transform(
            passages, lambda terms: self._finding_of(terms, templates)
        )
        range_findings = F.transform(
            "runs",
            lambda span: self._finding_of(
                _paragraph_range_terms(paragraphs, span.first, span.last), templates
            ),
        )
        steps = {
            "parts": F.when(F.arrays_overlap(_tokenize(text), self._anchors), parts),
            "templates": F.when(
                F.isnotnull("parts"), bind(vocabulary_vector, find_candidate_templates)
            ),
            "found": F.when(F.size(templates) > 0, F.array_min(single_findings)),
            "runs": F.when(
                F.size(templates) > 0,
                self._runs_reaching(paragraphs, templates, threshold),
            ),
            "finding": F.least(best_single, F.array_min(range_findings)),
        }
        for name, expr in steps.items():
            df = with_column_once(df, name, expr)
        return df.drop("text", "parts", "templates", "found", "runs")

    def _runs_reaching(
        self, paragraphs: Column, templates: Column, threshold: Column
    ) -> Column:
        """Return ``first`` and ``last`` for each multi-paragraph range that reaches ``threshold`` with a template.

        Uses branch and bound over groups of ranges that start within ``width`` paragraphs of ``first`` and end within
        ``width`` of ``last``. Dot products and norms never decrease as a range grows, so a group's cosine is bounded
        by its longest range's dot product divided by its shortest range's norm. Groups below the threshold are
        pruned, and the rest are split into four.
        """
        num_paragraphs = F.size(paragraphs)

        def make_group(first: Column, last: Column) -> Column:
            return F.struct(first.alias("first"), last.alias("last"))

        def split_and_prune(groups: Column, level: Column) -> Column:
            width = F.call_function("shiftleft", F.lit(1), level)

            def split_group(group: Column) -> Column:
                offsets = ((0, 0), (0, 1), (1, 0), (1, 1))
                return F.array(
                    *(
                        make_group(group.first + i * width, group.last + j * width)
                        for i, j in offsets
                    )
                )

            def is_candidate(group: Column) -> Column:
                longest = _paragraph_range_terms(
                    paragraphs, group.first, group.last + width - 1
                )
                shortest = _paragraph_range_terms(
                    paragraphs, group.first + width - 1, group.last
                )
                has_ranges = (group.first < group.last + width - 1) & (
                    group.last < num_paragraphs
                )
                return F.when(
                    has_ranges, self._may_reach(longest, shortest, templates, threshold)
                ).otherwise(False)

            return F.filter(F.flatten(F.transform(groups, split_group)), is_candidate)

        levels = F.sequence(
            F.length(F.bin(num_paragraphs - 1)) - 1, F.lit(0), F.lit(-1)
        )
        return F.when(
            num_paragraphs > 1,
            F.aggregate(
                levels, F.array(make_group(F.lit(0), F.lit(0))), split_and_prune
            ),
        )

    def _may_reach(
        self, longest: Column, shortest: Column, templates: Column, threshold: Column
    ) -> Column:
        """Check whether a passage within ``longest`` that contains ``shortest`` could reach ``threshold``."""

        def check_upper_bounds(vectors: Column) -> Column:
            def may_match(template_idx: Column) -> Column:
                meets_threshold = (
                    self._product(vectors[0], template_idx)
                    >= (threshold - _TOLERANCE) * vectors[1].length
                )
                return (
                    self._shares_enough(vectors[0], template_idx, threshold)
                    & meets_threshold
                )

            return F.exists(templates, may_match)

        vectors = F.transform(F.array(longest, shortest), self._vector)
        return F.arrays_overlap(longest, self._anchors) & bind(
            vectors, check_upper_bounds
        )

    def _shares_enough(
        self, passage: Column, template_idx: Column, threshold: Column
    ) -> Column:
        """Check whether term overlap with a template allows a passage, or any part of it, to reach ``threshold``."""
        shared_sq_norm = _array_sum(
            passage.known,
            lambda entry: _look_up_term(self._vectors[template_idx], entry.term, 0.0)
            ** 2.0,
        )
        return F.sqrt(shared_sq_norm) >= threshold - _TOLERANCE

    def _product(self, passage: Column, template_idx: Column) -> Column:
        return _array_sum(
            passage.known,
            lambda entry: entry.value
            * _look_up_term(self._vectors[template_idx], entry.term, 0.0),
        )

    def _finding_of(self, terms: Column, templates: Column) -> Column:
        def find_nearest_template(passage: Column) -> Column:
            def score_template(template_idx: Column) -> Column:
                neg_cosine = F.round(
                    -self._product(passage, template_idx) / passage.length, 6
                )
                return F.struct(
                    neg_cosine.alias("loss"), template_idx.alias("template")
                )

            return F.array_min(F.transform(templates, score_template))

        def build_finding(nearest: Column) -> Column:
            name = self._names[nearest.template]
            finding = _evidence_struct(
                (name == ALL_RIGHTS_RESERVED).cast("int"),
                -nearest.loss,
                nearest.template,
                name,
            )
            return F.when(-nearest.loss >= self._min_cosine, finding)

        return F.when(
            F.arrays_overlap(terms, self._anchors),
            bind(bind(self._vector(terms), find_nearest_template), build_finding),
        )

    def _vector(self, terms: Column) -> Column:
        """Return a passage's TF-IDF entries in the template vocabulary (``known``) and full L2 norm (``length``)."""

        def apply_idf(entry: Column) -> Column:
            idf = _look_up_term(self._rarity, entry.term, self._unknown_rarity)
            weight = entry.frequency * idf
            is_known = idf < self._unknown_rarity
            return F.struct(
                entry.term.alias("term"),
                weight.alias("value"),
                is_known.alias("is_known"),
            )

        def build_vector(entries: Column) -> Column:
            norm = F.sqrt(_array_sum(entries, lambda entry: entry.value**2.0))
            return F.struct(
                F.filter(entries, lambda entry: entry.is_known).alias("known"),
                norm.alias("length"),
            )

        return bind(F.transform(_term_frequencies(terms), apply_idf), build_vector)
