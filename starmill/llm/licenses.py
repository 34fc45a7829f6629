"""Per-file license detection using only built-in Spark functions.

A file's notices are compared with license templates by cosine similarity of sparse TF-IDF vectors,
implemented as a join on terms. A file that declares no license inherits from the nearest ancestor
directory with a license file, implemented as a join on ancestor directories.

Headers are heavily duplicated, so each distinct set of notices is scored once. Texts are read once,
and only the extracted notices are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from starmill.operators.dedupe import deduplicate_by_key
from starmill.operators.frames import local_frame
from starmill.operators.joins import SaltingSpec, lookup
from starmill.scratch import materialize, materialize_steps

# The SPDX value for a license that is present but cannot be identified.
UNRECOGNISED = "NOASSERTION"

# Templates are broadcast, so their size is capped. The limit fits the full SPDX license list.
MAX_TEMPLATE_CHARACTERS = 8 << 20

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)?)?(\.(txt|md|rst|lesser))?$"
)

# Every notice contains at least one of these lowercase keywords. Phrases may span a line break.
_KEYWORD_PATTERN = (
    r"licen|copyright|rights\s++reserved|public\s++domain|ed\s++under|warrant"
)

# Matches a block comment or consecutive line comments. The pattern never backtracks, so scan time
# is linear in the text length.
_COMMENT_PATTERN = (
    r"(?m)/\*(?:[^*]++|\*(?!/))*+|<!--(?:[^-]++|-(?!->))*+"
    r"|(?:^[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?)++"
)
_DOCSTRING_PATTERN = r"(?s)(\"{3}|'{3}).*?(?:\1|\z)"

_BLANK_LINES_PATTERN = r"\n(?:[^\S\n]*+\n)++"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s++"
_UNBOUNDED_DISTANCE = 2**31 - 1

# Plain-text notices have no end delimiter, so each text is split on several separators. For each
# listed distance, segments with a keyword that are at most that far apart are merged, along with
# the segments between them. A distance of 0 disables merging.
_SPLITS = {
    _BLANK_LINES_PATTERN: (0, 1, _UNBOUNDED_DISTANCE),
    r"\n": (0, 10),
    f"{_SENTENCE_END_PATTERN}|{_BLANK_LINES_PATTERN}": (0, 2),
    rf"{_SENTENCE_END_PATTERN}|\n": (0,),
}

# The copyright holder is irrelevant to the license, so it is stripped before matching.
_COPYRIGHT_HOLDER_PATTERN = (
    r"copyright[ \t]++(?:\(c\)|©|\d{4})(?:(?!all rights|licen|released)[^\n])*+"
)
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.\d++)*+"


def scan_licenses(
    files: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the declared license of each file, falling back to its inherited license.

    A notice is any comment, docstring, paragraph, line or sentence with a licensing keyword, or a
    run of nearby ones, anywhere in the text. The full text of a license file such as ``LICENSE`` or
    ``COPYING.md`` is also a notice. Each notice is matched to its most similar template, and the
    notice that matches the most text determines the file's license, although any license takes
    precedence over "all rights reserved". Ties, including those between license files in the same
    directory, are broken by ascending license name. An unmatched license file is assigned
    ``NOASSERTION``, so files under it don't inherit from a higher directory.

    Each input row produces one output row, including duplicates. A null or empty text declares no
    license, a null path inherits none, and all null repositories are treated as one. Empty input
    produces no rows, and other columns are ignored.

    Args:
        files: DataFrame with ``doc_id``, ``repo``, ``path`` (slash-separated) and ``text``.
        templates: Pairs of a license name and one of its texts or notices.
        min_similarity: Minimum cosine similarity for a notice to match a template.

    Returns:
        ``doc_id``, ``repo`` and ``path``, plus ``license``, ``similarity``, ``origin`` ('header',
        'license_file' or 'inherited') and ``declared_in`` (the path of the declaring file). The
        last four are null for a file with no license.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates may have at most {MAX_TEMPLATE_CHARACTERS} characters in all"
        )

    def run_scan() -> DataFrame:
        file_notices = materialize(_with_notices(files))
        distinct_notices = (
            file_notices.where("size(notices) > 0")
            .select("digest", "notices")
            .distinct()
        )
        matches = materialize(
            _find_best_matches(distinct_notices, templates, min_similarity)
        )
        scored_files = lookup(
            file_notices.drop("notices"),
            matches,
            ["digest"],
            spread=SaltingSpec(file_notices),
        )
        fallback_license = F.when(F.col("is_license_file"), UNRECOGNISED)
        file_licenses = scored_files.withColumn(
            "license", F.coalesce("license", fallback_license)
        )
        return _inherit_licenses(materialize(file_licenses.drop("digest")))

    return materialize_steps(files.sparkSession, run_scan)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _extract_keyword_spans(
    text: Column, separator: str, max_gaps: Sequence[int]
) -> Column:
    """For each of ``max_gaps``, extract maximal segment runs with keywords at most that far apart."""

    def merge_segments(
        segments: Column, keyword_positions: Column, max_gap: int
    ) -> Column:
        def is_span_boundary(gap: Column) -> Column:
            return F.coalesce(gap > max_gap, F.lit(True))

        starts = F.filter(
            keyword_positions,
            lambda pos, i: is_span_boundary(pos - F.get(keyword_positions, i - 1)),
        )
        ends = F.filter(
            keyword_positions,
            lambda pos, i: is_span_boundary(F.get(keyword_positions, i + 1) - pos),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.array_join(
                F.slice(segments, start, end - start + 1), "\n"
            ),
        )

    def build_spans(segments: Column) -> Column:
        positions = F.transform(
            segments, lambda segment, i: F.when(segment.rlike(_KEYWORD_PATTERN), i + 1)
        )
        return _evaluate_once(
            F.filter(positions, lambda pos: pos.isNotNull()),
            lambda keyword_positions: F.concat(
                *(
                    merge_segments(segments, keyword_positions, max_gap)
                    for max_gap in max_gaps
                )
            ),
        )

    return _evaluate_once(F.split(text, separator), build_spans)


def _with_notices(files: DataFrame) -> DataFrame:
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    normalized_files = files.select(
        "doc_id",
        "repo",
        "path",
        path_parts.alias("steps"),
        F.coalesce(F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)).alias(
            "is_license_file"
        ),
        F.lower("text").alias("text"),
    )
    text = F.col("text")
    comments = F.concat(
        *(
            F.regexp_extract_all(text, F.lit(p), 0)
            for p in (_COMMENT_PATTERN, _DOCSTRING_PATTERN)
        )
    )
    candidates = F.concat(
        F.filter(comments, lambda comment: comment.rlike(_KEYWORD_PATTERN)),
        *(_extract_keyword_spans(text, *split) for split in _SPLITS.items()),
    )
    keyword_notices = F.when(text.rlike(_KEYWORD_PATTERN), candidates).otherwise(
        F.array()
    )
    full_text_notice = F.array(F.when(F.col("is_license_file"), text))
    # Prefix each directory with its repository to prevent inheritance across repositories.
    directory_expr = "concat(array(to_json(array(repo))), slice(steps, 1, greatest(size(steps) - 1, 0)))"
    file_notices = normalized_files.withColumns(
        {
            "directory": F.expr(directory_expr),
            "notices": F.array_distinct(
                F.array_compact(F.concat(keyword_notices, full_text_notice))
            ),
        }
    )
    return file_notices.drop("steps", "text").withColumn(
        "digest", F.unhex(F.md5(F.to_json("notices")))
    )


def _term_counts(texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute log-scaled unigram and bigram term frequencies for each lowercase ``text``."""
    words = F.regexp_extract_all(
        F.regexp_replace("text", _COPYRIGHT_HOLDER_PATTERN, " "),
        F.lit(_WORD_PATTERN),
        0,
    )
    bigrams_expr = "transform(words, (word, i) -> concat(get(words, i - 1), ' ', word))"
    terms = texts.select(*key_cols, words.alias("words")).selectExpr(
        *key_cols, f"explode(concat(words, array_compact({bigrams_expr}))) as term"
    )
    return terms.groupBy(*key_cols, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _inverse_document_frequency(doc_freq: Column, n_templates: int) -> Column:
    return 1 + F.log((1 + n_templates) / (1 + doc_freq))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of template terms, with ``idf`` and L2-normalized ``postings``."""
    rows = [
        (template_id, name, text.lower())
        for template_id, (name, text) in enumerate(templates)
    ]
    texts = local_frame(
        spark, rows, {"template": "int", "license": "string", "text": "string"}
    )
    idf = _inverse_document_frequency(
        F.count("*").over(Window.partitionBy("term")), len(templates)
    )
    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("template")))
    posting_expr = (
        "struct(template, license, length as template_length, weight / length as unit)"
    )
    return (
        _term_counts(texts.coalesce(1), ["template", "license"])
        .withColumn("idf", idf)
        .withColumn("weight", F.col("tf") * F.col("idf"))
        .withColumn("length", l2_norm)
        .groupBy("term", "idf")
        .agg(F.expr(f"collect_list({posting_expr}) as postings"))
    )


def _find_best_matches(
    notice_sets: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best ``license`` and its ``similarity`` per ``digest`` with a matching notice."""
    notices = notice_sets.selectExpr("digest", "posexplode(notices) as (notice, text)")
    template_index = F.broadcast(
        _build_template_index(notice_sets.sparkSession, templates)
    )
    idf = F.coalesce("idf", _inverse_document_frequency(F.lit(0), len(templates)))
    l2_norm = F.sqrt(
        F.sum(F.col("weight") ** 2).over(Window.partitionBy("digest", "notice"))
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    cosine = F.round(F.sum(F.col("weight") / F.col("length") * F.col("unit")), 9)
    matches = (
        _term_counts(notices.repartition("digest"), ["digest", "notice"])
        .join(template_index, "term", "left")
        .withColumn("weight", F.col("tf") * idf)
        .withColumn("length", l2_norm)
        .selectExpr("digest", "notice", "weight", "length", "inline(postings)")
        .groupBy("digest", "notice", "template", "license", "template_length")
        .agg(cosine.alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
    )
    best_per_notice = deduplicate_by_key(
        matches, ["digest", "notice"], [F.desc("similarity"), "license"]
    )
    match_score = F.round(F.col("similarity") * F.col("template_length"), 6)
    is_rights_reserved = F.col("license") == ALL_RIGHTS_RESERVED
    best_per_digest = deduplicate_by_key(
        best_per_notice, ["digest"], [is_rights_reserved, match_score.desc(), "license"]
    )
    return best_per_digest.select("digest", "license", "similarity")


def _inherit_licenses(files: DataFrame) -> DataFrame:
    """Fill in missing licenses from the nearest ancestor directory with a license file."""
    declaration_expr = "struct(license, similarity, path as declared_in)"
    declarations = files.where("is_license_file").selectExpr(
        "directory", declaration_expr
    )
    similarity_order = [F.col("found.similarity").desc_nulls_last()]
    directory_licenses = deduplicate_by_key(
        declarations.toDF("ancestor", "found"), ["ancestor"], similarity_order
    )
    ancestors = materialize(
        files.where("license is null and directory is not null")
        .select("directory")
        .distinct()
        .selectExpr("directory", "explode(sequence(1, size(directory))) as depth")
        .selectExpr("directory", "depth", "slice(directory, 1, depth) as ancestor")
    )
    inherited_licenses = (
        lookup(
            ancestors, directory_licenses, ["ancestor"], "inner", SaltingSpec(ancestors)
        )
        .groupBy("directory")
        .agg(F.max_by("found", "depth").alias("inherited"))
    )
    return (
        lookup(files, inherited_licenses, ["directory"], spread=SaltingSpec(files))
        .selectExpr(
            "doc_id",
            "repo",
            "path",
            f"if(license is null, inherited, {declaration_expr}) as found",
            """case when license is not null then if(is_license_file, 'license_file', 'header')
                    when inherited is not null then 'inherited' end as origin""",
        )
        .selectExpr(
            "* except (found, origin)",
            "found.license",
            "found.similarity",
            "origin",
            "found.declared_in",
        )
    )
