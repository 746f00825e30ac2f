"""URL filtering using explicit rules and a tree of path templates learned for each host.

A site's bad pages tend to share a path pattern, such as ``/tag/*/page-{n}``. Classifying patterns
instead of pages pools sparse labels and generalises to URLs that have not been crawled yet.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import WORD_PATTERN, pack_row, unpack_row
from skyledger.operators.joins import Lookup, join_lookup
from skyledger.workspace import measured_snapshot, drop_size_estimate

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# A UUID or a long hexadecimal number.
_IDENTIFIER_PATTERN = (
    r"(?i)\b[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\b|\b[0-9a-f]{16,}+\b"
)
# Scripts, styles, comments and tags. An unclosed script, style or comment runs to the end of the page.
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
)
# Letters and digits, optionally joined by hyphens or apostrophes and surrounded by common punctuation.
_PLAIN_WORD_PATTERN = (
    r"""(?<!\S)["'(]?[\p{L}\p{N}][\p{L}\p{M}\p{N}'’-]*+["')]?[.,;:!?]?(?!\S)"""
)


class Rule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building the template tree and rejecting templates."""

    # A segment with fewer pages is treated as a variable, such as an article title.
    min_pages: int = 5
    # A branch is split off if its bad-page rate differs from its siblings' by this many standard errors.
    min_z_score: float = 3.0
    # Number of bad-page rate bands. Split-off siblings in the same band are merged.
    purity_bands: int = 5
    # Weight of the parent's purity as a prior for a template's purity, in labelled pages.
    smoothing: float = 5.0
    # A template is rejected if its smoothed bad-page rate is at least this value.
    reject_purity: float = 0.7
    # If set, segments beyond this depth collapse to the wildcard ``**``. Otherwise full paths are used.
    depth: int | None = None


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` for each ``url``.

    ``is_bad`` is the page label, or null if its quality is unknown. ``purity`` is the smoothed
    bad-page rate among the template's labelled pages. The longest matching rule sets the verdict,
    "allow" or "block"; ties go to the longer host, then to "block". If no rule matches, pages with
    a rejected template are blocked and all others are allowed.

    The host is everything between the first ``://`` and the path, with ASCII letters lowercased.
    URLs that are null or lack ``://`` get an empty host and path and share one template. Duplicate
    rows are counted separately. Without any labels, only rules can block a page. Empty input gives
    an empty result.
    """
    host = F.translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    parsed = pack_row(
        pages, host=host, path=_extract_url_part(2), is_bad=is_bad
    ).withColumn("shape", _to_path_pattern(F.col("path"), settings.depth))
    label_counts = parsed.groupBy("host", "shape", "is_bad").count()
    scored = join_lookup(
        parsed.drop("is_bad"),
        _build_templates(label_counts, settings),
        ["host", "shape"],
    )
    template_verdict = F.when(
        F.col("purity") >= settings.reject_purity, BLOCK
    ).otherwise(ALLOW)
    return unpack_row(
        scored.withColumn("rule", _match_longest_rule(rules)),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        template=F.col("template"),
        purity=F.col("purity"),
        verdict=F.coalesce("rule.verdict", template_verdict),
    )


def is_junk_page(html: Column | str, min_words: int = 20) -> Column:
    """Derive a weak label from the page text, for use on unlabelled crawls.

    A page is junk if under 70% of its words are plain words, or if its distinct word count is below
    twice the square root of its word count, which is too repetitive for prose. Returns null for
    pages with fewer than ``min_words`` words.
    """

    def is_junk_text(text: Column) -> Column:
        num_words = F.regexp_count(text, F.lit(WORD_PATTERN))
        num_plain = F.regexp_count(text, F.lit(_PLAIN_WORD_PATTERN))
        num_distinct = F.size(
            F.array_distinct(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        )
        return F.when(
            num_words >= min_words,
            (num_plain < 0.7 * num_words) | (num_distinct < 2 * F.sqrt(num_words)),
        )

    # Bind the text to a lambda variable so that markup is stripped once, not on every reference.
    return F.transform(
        F.array(F.regexp_replace(html, _MARKUP_PATTERN, " ")), is_junk_text
    )[0]


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _to_path_pattern(path: Column, depth: int | None) -> Column:
    """Replace IDs, numbers and any segments beyond ``depth`` with wildcards."""
    if depth is not None:
        path = F.regexp_replace(path, f"(?s)^((?:/[^/]*+){{{depth}}})/.*", "$1/**")
    return F.regexp_replace(
        F.regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules,
            key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK),
        )
    ]
    return F.coalesce(*rule_matches, F.lit(None)).cast(
        "struct<name: string, verdict: string>"
    )


def _build_templates(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return ``template`` and ``purity`` for each host and path pattern (``shape``).

    The trees of all hosts are built together, advancing one split per iteration.
    """
    patterns, metrics = measured_snapshot(
        patterns.groupBy("host", "shape").agg(
            F.expr("sum(count) AS pages"),
            F.expr("sum(if(is_bad IS NULL, 0, count)) AS labelled"),
            F.expr("sum(if(is_bad, count, 0)) AS bad"),
        ),
        purity=F.expr("try_divide(sum(bad), sum(labelled))"),
    )
    prior = F.lit(metrics["purity"] or 0.0)
    hosts = _aggregate_counts(patterns, "host").select(
        "host",
        F.lit("").alias("template"),
        _smoothed_purity(F.col("bad"), F.col("labelled"), prior, settings).alias(
            "purity"
        ),
    )
    # Identify nodes by a hash, since a template may be too long to repeat on every segment row.
    pending = join_lookup(patterns, hosts, ["host"]).selectExpr(
        "*", "sha2(host, 256) AS node", "size(split(shape, '/')) - 1 AS steps_left"
    )
    finished = []
    while True:
        advanced, metrics = measured_snapshot(
            _advance_to_next_split(pending, settings), left=F.max("steps_left")
        )
        finished.append(
            advanced.filter("steps_left = 0").select(
                "host", "shape", "template", "purity"
            )
        )
        if not metrics["left"]:
            return reduce(DataFrame.union, finished)
        pending = drop_size_estimate(advanced.filter("steps_left > 0"))


def _advance_to_next_split(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    """Advance each path pattern past the next split below its node, or to its end if that is first.

    A split (``fork``) is a level at which a branch differs significantly from its siblings. A node's
    patterns stay together until then, so a single pass aggregates all the intermediate levels.
    """
    branches = _aggregate_branches(patterns, settings)
    child_lookup = Lookup(
        _find_child_nodes(branches, settings), ["node", "level", "band"]
    )
    split_levels = child_lookup.rows.groupBy("node").agg(F.max("level").alias("fork"))
    significant_branches = branches.filter("band >= 0").select(
        "node", "level", "step", "band"
    )
    with_segments = (
        join_lookup(patterns, split_levels, ["node"])
        .withColumn("level", F.least("fork", "steps_left"))
        .withColumn(
            "step",
            F.expr("'/' || element_at(split(shape, '/'), level - steps_left - 1)"),
        )
    )
    with_bands = join_lookup(
        with_segments, significant_branches, ["node", "level", "step"]
    ).fillna({"band": -1})
    return child_lookup.join(with_bands).selectExpr(
        "host",
        "shape",
        "pages",
        "labelled",
        "bad",
        "template || coalesce(names, '') AS template",
        "coalesce(stop_purity, purity) AS purity",
        "sha2(node || band, 256) AS node",
        "steps_left - level AS steps_left",
    )


def _aggregate_branches(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return counts and ``band`` per path segment (``step``) and 1-based ``level`` below each node."""
    segments = patterns.selectExpr(
        "*",
        "posexplode(slice(split(shape, '/'), -greatest(steps_left, 1), steps_left))",
    ).selectExpr("*", "pos + 1 AS level", "'/' || col AS step")
    is_terminal = F.expr("any(level = steps_left) AS ends")
    branches = _aggregate_counts(
        segments, "node", "purity", "level", "step", also=[is_terminal]
    )
    level_totals = _aggregate_counts(segments, "node", "level").selectExpr(
        "node", "level", "labelled AS all_labelled", "bad AS all_bad"
    )
    return join_lookup(branches, level_totals, ["node", "level"]).withColumn(
        "band", _purity_band(settings)
    )


def _find_child_nodes(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the children at each node's next split, plus those above it where a path ends.

    Each child has the concatenated segment ``names`` from the node down to it, and its purity
    smoothed along that path.
    """
    min_segment = F.min("step")
    max_segment = F.max("step")
    name = (
        F.when(
            (min_segment == max_segment) & (F.sum("pages") >= settings.min_pages),
            min_segment,
        )
        .when(F.col("band") < 0, "/*")
        .otherwise(F.concat(min_segment, F.lit("|...")))
    )
    extra_aggs = [name.alias("name"), F.expr("any(ends) AS ends")]
    children = _aggregate_counts(
        branches, "node", "purity", "level", "band", also=extra_aggs
    )
    child = F.struct("level", "band", "name", "ends", "labelled", "bad")
    nodes = children.groupBy("node", "purity").agg(
        F.sort_array(F.collect_list(child)).alias("children"),
        F.expr("coalesce(min(level) FILTER (WHERE band >= 0), max(level)) AS fork"),
    )

    def is_split_or_terminal(child: Column) -> Column:
        return (child.level == F.col("fork")) | (
            child.ends & (child.level < F.col("fork"))
        )

    def update_purity(prior: Column, child: Column) -> Column:
        return _smoothed_purity(child.bad, child.labelled, prior, settings)

    def build_child_node(child: Column) -> Column:
        # Above the split, every level has exactly one child.
        node_path = F.array_append(F.slice("children", 1, child.level - 1), child)
        return F.struct(
            child.level.alias("level"),
            child.band.alias("band"),
            F.array_join(node_path["name"], "").alias("names"),
            F.aggregate(node_path, F.col("purity"), update_purity).alias("stop_purity"),
        )

    return nodes.select(
        "node",
        F.inline(
            F.transform(F.filter("children", is_split_or_terminal), build_child_node)
        ),
    )


def _purity_band(settings: TreeSettings) -> Column:
    """Return a branch's bad-page rate band. Siblings in the same band are merged.

    Branches that are too small or not significantly different go to the wildcard band, -1.
    """
    bad_rate = F.try_divide("bad", "labelled")
    pooled_rate = F.try_divide("all_bad", "all_labelled")
    sibling_labelled = F.col("all_labelled") - F.col("labelled")
    rate_diff = bad_rate - F.try_divide(
        F.col("all_bad") - F.col("bad"), sibling_labelled
    )
    # Two-proportion z-test of the branch against all its siblings.
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.try_divide(F.try_divide("all_labelled", "labelled"), sibling_labelled)
    )
    is_significant = rate_diff * rate_diff > settings.min_z_score**2 * variance
    band = F.least(
        F.floor(bad_rate * settings.purity_bands), F.lit(settings.purity_bands - 1)
    )
    return F.when(
        is_significant & (F.col("pages") >= settings.min_pages), band
    ).otherwise(-1)


def _aggregate_counts(
    df: DataFrame, *group_cols: str, also: Sequence[Column] = ()
) -> DataFrame:
    counts = [F.sum(name).alias(name) for name in ("pages", "labelled", "bad")]
    return df.groupBy(*group_cols).agg(*also, *counts)


def _smoothed_purity(
    num_bad: Column, num_labelled: Column, prior: Column, settings: TreeSettings
) -> Column:
    return (num_bad + settings.smoothing * prior) / (num_labelled + settings.smoothing)
