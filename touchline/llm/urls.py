"""Classify URLs with explicit rules, falling back to a tree of path templates learned for each host.

The tree is built level by level with built-in expressions, on one row per host and path shape. Skewed hosts are
therefore pre-aggregated before any shuffle, and are only joined back to their URLs in a join that Spark can split.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    first,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from touchline.scratch import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = r"(?<![0-9A-Za-z-])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])"
_COUNT_COLUMNS = ("urls", "labelled", "bad")

# Keywords that indicate gambling, drug, adult and link-farm pages.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


class Rule(NamedTuple):
    """Matches URLs on ``host`` (given in lowercase) or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Hyperparameters for learning path templates.

    ``depth``: maximum tree depth; the last level holds the rest of the path. ``min_urls``: segments with fewer URLs
    become wildcards. ``z_score``: how far a branch's bad-label rate must be from that of its siblings to avoid being
    merged. ``smoothing``: the weight of the parent's purity in a branch's own, as a pseudo-count of labels; hosts are
    smoothed towards ``prior``. ``max_purity``: templates with a higher smoothed bad-label rate are blocked.
    """

    depth: int = 5
    min_urls: int = 5
    z_score: float = 2.58
    smoothing: float = 4.0
    prior: float = 0.1
    max_purity: float = 0.7


def label_by_content(html: Column, keywords: Sequence[str] = SPAM_WORDS) -> Column:
    """Return a noisy label: whether the page contains any of ``keywords``, or null if it wasn't fetched."""
    return html.rlike(rf"(?i)\b(?:{'|'.join(keywords)})\b")


def _normalize_path(path: Column, depth: int) -> Column:
    """Split a path into segments, replacing long identifiers and numbers with placeholders."""
    normalized = regexp_replace(
        regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return split(btrim(normalized, lit("/")), "/+", depth)


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _smoothed_purity(parent_purity: Column, config: TemplateTreeConfig) -> Column:
    return (F.sum("bad") + config.smoothing * parent_purity) / (
        F.sum("labelled") + config.smoothing
    )


def _differs_from_siblings(z_score: float) -> Column:
    """Compare a branch with its siblings using a two-proportion z-test. Null if either side has no labels."""
    sibling_labelled = col("parent_labelled") - col("labelled")
    pooled_rate = try_divide("parent_bad", "parent_labelled")
    rate_diff = try_divide("bad", "labelled") - try_divide(
        col("parent_bad") - col("bad"), sibling_labelled
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), "labelled") + try_divide(lit(1), sibling_labelled))
    )
    return rate_diff * rate_diff > z_score**2 * variance


def _extend_templates(
    shapes_df: DataFrame, level: int, config: TemplateTreeConfig
) -> DataFrame:
    """Extend each shape's ``template`` by one level, and smooth its ``purity`` towards that of its parent."""
    parent_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    shapes_df = shapes_df.withColumn(
        "segment", coalesce(concat(lit("/"), get("shape", level)), lit(""))
    )
    branches_df = shapes_df.groupBy(*branch_keys).agg(
        *_sum_counts(), first("purity").alias("parent_purity")
    )

    is_distinctive = (col("urls") == col("parent_urls")) | _differs_from_siblings(
        config.z_score
    )
    keep_segment = (col("segment") == "") | (
        col("urls") >= config.min_urls
    ) & is_distinctive
    branch_steps_df = branches_df.join(
        branches_df.groupBy(*parent_keys).agg(*_sum_counts("parent_")), parent_keys
    ).withColumn("step", when(keep_segment, col("segment")).otherwise("/*"))
    step_purity_df = branch_steps_df.groupBy(*parent_keys, "step").agg(
        # A step that covers all of its parent's labels adds no evidence, so it inherits the parent's purity.
        when(F.sum("labelled") == first("parent_labelled"), first("parent_purity"))
        .otherwise(_smoothed_purity(first("parent_purity"), config))
        .alias("purity")
    )
    steps_df = branch_steps_df.select(*branch_keys, "step").join(
        step_purity_df, [*parent_keys, "step"]
    )
    return (
        shapes_df.drop("purity")
        .join(steps_df, branch_keys)
        .select(
            "host",
            "shape",
            *_COUNT_COLUMNS,
            concat("template", "step").alias("template"),
            "purity",
        )
    )


def _learn_templates(urls_df: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the learned ``template`` and ``purity`` for each ``host`` and ``shape``."""
    counts = (
        count("*").alias("urls"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    shapes_df = materialize(urls_df.groupBy("host", "shape").agg(*counts))
    num_levels = shapes_df.agg(F.max(size("shape"))).first()[0] or 0
    roots_df = shapes_df.groupBy("host").agg(
        _smoothed_purity(lit(config.prior), config).alias("purity")
    )
    shapes_df = shapes_df.join(materialize(roots_df), "host").withColumn(
        "template", lit("")
    )
    for level in range(num_levels):
        shapes_df = materialize(_extend_templates(shapes_df, level, config))
    return shapes_df.select("host", "shape", "template", "purity")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule. Ties go to the first one listed."""
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def classify_urls(
    pages_df: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``is_bad`` is the label, null for unlabelled rows. Under each parent, branches that are rare or statistically
    similar to their siblings are merged into ``*``. A URL's verdict (allow or block) comes from the longest matching
    rule, falling back to its template, regardless of its own label.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``. Both are
    empty if ``url`` is null or has no ``://``. Hosts without labels are allowed, as is a purity equal to the
    threshold. URLs are not truncated, duplicate rows are each counted and classified, null ids are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    urls_df = pages_df.select(
        "page_id",
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        is_bad.cast("boolean").alias("is_bad"),
    ).withColumn("shape", _normalize_path(col("path"), config.depth))

    template_verdict = when(col("purity") > config.max_purity, "block").otherwise(
        "allow"
    )
    verdict = coalesce("fitting.verdict", template_verdict).alias("verdict")
    return (
        urls_df.join(_learn_templates(urls_df, config), ["host", "shape"], "left")
        .withColumn("fitting", _match_longest_rule(rules))
        .select(
            "page_id", "host", "path", "fitting.rule", verdict, "template", "purity"
        )
    )
