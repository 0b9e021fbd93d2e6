"""Judging URLs by hand-written rules and by a learned tree of path templates. Native expressions only."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from tallygrid.llm.text import ascii_lower, text_or_empty
from tallygrid.operators.joins import skew_safe_join, union_all
from tallygrid.operators.reuse import checkpoint_to_parquet, checkpoint_with_metrics

ALLOW, BLOCK = "allow", "block"
ANY_SEGMENT, ANY_TAIL = "*", "**"

# Parts of a path that are variable by their looks, and their wildcards, in the order in which they are tried.
WILDCARD_PATTERNS = {
    r"\b[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\b": "{id}",
    r"\b(?=[0-9]*+[a-f])(?=[a-f]*+[0-9])[0-9a-f]{8,}+\b": "{id}",
    r"(?<!%)(?<!%[0-9a-f])[0-9]+": "{n}",
}

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# What a page does not show as its own text. Whatever is left open runs to the end, so nothing is scanned twice.
_MARKUP_PATTERN = r"(?is)<(?:(script|style|nav|footer)\b.*?(?:</\1>|\z)|!--.*?(?:-->|\z)|[a-z/!][^>]*+>?)|&#?\w{1,32};|\s++"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """A verdict on the URLs of a host and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """How templates are formed and judged.

    A segment that fewer than ``min_support`` URLs share under their parent is variable. A branch with at least
    ``min_labels`` labels is merged into the wildcard if its share of bad URLs lies within ``merge_z`` standard errors
    of its siblings'. A template's purity is its share of bad labels after adding ``smoothing`` labels at its parent's
    purity; from ``reject_purity`` on it is rejected. Segments below ``max_depth`` form one wildcard.
    """

    min_support: int = 3
    min_labels: int = 5
    merge_z: float = 1.96
    smoothing: float = 5.0
    reject_purity: float = 0.8
    max_depth: int = 6


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    label: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, purity)`` for every row of ``(page_id, url)``.

    The longest rule that fits decides, and of equally long ones the first. Where none fits, the page is blocked if its
    template is rejected. The tree learns from ``label``, an expression over ``pages`` that is true for bad pages, false
    for good ones and null for the rest. A page without a label is labelled by its rule, if it has one.

    The host follows the first ``://`` and has A-Z in lower case; the path ends at ``?`` or ``#``. Both are empty for a
    null URL or one without ``://``, and such pages are judged together as one host. URLs may have any length. Every
    row counts and gets a result, also with a null or repeated id. Without any label nothing is rejected, and no rows
    give no rows.

    Pages are counted per host and shape of path before the tree is grown, so one host may hold most of them.
    """
    parts = pages.select(
        "page_id",
        ascii_lower(
            regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 1)
        ).alias("host"),
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 2).alias("path"),
        lit(label).cast("boolean").alias("label"),
    )
    ruled = parts.withColumns(
        {
            "rule": _match_longest_rule(rules),
            "shape": _normalise_path(col("path"), settings.max_depth),
        }
    )
    labelled = ruled.withColumn(
        "label", coalesce("label", col("rule.verdict") == BLOCK)
    )
    learned = when(col("purity") >= settings.reject_purity, BLOCK).otherwise(ALLOW)
    return skew_safe_join(
        ruled, _build_templates(labelled, settings), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", learned).alias("verdict"),
        "template",
        "purity",
    )


def lacks_prose(html: Column, min_letters: int = 100) -> Column:
    """A label for fetched pages, where none are given: bad if the page's own text has few letters, or mostly signs.

    One such label is often wrong, which is why only templates are judged by them. A null page has no label.
    """
    shown = regexp_replace(html.cast("string"), _MARKUP_PATTERN, "")
    letters = length(regexp_replace(shown, r"[^\p{L}\p{M}]++", ""))
    return letters < greatest(lit(min_letters), length(shown) / 2)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    fitting = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*fitting, lit(None).cast("struct<name: string, verdict: string>"))


def _normalise_path(path: Column, max_depth: int) -> Column:
    """The non-empty segments of a path in lower case, with wildcards for numbers and ids."""
    path = ascii_lower(path)
    for pattern, wildcard in WILDCARD_PATTERNS.items():
        path = regexp_replace(path, pattern, wildcard)
    segments = F.slice(regexp_extract_all(path, lit("[^/]+"), 0), 1, max_depth + 1)
    return transform(
        segments,
        lambda segment, depth: when(depth < max_depth, segment).otherwise(ANY_TAIL),
    )


def _build_templates(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """``(host, shape, template, purity)`` for every shape of path. All hosts' trees grow together, level by level."""
    shapes, labelled, bad, height = checkpoint_with_metrics(
        pages.groupBy("host", "shape").agg(
            count("*").alias("urls"),
            count("label").alias("labelled"),
            count_if("label").alias("bad"),
        ),
        F.sum("labelled"),
        F.sum("bad"),
        F.max(size("shape")),
    )
    overall = (
        (bad + settings.smoothing / 2) / (labelled + settings.smoothing)
        if labelled
        else 0.0
    )
    roots = _sum_counts(shapes, "host").select(
        "host", _smoothed_purity(lit(overall), settings).alias("purity")
    )
    growing = skew_safe_join(shapes, roots, ["host"]).withColumn("template", lit(""))
    finished = []
    for depth in range(height or 0):
        finished.append(growing.filter(size("shape") == depth))
        deeper = growing.filter(size("shape") > depth).withColumn(
            "segment", get("shape", depth)
        )
        growing = checkpoint_to_parquet(_descend(deeper, settings))
    return union_all([*finished, growing]).select("host", "shape", "template", "purity")


def _descend(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move every shape from its template to the child that its next ``segment`` belongs to."""
    parent = ["host", "template"]
    branches = checkpoint_to_parquet(_sum_counts(shapes, *parent, "purity", "segment"))
    families = branches.groupBy(*parent).agg(
        F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad")
    )
    is_variable = (col("urls") < settings.min_support) | _resembles_siblings(settings)
    named = skew_safe_join(branches, families, parent).withColumn(
        "child", when(is_variable, ANY_SEGMENT).otherwise(col("segment"))
    )
    children = _sum_counts(named, *parent, "purity", "child").select(
        *parent, "child", _smoothed_purity(col("purity"), settings).alias("purity")
    )
    moves = skew_safe_join(
        named.select(*parent, "segment", "child"), children, [*parent, "child"]
    )
    moved = skew_safe_join(shapes.drop("purity"), moves, [*parent, "segment"])
    return moved.withColumn("template", concat_ws("/", "template", "child")).drop(
        "segment", "child"
    )


def _resembles_siblings(settings: TreeSettings) -> Column:
    """A two-proportion z-test of a branch against the other branches of its parent finds no difference."""
    own = col("labelled")
    others = col("all_labelled") - col("labelled")
    gap = try_divide("bad", own) - try_divide(col("all_bad") - col("bad"), others)
    pooled = try_divide("all_bad", "all_labelled")
    variance = (
        pooled * (1 - pooled) * try_divide("all_labelled", own.cast("double") * others)
    )
    return (least(own, others) >= settings.min_labels) & (
        gap * gap <= settings.merge_z**2 * variance
    )


def _sum_counts(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])


def _smoothed_purity(prior: Column, settings: TreeSettings) -> Column:
    purity = try_divide(
        col("bad") + settings.smoothing * prior, col("labelled") + settings.smoothing
    )
    return coalesce(purity, prior)
