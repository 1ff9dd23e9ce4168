"""Extracting the main text of web pages with site style trees (after Yi, Liu and Li, KDD 2003).

Each host's page outlines are merged by node path. The tree is a table with one row per node, built by aggregation, so
even a host with a third of all pages is never processed in a single task. Node importance is based on entropy over
the ``m`` pages that contain the node:

* presentation importance is the base-``m`` entropy of the layout styles of its children;
* content importance is the length-weighted mean of one minus the base-``(m + 1)`` entropy of each block's distribution
  over pages. A block unique to one page has full weight, while a block on every page has almost none.

Entropy cannot distinguish reader comments or rotating ads from an article, and gives no signal for single-page hosts.
Text that the markup identifies as a link or boilerplate is therefore assigned an importance of 0.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    lit,
    ln,
    lower,
    md5,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from vitrine.llm.batches import as_strings, sliced_udf
from vitrine.llm.html_outline import Outline
from vitrine.llm.tables import attach, alias_columns, null_to_empty
from vitrine.operators.frames import union_by_name
from vitrine.operators.skew import join_with_lookup
from vitrine.sources.scratch import materialize, temp_scratch_folder

# A subtree is pruned unless its importance exceeds this fraction of the importance of the page's main subtree.
THRESHOLD = 0.5

# With ``l`` styles, a node's own presentation makes up ``1 - _ATTENUATION ** l`` of its importance.
_ATTENUATION = 0.9

# Share of its parent's informative text a child needs to be the main subtree. An anchor is a headline or article node.
_SHARE_WITH_ANCHOR = 1 / 3
_SHARE_WITHOUT_ANCHOR = 0.85

# A headline at or below this importance is treated as the site name rather than an anchor.
_ANCHOR_IMPORTANCE = 0.5

_NODE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "parent": pa.int32(),
        "style": pa.int64(),
        "is_anchor": pa.bool_(),
    }
)
_FEATURE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "feature": pa.int64(),
        "chars": pa.int32(),
        "eligible": pa.int32(),
    }
)
_PAGE_STRUCTURE_TYPE = pa.struct(
    {"nodes": pa.list_(_NODE_TYPE), "features": pa.list_(_FEATURE_TYPE)}
)
_NODE_INDICES_TYPE = pa.list_(pa.int32())


def _hash(data: bytes, seed: int = 0) -> int:
    return xxh3_64_intdigest(data, seed) >> 1


def _parse_page_structure(html: str, site: str) -> tuple[list[tuple], list[tuple]]:
    """Return a page's nodes, keyed by a hash of site and path, and its distinct blocks, hashed with digits removed."""
    outline, nodes = Outline(html), []
    for node in outline.nodes:
        path_hash = (
            _hash(node.label.encode(), nodes[node.parent][0])
            if nodes
            else _hash(site.encode())
        )
        nodes.append(
            (
                path_hash,
                node.parent,
                _hash(" ".join(node.style).encode()),
                node.is_article or node.has_headline,
            )
        )
    chars, eligible_chars = Counter(), Counter()
    for block in outline.blocks:
        text = block.text.encode()
        feature = nodes[block.node][0], _hash(
            text.translate(None, b"0123456789.,:-/% ") or text
        )
        chars[feature] += len(block.text)
        eligible_chars[feature] += (
            0 if outline.nodes[block.node].is_furniture else block.unlinked
        )
    return nodes, [
        (*feature, chars[feature], eligible_chars[feature]) for feature in chars
    ]


def _parse_page_structures(pages: pa.Array, sites: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_parse_page_structure, as_strings(pages), as_strings(sites))),
        _PAGE_STRUCTURE_TYPE,
    )


def _build_style_trees(structures: DataFrame) -> DataFrame:
    """Compute each node's style count, presentation importance, and mean total and informative characters per page."""
    styles = (
        structures.select(inline("nodes"))
        .groupBy("node", "style")
        .agg(count("*").alias("pages"))
    )
    features = (
        structures.select(inline("features"))
        .groupBy("node", "feature")
        .agg(
            *alias_columns(
                chars=F.sum("chars"), eligible=F.sum("eligible"), entropy=ln(count("*"))
            )
        )
    )
    m = F.sum("pages")
    informative_chars = F.sum("eligible") - F.sum(
        col("eligible") * col("entropy")
    ) / ln(m + 1)
    aggregations = alias_columns(
        n_styles=count("style"),
        presentation=when(
            m > 1, 1 - F.sum(col("pages") * ln("pages")) / (m * ln(m))
        ).otherwise(1.0),
        own_chars=zeroifnull(F.sum("chars") / m),
        own_informative=zeroifnull(informative_chars / m),
    )
    return union_by_name(styles, features).groupBy("node").agg(*aggregations)


@dataclass
class _SubtreeStats:
    """A page node with its site-level statistics and the totals for its subtree on that page."""

    number: int
    parent: int
    is_anchor: bool
    n_styles: int
    presentation: float
    own_chars: float
    own_informative: float
    chars: float = 0.0
    informative: float = 0.0
    importance: float = 0.0
    holds_anchor: bool = False
    children: list[_SubtreeStats] = field(default_factory=list)

    def add_up(self) -> None:
        self.children = [child for child in self.children if child.informative]
        self.chars = self.own_chars + sum(child.chars for child in self.children)
        self.informative = self.own_informative + sum(
            child.informative for child in self.children
        )
        if self.informative:
            content = self.own_informative + sum(
                child.importance * child.chars for child in self.children
            )
            weight = _ATTENUATION**self.n_styles if self.children else 1
            self.importance = (
                weight * content / self.chars + (1 - weight) * self.presentation
            )
            self.is_anchor &= self.importance > _ANCHOR_IMPORTANCE
            self.holds_anchor = self.is_anchor or any(
                child.holds_anchor for child in self.children
            )

    def main_child(self) -> _SubtreeStats | None:
        """Return the child that contains the whole article, or None."""
        candidates = [
            child for child in self.children if child.holds_anchor == self.holds_anchor
        ]
        if (
            self.is_anchor
            or not candidates
            or (self.own_informative and not self.holds_anchor)
        ):
            return None
        best = max(candidates, key=lambda child: child.informative)
        min_share = _SHARE_WITH_ANCHOR if self.holds_anchor else _SHARE_WITHOUT_ANCHOR
        return best if best.informative >= min_share * self.informative else None


def _select_content_nodes(nodes: list[dict], threshold: float) -> list[int]:
    """Return the indices of a page's main content nodes."""
    subtrees = [_SubtreeStats(**node) for node in nodes]
    for subtree in reversed(subtrees):
        subtree.add_up()
        if subtree.number:
            subtrees[subtree.parent].children.append(subtree)
    content_root = subtrees[0]
    while child := content_root.main_child():
        content_root = child
    cutoff, retained = threshold * content_root.importance, [content_root]
    for subtree in retained:
        retained += [child for child in subtree.children if child.importance > cutoff]
    return [
        subtree.number
        for subtree in retained
        if subtree.own_informative > cutoff * subtree.own_chars
    ]


def _prune_pages(threshold: float, pages: pa.Array) -> pa.Array:
    return pa.array(
        [_select_content_nodes(nodes.as_py(), threshold) for nodes in pages],
        _NODE_INDICES_TYPE,
    )


def _extract_node_texts(pages: pa.Array, important: pa.Array) -> pa.Array:
    pages_with_nodes = zip(as_strings(pages), map(set, important.to_pylist()))
    return pa.array(
        [
            " ".join(b.text for b in Outline(html).blocks if b.node in nodes)
            for html, nodes in pages_with_nodes
        ]
    )


def _site_key() -> Column:
    """Return the lowercased URL host, falling back to an HTML hash so that a page without a host is its own site."""
    host = lower(
        regexp_extract(
            "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    )
    return coalesce(nullif(host, lit("")), md5(null_to_empty("html")))


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Extract the main content of each page's ``html`` into ``text``, using the style tree of its ``url`` host.

    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in page order.
    ``main_nodes`` lists the source nodes in the page's ``Outline``. Both columns replace any with the same name.

    Pages with null, empty or only boilerplate content get an empty string. A page without a parseable URL is scored
    in isolation. Identical pages from the same host count once and get the same result.
    """
    join_key = {"page": unhex(md5(concat_ws(" ", _site_key(), "html")))}
    structure = sliced_udf(_parse_page_structures, _PAGE_STRUCTURE_TYPE)(
        "html", _site_key()
    )
    with temp_scratch_folder(pages.sparkSession) as scratch_dir:
        parsed = pages.select(
            *alias_columns(
                **join_key, nodes=structure["nodes"], features=structure["features"]
            )
        )
        structures = materialize(parsed.dropDuplicates(["page"]), scratch_dir)
        nodes = structures.select(
            "page", posexplode("nodes").alias("number", "own")
        ).select("page", "number", "own.*")
        trees = materialize(_build_style_trees(structures), scratch_dir)
        node_stats = struct(
            "number", "parent", "is_anchor", *trees.drop("node").columns
        )
        scored_nodes = join_with_lookup(nodes, trees, "node", "inner", spread_by="page")
        by_page = scored_nodes.groupBy("page").agg(
            sort_array(collect_list(node_stats)).alias("nodes")
        )
        content_nodes = by_page.select(
            "page",
            sliced_udf(partial(_prune_pages, threshold), _NODE_INDICES_TYPE)(
                "nodes"
            ).alias("main_nodes"),
        )
        return attach(pages, join_key, content_nodes).withColumn(
            "text", sliced_udf(_extract_node_texts, pa.string())("html", "main_nodes")
        )
