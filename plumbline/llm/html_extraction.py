"""Main-text extraction by consensus among the pages of a host.

Scoring a page in isolation is unreliable: its comments may be longer than its article. Since a host's pages share a few
templates, each page votes for the tag-and-class path of its best container, and the consensus paths are then used for
extraction. A path is rejected if too few of the pages that contain it vote for it, so outlier votes from a common
template cannot outweigh the pages of a rare one. A host may have any number of consensus paths, which are joined to
pages on host and path.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    regexp_extract,
    trim,
    xxhash64,
)

from plumbline.llm.html_candidates import ParsedPage
from plumbline.llm.rows import ROW_ID_EXPR
from plumbline.llm.texts import decode_utf8, slices, make_text_udf, utf8_bytes
from plumbline.operators.grouping import aggregate
from plumbline.operators.joins import LookupSpec, lookup
from plumbline.session import scratch_table

MIN_VOTES = 2
MIN_SUPPORT = 1 / 3
HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
PAGE_VOTE_TYPE = pa.struct(
    {
        "chosen": pa.int64(),
        "steps": pa.string(),
        "votes": pa.bool_(),
        "offered": pa.list_(pa.int64()),
    }
)
EXTRACTION_TYPE = pa.struct({"text": pa.string(), "by_consensus": pa.bool_()})

# Safe as a sentinel because path hashes are never negative.
_NO_CONSENSUS = -1


def learn_host_paths(
    pages: DataFrame, *, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return the consensus paths with their ``host``, ``path`` hash, ``votes`` and human-readable ``steps``.

    A path needs at least ``MIN_VOTES`` votes, from at least a ``MIN_SUPPORT`` fraction of the pages that contain it.
    Pages with no host or no text do not vote. Duplicate rows each count as a vote.
    """
    return _select_consensus_paths(_collect_page_votes(pages, url_col, html_col))


def extract_main_text(
    pages: DataFrame,
    paths: DataFrame | None = None,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return the id, URL, article ``text`` and ``by_consensus`` flag for every input row, including duplicates.

    Each page uses the most-voted of its host's consensus paths that it contains, with ties broken by the lower hash.
    If it contains none, it falls back to its own best container. Pass ``paths`` to reuse the output of
    :func:`learn_host_paths` from an earlier crawl.

    Blocks are joined with newlines, character references are decoded, and whitespace is collapsed. Null or empty HTML,
    or HTML with no article, produces empty text. Long pages are not truncated, other columns are ignored, and an empty
    input returns no rows.
    """
    page_votes = scratch_table(_collect_page_votes(pages, url_col, html_col), "ballots")
    overrides = scratch_table(
        _find_path_overrides(
            page_votes, _select_consensus_paths(page_votes) if paths is None else paths
        ),
        "rulings",
    )
    keyed_pages = pages.select(
        col(id_col).alias("id"),
        col(url_col).alias("url"),
        utf8_bytes(html_col).alias("html"),
        _page_hash(url_col, html_col),
    )
    with_overrides = lookup(
        keyed_pages,
        LookupSpec.by(overrides, "page"),
        spread_by=ROW_ID_EXPR,
        like=page_votes,
    )
    extract_udf = arrow_udf(
        _extract_batches, "text string, by_consensus boolean"
    ).asNondeterministic()
    extracted = with_overrides.select(
        "id", "url", extract_udf("html", "path").alias("extract")
    )
    return extracted.select(
        col("id").alias(id_col), col("url").alias(url_col), "extract.*"
    )


def _host(url_col: str) -> Column:
    return regexp_extract(
        lower(trim(coalesce(url_col, lit("")))), HOST_PATTERN, 1
    ).alias("host")


def _page_hash(url_col: str, html_col: str) -> Column:
    return xxhash64(_host(url_col), utf8_bytes(html_col)).alias("page")


def _collect_page_votes(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """Return each ``page`` with its ``host``, ``PAGE_VOTE_TYPE`` fields and a ``layout`` hash of its candidate paths."""
    vote_udf = make_text_udf(
        lambda: _compute_vote_batch,
        "chosen long, steps string, votes boolean, offered array<long>",
    )
    page_votes = pages.select(
        _page_hash(url_col, html_col),
        _host(url_col),
        vote_udf(html_col).alias("ballot"),
    )
    return page_votes.selectExpr(
        "page", "host", "ballot.*", "xxhash64(host, ballot.offered) AS layout"
    )


def _select_consensus_paths(page_votes: DataFrame) -> DataFrame:
    candidate_paths = page_votes.filter("votes AND host != ''").selectExpr(
        "host", "chosen", "steps", "explode(offered) AS path"
    )
    steps_expr = "array_min(collect_set(IF(path = chosen, steps, NULL))) AS steps"
    vote_counts = aggregate(
        candidate_paths,
        ["host", "path"],
        "count(*) AS pages",
        "count_if(path = chosen) AS votes",
        steps_expr,
    )
    return vote_counts.filter(
        col("votes") >= greatest(lit(MIN_VOTES), MIN_SUPPORT * col("pages"))
    ).drop("pages")


def _find_path_overrides(
    page_votes: DataFrame, consensus_paths: DataFrame
) -> DataFrame:
    """Return the consensus ``path`` for each ``page`` that chose a different one, or ``_NO_CONSENSUS`` if it has none.

    Most pages agree with their host's consensus, so the result is often small enough to avoid shuffling the HTML.
    """
    layouts = scratch_table(
        page_votes.select("layout", "host", "offered").distinct(), "layouts"
    )
    candidate_paths = layouts.selectExpr("layout", "host", "explode(offered) AS path")
    matched_paths = lookup(
        candidate_paths,
        LookupSpec.by(consensus_paths.drop("steps"), "host", "path"),
        spread_by="layout",
        how="inner",
    )
    best_paths = scratch_table(
        aggregate(
            matched_paths, ["layout"], "min_by(path, struct(-votes, path)) AS path"
        ),
        "agreed-paths",
    )
    mismatched_pages = lookup(
        page_votes, LookupSpec.by(best_paths, "layout"), spread_by=ROW_ID_EXPR
    ).filter("path IS DISTINCT FROM chosen")
    return aggregate(
        mismatched_pages, ["page"], f"coalesce(min(path), {_NO_CONSENSUS}) AS path"
    )


def _compute_vote_batch(pages: pa.Array) -> pa.Array:
    page_votes = []
    for parsed in map(ParsedPage, decode_utf8(pages).to_pylist()):
        best = parsed.candidates[0]
        candidate_paths = sorted({candidate.path for candidate in parsed.candidates})
        page_votes.append(
            (best.path, parsed.describe(best), bool(parsed.text(best)), candidate_paths)
        )
    return pa.array(page_votes, PAGE_VOTE_TYPE)


def _extract_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for pages, overrides in batches:
        for chunk in slices(pages):
            yield pa.array(
                list(
                    map(
                        _extract_article,
                        decode_utf8(pages[chunk]).to_pylist(),
                        overrides[chunk].to_pylist(),
                    )
                ),
                EXTRACTION_TYPE,
            )


def _extract_article(page: str, ruling: int | None) -> tuple[str, bool]:
    parsed = ParsedPage(page)
    matches = (candidate for candidate in parsed.candidates if candidate.path == ruling)
    return parsed.text(next(matches, parsed.candidates[0])), ruling != _NO_CONSENSUS
