"""Exact substring deduplication: remove every long substring that occurs more than once in the corpus.

Two suffixes can share a long prefix only if their first windows have the same anchor (see ``fragments``). Suffixes are
therefore partitioned by anchor into buckets of bounded size, and each bucket merges the Burrows-Wheeler transforms of
its shards to find the repeated intervals (see ``bwt``). Three optimizations limit shuffle size and skew:

- A fragment whose anchor occurs only once in the corpus cannot contain a repeat and is filtered out early.
- Identical fragments are deduplicated and shuffled once, with an occurrence count.
- Fragments with a skewed anchor are salted across several buckets. Each bucket finds its local repeats and forwards
  one occurrence of every window. These are split again with longer n-grams to find repeats across buckets.
  The final n-gram is the whole window, so equal windows become identical fragments and no skew remains.

All occurrences of a passage shared by many documents have the same anchor and digest, so joins on those columns salt
hot keys. The final join is also salted, to handle large numbers of duplicate rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from plumbline.llm import fragments
from plumbline.llm.rows import ROW_ID_EXPR, ROW_KEY_COLUMNS, row_key
from plumbline.llm.steps import materialize
from plumbline.llm.texts import evaluate_once, slices, utf8_bytes
from plumbline.operators.joins import LookupSpec, lookup
from plumbline.session import shuffle_partitions

MIN_BYTES = 200
BUCKET_BYTES = 1 << 18
PART_WINDOWS = 1 << 20
CUT_SLICE_BYTES = 1 << 16
DIGEST = ["digest_high", "digest_low"]
# Identifies a text chunk by the key of its source document or fragment and its byte offset (origin) in that source.
PART = [*ROW_KEY_COLUMNS, "origin"]


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in ``docs``.

    All occurrences are removed, including the first, so duplicate rows lose their entire text. Matches may overlap or
    occur within one document, but never cross document boundaries. Null, empty and shorter texts have nothing removed.
    Returns one row per input row: ``document`` (the input row as a struct), ``n_bytes``, ``spans`` (the sorted, maximal
    removed intervals as ``start`` and ``stop``) and ``kept`` (the remaining bytes, possibly with partial characters).
    Long texts are not truncated, other columns are preserved in ``document``, and empty input returns no rows.
    """
    spans = find_repeated_spans(
        docs, min_bytes, id_col=id_col, text_col=text_col, bucket_bytes=bucket_bytes
    )
    keyed_docs = docs.select(*row_key(id_col, text_col), struct("*").alias("document"))
    text = utf8_bytes(col("document")[text_col])
    doc_spans = coalesce("spans", array())
    return lookup(
        keyed_docs, LookupSpec.by(spans, *ROW_KEY_COLUMNS), spread_by=ROW_ID_EXPR
    ).select(
        "document",
        length(text).cast("long").alias("n_bytes"),
        doc_spans.alias("spans"),
        evaluate_once(text, lambda data: _remove_spans(data, doc_spans)).alias("kept"),
    )


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``docs`` with text cleaned by :func:`remove_repeated_substrings` and partial UTF-8 characters removed.

    Documents whose entire text is removed are dropped. Documents without repeats are unchanged, even if null or empty.
    """
    with_spans = remove_repeated_substrings(
        docs, min_bytes, id_col=id_col, text_col=text_col
    )
    original = col("document")[text_col]
    cleaned = evaluate_once(
        utf8_bytes(original),
        lambda data: _remove_spans(
            data, _expand_to_char_boundaries(data, col("spans"))
        ),
    )
    remaining_text = when(size("spans") == 0, original).otherwise(
        cleaned.cast("string")
    )
    # Exploding a single-element array stops Spark from re-evaluating the span removal for the filter.
    cleaned_docs = with_spans.select(
        "document", "spans", explode(array(remaining_text)).alias("rest")
    )
    filtered = cleaned_docs.filter("size(spans) = 0 OR rest != ''")
    return filtered.select(
        [
            (filtered.rest if name == text_col else filtered.document[name]).alias(name)
            for name in docs.columns
        ]
    )


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int,
    *,
    id_col: str,
    text_col: str,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return ``ROW_KEY_COLUMNS`` and ``spans`` for documents with repeats. Very long texts are searched in chunks."""
    if not 1 <= min_bytes <= fragments.MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must lie between 1 and {fragments.MAX_WINDOW_BYTES}."
        )
    full_texts = docs.select(
        *row_key(id_col, text_col), utf8_bytes(text_col).alias("text")
    )
    chunk_expr = f"struct(origin, substring(text, origin + 1, {PART_WINDOWS + min_bytes - 1}) AS text)"
    texts = full_texts.selectExpr(
        *ROW_KEY_COLUMNS,
        f"inline(transform(sequence(0L, length(text), {PART_WINDOWS}), origin -> {chunk_expr}))",
    )
    ngram_sizes = sorted({max(1, min_bytes * tenths // 10) for tenths in (3, 9, 10)})
    return _merge_overlapping_spans(
        _find_spans(texts, min_bytes, ngram_sizes, bucket_bytes)
    )


def _find_spans(
    texts: DataFrame, window: int, ngram_sizes: Sequence[int], bucket_bytes: int
) -> DataFrame:
    """Return spans (``ROW_KEY_COLUMNS``, ``start``, ``stop``) covering exactly the repeated windows. They may overlap."""
    locations = _find_shared_anchor_locations(texts, window, ngram_sizes[0])
    salts = ceil(F.sum("length") * 2 / bucket_bytes) if len(ngram_sizes) > 1 else lit(1)
    unique_fragments = _deduplicate_fragments(locations, texts, salts)
    total_bytes, has_skew = unique_fragments.selectExpr(
        "coalesce(sum(length), 0)", "max(salts) > 1"
    ).first()
    merged = materialize(
        _merge_in_buckets(
            unique_fragments, window, buckets=total_bytes // bucket_bytes + 1
        ),
        "merged-buckets",
    )
    spans = merged.filter("text IS NULL").drop("text")
    if has_skew:
        next_round_texts = merged.filter("text IS NOT NULL").withColumnRenamed(
            "start", "origin"
        )
        spans = spans.unionByName(
            _find_spans(next_round_texts, window, ngram_sizes[1:], bucket_bytes)
        )
    by_digest = LookupSpec.by(
        _merge_overlapping_spans(spans).toDF(*DIGEST, "spans"), *DIGEST
    )
    with_spans = lookup(locations, by_digest, spread_by=ROW_ID_EXPR, how="inner")
    exploded = with_spans.select(*PART, "start", inline("spans").alias("first", "last"))
    return exploded.selectExpr(
        *ROW_KEY_COLUMNS,
        "origin + start + first AS start",
        "origin + start + last AS stop",
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per row key."""
    grouped = spans.groupBy(ROW_KEY_COLUMNS).agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    sorted_bounds = grouped.selectExpr(
        *ROW_KEY_COLUMNS,
        "sort_array(spans.start) AS starts",
        "sort_array(spans.stop) AS stops",
    )
    merge_expr = """arrays_zip(
        filter(starts, (start, i) -> i = 0 OR start > get(stops, i - 1)),
        filter(stops, (stop, i) -> i = size(stops) - 1 OR stop < get(starts, i + 1)))"""
    merged_spans = expr(merge_expr).cast("array<struct<start: int, stop: int>>")
    return materialize(
        sorted_bounds.select(*ROW_KEY_COLUMNS, merged_spans.alias("spans")), "spans"
    )


def _find_shared_anchor_locations(
    texts: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    """Return the locations of fragments whose anchor occurs more than once."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"], CUT_SLICE_BYTES):
                columns = fragments.split_fragments(
                    batch["text"][row_slice], window, ngram_size
                )._asdict()
                source_keys = batch[row_slice].select(PART).take(columns.pop("text"))
                yield pa.record_batch(dict(zip(PART, source_keys.columns)) | columns)

    schema = ", ".join(
        f"{name} long" for name in (*PART, *fragments.FragmentBounds._fields[1:])
    )
    locations = materialize(
        texts.select(*PART, "text").mapInArrow(split_batches, schema), "fragment-places"
    )
    shared_anchors = (
        locations.groupBy("anchor")
        .agg(F.sum("sightings").alias("total"))
        .filter("total > 1")
        .select("anchor")
    )
    by_anchor = LookupSpec.by(materialize(shared_anchors, "shared-anchors"), "anchor")
    return materialize(
        lookup(
            locations.drop("sightings"),
            by_anchor,
            spread_by=ROW_ID_EXPR,
            how="left_semi",
        ),
        "shared-places",
    )


def _deduplicate_fragments(
    locations: DataFrame, texts: DataFrame, salts: Column
) -> DataFrame:
    """Return each distinct fragment with its ``text``, occurrence count (``copies``) and anchor salt count (``salts``)."""
    distinct = locations.groupBy(*DIGEST, "anchor", "length").agg(
        count("*").alias("copies"), F.min(struct(*PART, "start")).alias("place")
    )
    distinct = materialize(
        distinct.select("*", "place.*").drop("place"), "distinct-places"
    )
    skewed_anchors = (
        distinct.groupBy("anchor").agg(salts.alias("salts")).filter("salts > 1")
    )
    with_salts = lookup(
        distinct,
        LookupSpec.by(materialize(skewed_anchors, "crowds"), "anchor"),
        spread_by=ROW_ID_EXPR,
    ).fillna({"salts": 1})
    by_text = with_salts.groupBy(PART).agg(
        collect_list(struct(*with_salts.drop(*PART).columns)).alias("wanted")
    )
    joined = texts.select(*PART, "text").dropDuplicates(PART).join(by_text, PART)

    def extract_fragments(data: Column) -> Column:
        return transform(
            "wanted",
            lambda fragment: fragment.withField(
                "text", substring(data, fragment.start + 1, fragment.length)
            ),
        )

    return materialize(
        joined.select(inline(evaluate_once("text", extract_fragments))).drop("start"),
        "fragments",
    )


def _merge_in_buckets(
    unique_fragments: DataFrame, window: int, buckets: int
) -> DataFrame:
    """Return fragment spans keyed by digest. ``text`` is null for repeats and set for spans needing another round."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        texts = bucket["text"].combine_chunks()
        keys = bucket.select(DIGEST)

        def spans_to_table(
            spans: fragments.Spans, span_texts: list[bytes | None]
        ) -> pa.Table:
            columns = [
                *keys.take(spans.fragment).columns,
                spans.start,
                spans.stop,
                pa.array(span_texts, pa.binary()),
            ]
            return pa.table(columns, [*ROW_KEY_COLUMNS, "start", "stop", "text"])

        repeated, first_seen = fragments.find_duplicate_windows(
            texts, bucket["copies"].to_numpy(), window
        )
        is_salted = bucket["salts"].to_numpy()[first_seen.fragment] > 1
        pending_spans = fragments.Spans(*(column[is_salted] for column in first_seen))
        pending_texts = [
            texts[fragment].as_py()[start:stop]
            for fragment, start, stop in zip(*pending_spans)
        ]
        return pa.concat_tables(
            [
                spans_to_table(repeated, [None] * len(repeated.start)),
                spans_to_table(pending_spans, pending_texts),
            ]
        )

    num_partitions = min(shuffle_partitions(unique_fragments.sparkSession), buckets)
    bucketed = unique_fragments.selectExpr(
        "*", f"pmod(xxhash64(anchor, pmod(digest_low, salts)), {buckets}) AS bucket"
    )
    grouped = (
        bucketed.drop("anchor", "length")
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
    )
    return grouped.applyInArrow(
        process_bucket,
        f"{ROW_KEY_COLUMNS[0]} long, {ROW_KEY_COLUMNS[1]} long, start long, stop long, text binary",
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside ``spans``, which must be sorted."""
    starts = concat(array(lit(0)), spans["stop"])
    stops = concat(spans["start"], array(length(text)))
    gaps = zip_with(
        starts,
        stops,
        lambda start, stop: substring(text, start + 1, stop - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def _expand_to_char_boundaries(text: Column, spans: Column) -> Column:
    """Expand both ends of each span to the nearest UTF-8 character boundary."""

    def find_boundary(position: Column, step: int) -> Column:
        nearest = position + 3 * step
        for distance in (2, 1, 0):
            is_continuation_byte = substring(
                text, position + distance * step + 1, 1
            ).between(b"\x80", b"\xbf")
            nearest = when(is_continuation_byte, nearest).otherwise(
                position + distance * step
            )
        return nearest

    return transform(
        spans,
        lambda span: struct(
            find_boundary(span.start, -1).alias("start"),
            find_boundary(span.stop, 1).alias("stop"),
        ),
    )
