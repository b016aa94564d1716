"""Match many phrases against many texts using equi-joins instead of a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions.literals import literal
from plumbline.operators.grouping import aggregate
from plumbline.operators.joins import LookupSpec, lookup

_WORD_PATTERN = literal(r"[\p{L}\p{Nd}]+")


def normalize_words(text: str) -> str:
    """Return an expression for the lowercased alphanumeric tokens in ``text``, space-separated; null if it has none."""
    return f"nullif(array_join(regexp_extract_all(lower({text}), {_WORD_PATTERN}, 0), ' '), '')"


def candidate_phrases(texts_df: DataFrame, phrases_df: DataFrame) -> DataFrame:
    """Return one row per text and distinct n-gram that could match a phrase, keeping the text's other columns.

    ``texts_df`` has a unique ``words`` column and ``phrases_df`` has a ``phrase`` column, both from
    :func:`normalize_words`. An n-gram is a candidate if some phrase has the same first word and word count, so the
    number of candidates grows linearly with text length rather than quadratically.
    """
    lengths_df = aggregate(
        phrases_df.filter("phrase IS NOT NULL"),
        ["substring_index(phrase, ' ', 1) AS word"],
        "collect_set(size(split(phrase, ' '))) AS lengths",
    )
    keyed_df = texts_df.filter("words IS NOT NULL").selectExpr(
        "*", "unhex(md5(words)) AS text_key", "split(words, ' ') AS parts"
    )
    tokens_df = keyed_df.selectExpr("text_key", "posexplode(parts) AS (place, word)")
    first_words_df = lookup(
        tokens_df, LookupSpec.by(lengths_df, "word"), spread_by="text_key", how="inner"
    )
    starts_df = aggregate(
        first_words_df, ["text_key"], "collect_list(struct(place, lengths)) AS openings"
    )
    ngrams = """transform(openings, opening -> transform(
        filter(opening.lengths, length -> opening.place + length <= size(parts)),
        length -> array_join(slice(parts, opening.place + 1, length), ' ')))"""
    other_cols = texts_df.drop("words").columns
    return keyed_df.join(starts_df, "text_key").selectExpr(
        *other_cols, f"explode(array_distinct(flatten({ngrams}))) AS phrase"
    )
