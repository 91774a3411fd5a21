"""Find and remove benchmark text in training documents, using only DataFrame functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.llm.corpus import let, materialize_lookup, materialize, row_key
from tabcycle.runtime import evaluate_once, fits_broadcast

# Non-alphanumeric ASCII characters. Everything else is part of a word.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]++"


def _extract_normalized_words(text: Column) -> Column:
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def _explode_ngrams(texts: DataFrame, key: str, widths: Column) -> DataFrame:
    """Explode texts into word n-grams for each size in `widths`, which may reference the `words` column."""
    n_words = F.size("words")
    width = F.col("width")
    start = F.col("start")
    return (
        evaluate_once(texts, "words", _extract_normalized_words(F.col("text")))
        .select(key, "words", F.explode(widths).alias("width"))
        .filter(width.between(1, n_words))
        .withColumn("start", F.explode(F.sequence(F.lit(0), n_words - width)))
        .select(
            key,
            "start",
            "width",
            F.concat_ws(" ", F.slice("words", start + 1, width)).alias("phrase"),
        )
        .withColumn("fingerprint", F.xxhash64("phrase"))
    )


def _build_benchmark_index(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """Return an index from n-gram hash to phrases and their item ids, along with the distinct n-gram sizes."""
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    ngrams = _explode_ngrams(
        items, "item_id", F.array(F.least(F.size("words"), F.lit(window)))
    )
    phrases = ngrams.groupBy("fingerprint", "phrase", "width").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    index = materialize(
        phrases.groupBy("fingerprint").agg(
            F.map_from_entries(F.collect_list(F.struct("phrase", "item_ids"))).alias(
                "items_by_phrase"
            ),
            F.collect_set("width").alias("widths"),
        )
    )
    widths = (
        index.select(F.explode("widths").alias("width"))
        .agg(F.collect_set("width"))
        .first()[0]
    )
    index = index.drop("widths")
    return F.broadcast(index) if fits_broadcast(index) else index, sorted(widths)


def _runs(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal half-open intervals."""
    starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    lasts = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        lasts,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return the join `key`, matched word `spans` and benchmark `item_ids` of each contaminated row."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    index, widths = _build_benchmark_index(benchmark, window)
    texts = docs.select(row_key("text").alias("key"), "text")
    verified = (
        _explode_ngrams(texts, "key", F.lit(widths or [window]))
        .join(index, "fingerprint")
        .select(
            "key",
            "start",
            "width",
            F.try_element_at("items_by_phrase", "phrase").alias("item_ids"),
        )
        .filter(F.isnotnull("item_ids"))
    )
    matches = F.collect_set(F.struct("start", "width"))
    positions = F.flatten(
        F.transform(
            matches,
            lambda match: F.sequence(match.start, match.start + match.width - 1),
        )
    )
    return materialize_lookup(
        verified.groupBy("key").agg(
            let(F.sort_array(F.array_distinct(positions)), _runs).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in `spans` from the text, along with their trailing separators."""

    def concat_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        return F.concat_ws(
            "",
            F.flatten(
                F.zip_with(starts, ends, lambda a, b: F.slice(words, a + 1, b - a))
            ),
        )

    words = F.regexp_extract_all(text, F.lit(f"{_WORD}[{_SEPARATORS}]*+"), 0)
    return F.concat(
        F.regexp_extract(text, rf"\A[{_SEPARATORS}]*+", 0),
        let(words, concat_remaining_words),
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove every word covered by an n-gram of `window` words that also occurs in a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A non-empty item shorter
    than `window` forms a single n-gram. The n-gram hash index is broadcast if its measured size allows and
    shuffle-joined otherwise; each hash match is verified by comparing the words.

    Returns one row per input row, including duplicates and null ids: `doc_id`, `n_words`, `n_hit`, the merged
    match `spans` as word offsets, the matched `item_ids` as sorted strings, `contaminated`, and the remaining
    `text`. A null text has no words and stays null. Items with a null id match but are not listed. Other
    columns are ignored, empty input returns no rows, and an empty benchmark matches nothing.
    """
    n_words = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    keyed_docs = docs.select(
        row_key("text").alias("key"), n_words.alias("n_words"), "text"
    )
    contaminated = F.isnotnull("spans")
    spans = F.coalesce("spans", F.array())
    return keyed_docs.join(
        _find_benchmark_matches(docs, benchmark, window), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ).alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        contaminated.alias("contaminated"),
        F.when(contaminated, _remove_spans(F.col("text"), F.col("spans")))
        .otherwise(F.col("text"))
        .alias("text"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows that `remove_benchmark_spans` would flag as contaminated, preserving all columns."""
    matches = _find_benchmark_matches(docs, benchmark, window)
    return docs.join(matches, row_key("text") == matches["key"], "left_anti")
