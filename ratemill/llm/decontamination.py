"""Detect benchmark contamination in documents with a prefix-filtered set join built from plain DataFrame operations.

Each window of a benchmark item is a set of word shingles at fixed offsets. A document contains the window only if
it contains all of them, so the prefix filter needs just one shingle, and the rarest in the corpus is the most
selective. Document shingles are joined only to these prefixes. Each match gives a candidate start position;
if the window fits within the document at that position, it is verified by comparing the words.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_count,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from ratemill import sizing
from ratemill.llm.frames import document_key, materialize, exclude_documents
from ratemill.operators.merge import sift

MAX_BROADCAST_BYTES = 32 * sizing.MEGABYTE

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 2,
) -> DataFrame:
    """Report which words of each document match a window of a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter and non-empty.
    ``shingle_words`` affects only performance. Returns one row per input row:

    ``doc_id``, ``n_words``  the document id and its word count
    ``hit_words``            the sorted, zero-based positions of the words covered by any matching window
    ``item_ids``             the sorted, distinct ids of the items with a matching window

    Null text is treated as empty. An item with a null id contributes to ``hit_words`` but not to ``item_ids``.
    Duplicate documents each get the same result, and duplicate items count once. Other columns are ignored.
    """
    windows = _build_benchmark_windows(benchmark, window_words)
    matches = _find_window_occurrences(documents, windows, window_words, shingle_words)
    covered_positions = sequence("start", col("start") + size("window") - 1)
    hit_words = matches.select(
        "doc", explode(covered_positions).alias("position")
    ).groupBy("doc")
    hit_words = hit_words.agg(sort_array(collect_set("position")).alias("hit_words"))
    hit_items = (
        matches.select("doc", "window")
        .distinct()
        .join(windows, "window")
        .groupBy("doc")
    )
    hit_items = hit_items.agg(sort_array(collect_set("item_id")).alias("item_ids"))

    n_words = coalesce(regexp_count("text", lit(f"[^{_SEPARATORS}]+")), lit(0))
    word_counts = documents.select(
        document_key().alias("doc"), n_words.cast("long").alias("n_words")
    )
    # Salt by input partition id so that a heavily duplicated row does not skew the join.
    word_counts = materialize(word_counts.withColumn("salt", spark_partition_id()))
    hits = (
        word_counts.select("doc", "salt")
        .distinct()
        .join(hit_words.join(hit_items, "doc"), "doc")
    )
    report = word_counts.join(hits, ["doc", "salt"], "left")
    array_cols = [
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    ]
    return report.select("doc.doc_id", "n_words", *array_cols)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 2,
) -> DataFrame:
    """Return the documents for which :func:`find_contamination` reports no matches, preserving all columns."""
    matches = _find_window_occurrences(
        documents,
        _build_benchmark_windows(benchmark, window_words),
        window_words,
        shingle_words,
    )
    return exclude_documents(documents, matches.select("doc").distinct())


def _words(text: str) -> Column:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = F.length(text) == octet_length(text)
    ascii_lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return array_remove(
        split(when(is_ascii, lower(text)).otherwise(ascii_lowered), f"[{_SEPARATORS}]"),
        "",
    )


def _shingle_hash(words_col: str, position_col: str, width: int) -> Column:
    """Hash the ``width`` words starting at a position, or the remaining words if there are fewer."""
    return xxhash64(
        *[get(words_col, col(position_col) + offset) for offset in range(width)]
    )


def _ngram_start_positions(words_col: str, width: int) -> Column:
    """Return the start position of each n-gram of ``width`` words. A shorter, non-empty array is one n-gram."""
    return when(
        size(words_col) > 0, sequence(lit(0), greatest(size(words_col) - width, lit(0)))
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select("item_id", _words("text").alias("words"))
    exploded = items.select(
        "item_id",
        "words",
        explode(_ngram_start_positions("words", window_words)).alias("start"),
    )
    window = F.slice("words", col("start") + 1, window_words)
    return materialize(exploded.select("item_id", window.alias("window")).distinct())


def _find_window_occurrences(
    documents: DataFrame, windows: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return the ``doc`` and ``start`` position of every occurrence of each ``window``."""
    exploded = (
        windows.select("window")
        .distinct()
        .withColumn("offset", explode(_ngram_start_positions("window", shingle_words)))
    )
    window_shingles = materialize(
        exploded.withColumn("shingle", _shingle_hash("window", "offset", shingle_words))
    )
    short_widths = (
        windows.select(size("window").alias("width"))
        .filter(col("width") < shingle_words)
        .distinct()
    )
    corpus_shingles = _document_shingles(
        documents,
        [shingle_words, *(row.width for row in short_widths.collect())],
        window_words,
    )
    prefixes = materialize(_select_rarest_shingles(window_shingles, corpus_shingles))

    candidates = sift(corpus_shingles, prefixes, col("shingle")).join(
        _broadcast_if_under_size_limit(prefixes), "shingle"
    )
    start = col("position") - col("offset")
    length = size("window")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    is_match = when(
        in_bounds, F.slice("nearby", start - col("reach") + 1, length) == col("window")
    )
    return materialize(
        candidates.filter(is_match).select("doc", start.alias("start"), "window")
    )


def _document_shingles(
    documents: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Return the shingles at each ``position``, with the surrounding words that a window could cover.

    ``nearby`` holds those words, and ``reach`` is the position of the first one.
    """
    tokenized = documents.select(
        document_key().alias("doc"), _words("text").alias("words")
    )
    # With an inner explode, Spark would tokenize every text again just to check that it is non-empty.
    exploded = tokenized.select(
        "doc", "words", posexplode_outer("words").alias("position", "word")
    )
    shingles = [_shingle_hash("words", "position", width) for width in widths]
    context_start = greatest(col("position") - (window_words - 1), lit(0))
    return exploded.select(
        "doc",
        "position",
        (explode(array(*shingles)) if len(shingles) > 1 else shingles[0]).alias(
            "shingle"
        ),
        size("words").alias("n_words"),
        context_start.alias("reach"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("nearby"),
    )


def _select_rarest_shingles(
    window_shingles: DataFrame, corpus_shingles: DataFrame
) -> DataFrame:
    """Select each window's rarest shingle as its prefix.

    Windows with a shingle that is missing from the corpus cannot match and are dropped.
    """
    candidate_shingles = sift(corpus_shingles, window_shingles, col("shingle"))
    frequencies = materialize(
        candidate_shingles.groupBy("shingle").agg(count("*").alias("frequency"))
    )
    with_frequency = window_shingles.join(frequencies, "shingle", "left").fillna(
        {"frequency": 0}
    )
    rarest = with_frequency.groupBy("window").agg(
        F.min(struct("frequency", "shingle", "offset")).alias("rarest")
    )
    return rarest.filter("rarest.frequency > 0").select(
        "window", "rarest.shingle", "rarest.offset"
    )


def _broadcast_if_under_size_limit(prefixes: DataFrame) -> DataFrame:
    row_bytes = octet_length(array_join("window", "")) + 16 * size("window") + 64
    estimated_bytes = prefixes.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        broadcast(prefixes)
        if estimated_bytes <= MAX_BROADCAST_BYTES
        else prefixes.hint("merge")
    )
