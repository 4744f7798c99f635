"""Detect and remove benchmark contamination using only built-in DataFrame functions.

Texts are compared word by word after lowercasing A-Z. A word is a sequence of ASCII letters, digits
and any non-ASCII characters. Each benchmark item is split into n-grams of ``window`` words; a
shorter item yields a single n-gram, and an item without words yields none.

The n-grams are broadcast with their hash as the join key. Every document position is looked up, and
hash matches are verified against the words. Only the matches are shuffled, never the documents. A
benchmark too large for one broadcast is hash-partitioned into chunks, with one pass per chunk.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.frames import anti_join_ids
from wardlens.llm.texts import sanitise_text
from wardlens.operators.frames import materialize, union_all

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{SEPARATORS}]+"
MAX_BROADCAST_BYTES = 64 << 20

# Hash table overhead per n-gram row and per word, excluding the text itself.
ROW_BYTES, WORD_BYTES = 96, 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Report each document's n-gram overlap with a ``benchmark`` of ``item_id`` and ``text``.

    Returns one row per document with ``doc_id``; ``text_hash``; ``n_words``; ``spans``, the merged
    word ranges covered by matching n-grams (zero-based ``start``, exclusive ``stop``); ``n_hit``,
    their total length; and ``item_ids``, the sorted non-null ids of the matched benchmark items.
    Null text has no words. Rows with the same id and text are deduplicated.
    """
    words_df = docs.select(
        "doc_id", _text_hash().alias("text_hash"), _words().alias("words")
    )
    chunks = list(_iter_ngram_chunks(benchmark, window, max_broadcast_bytes))
    chunk_matches = (_match_ngrams(words_df, chunk) for chunk in chunks)
    matches = union_all(
        chunk_matches if len(chunks) == 1 else map(materialize, chunk_matches)
    )
    doc_matches = matches.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("stop")).alias("stops"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    spans = _merge_spans(F.col("starts"), F.col("stops"))
    n_matched = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.stop - span.start
    )
    report = doc_matches.select(
        "doc_id", "text_hash", "n_words", spans.alias("spans"), "item_ids"
    )
    return report.withColumn("n_hit", n_matched.cast("long"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return rows whose text has no benchmark n-gram, unchanged. Handles null or duplicate ids."""
    contaminated = find_contamination(docs, benchmark, window).filter("n_hit > 0")
    join_key = F.struct("doc_id", _text_hash().alias("text_hash"))
    return anti_join_ids(
        docs, contaminated.select(F.struct("doc_id", "text_hash")), join_key
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping every row.

    The remaining text is preserved, including case and punctuation. Other columns are not updated.
    """
    report = find_contamination(docs, benchmark, window)
    spans_df = materialize(
        report.filter("n_hit > 0").select("doc_id", "text_hash", "spans")
    )
    n_bytes = (
        spans_df.agg(F.sum(ROW_BYTES * (1 + F.size("spans").cast("long")))).first()[0]
        or 0
    )
    lookup_df = F.broadcast(spans_df) if n_bytes <= MAX_BROADCAST_BYTES else spans_df
    df = docs.select(
        F.struct("*").alias("row"), _text_hash().alias("own_hash"), sanitise_text()
    )
    join_cond = [
        F.col("row.doc_id").eqNullSafe(F.col("doc_id")),
        F.expr("own_hash = text_hash"),
    ]
    # Segment 0 precedes the first word; segment i + 1 is word i plus its trailing separators.
    segment_pattern = F.lit(f"[^{SEPARATORS}]*[{SEPARATORS}]*")
    segments = F.regexp_extract_all(F.concat(F.lit(" "), "text"), segment_pattern, 0)
    joined_df = df.join(lookup_df, join_cond, "left").withColumn(
        "pieces", F.when(F.col("spans").isNotNull(), segments)
    )
    clean_text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
        _remove_spans(F.col("pieces"), F.col("spans"))
    )
    return joined_df.select(
        F.col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


def _words() -> Column:
    lowercased = F.translate(sanitise_text(), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0)


def _text_hash() -> Column:
    return F.xxhash64("text")


def _iter_ngram_chunks(
    benchmark: DataFrame, window: int, max_bytes: int
) -> Iterator[DataFrame]:
    """Yield the distinct n-grams (``gram``) and their item ids in chunks sized for broadcast."""
    items = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams_df = items.withColumn("start", F.explode(starts)).select(
        "item_id", F.slice("words", "start", window).alias("gram")
    )
    n_bytes = (
        F.octet_length(F.array_join("gram", ""))
        + F.size("gram") * WORD_BYTES
        + ROW_BYTES
    )
    n_chunks = 1 + (ngrams_df.agg(F.sum(n_bytes)).first()[0] or 0) // max_bytes
    for chunk_id in range(n_chunks):
        chunk = ngrams_df.filter(
            F.pmod(F.xxhash64("item_id", "gram"), F.lit(n_chunks)) == chunk_id
        )
        yield chunk.groupBy("gram").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )


def _match_ngrams(words_df: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    """Return distinct verified matches, plus null-span rows so that every document is retained.

    Joining on the first word finds the candidate n-gram lengths at each position, so short items
    do not multiply the hashing cost. Both joins run in the scan's whole-stage codegen.
    """
    first_words = ngrams_df.select(
        F.col("gram")[0].alias("word"), F.size("gram").alias("length")
    )
    hashed_df = ngrams_df.withColumn("key", F.xxhash64("gram"))
    candidate = F.slice("words", F.col("start") + 1, "length")
    # Unlike an equality, this does not become part of the join key and runs only on hash matches.
    words_match = F.array_contains(F.array("gram"), candidate)
    is_match = F.col("gram").isNotNull()
    return (
        words_df.select("*", F.posexplode_outer("words").alias("start", "word"))
        .join(F.broadcast(first_words.distinct()), "word", "left")
        .join(
            F.broadcast(hashed_df),
            (F.col("key") == F.xxhash64(candidate)) & words_match,
            "left",
        )
        .filter(is_match | (F.coalesce("start", F.lit(0)) == 0))
        .select(
            "doc_id",
            "text_hash",
            F.size("words").cast("long").alias("n_words"),
            F.when(is_match, F.col("start")).alias("start"),
            F.when(is_match, F.col("start") + F.size("gram")).alias("stop"),
            "item_ids",
        )
        .distinct()
    )


def _merge_spans(starts: Column, stops: Column) -> Column:
    """Merge overlapping or adjacent intervals, given independently sorted starts and stops."""
    span_starts = F.filter(
        starts, lambda pos, i: (i == 0) | (pos > F.get(stops, i - 1))
    )
    span_stops = F.filter(
        stops, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
    )
    return F.zip_with(
        span_starts,
        span_stops,
        lambda lo, hi: F.struct(lo.alias("start"), hi.alias("stop")),
    )


def _remove_spans(segments: Column, spans: Column) -> Column:
    """Concatenate the segments outside the spans and strip the space prepended to the text."""
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda span: span.stop + 1))
    ends = F.concat(
        F.transform(spans, lambda span: span.start + 1), F.array(F.size(segments))
    )
    slices = F.zip_with(
        starts, ends, lambda start, end: F.slice(segments, start + 1, end - start)
    )
    return F.substr(F.array_join(F.flatten(slices), ""), F.lit(2))
