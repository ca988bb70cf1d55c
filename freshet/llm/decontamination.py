"""Detect benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003), in pure Spark SQL.

In each run of ``window`` words, the k-gram with the minimum hash is selected as a fingerprint. Identical runs select
the same fingerprint, so joining documents and benchmark items on it finds every shared span of that length. Each hit
is then extended to the item windows that selected it and compared word for word, which makes the result exact.

The corpus is read once and never shuffled. Its fingerprints are prefiltered with a fixed-size broadcast bitmap, and
only the remaining candidates and a few words of context enter the join. The benchmark can therefore be of any size.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.execution import broadcast_if_small, checkpoint, union_all
from freshet.llm.documents import lower_ascii, sanitize_text

# After lowercasing, a word is a run of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[a-z0-9\x80-\x{10FFFF}]+"
BITMAP_CELLS = 2**21
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Report which words of each document match a window of a benchmark item (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. For each row, returns
    ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (maximal runs of matched words, zero-based, end exclusive), the
    sorted ``item_ids`` and ``contaminated``, which is true if at least one word and at least ``min_percent`` percent
    of the words match.

    Each row is evaluated on its own text, even if its id is null or duplicated. Null and empty texts have no words
    and match nothing. Item ids are deduplicated; an item with a null id can match but is not listed. With an empty
    benchmark no document is contaminated, and an empty corpus produces an empty result.
    """
    return _compute_overlap(docs, benchmark, window, min_percent).drop("row_key")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that :func:`compute_benchmark_overlap` flags as contaminated, preserving all columns."""
    contaminated_keys = checkpoint(
        _compute_overlap(docs, benchmark, window, min_percent)
        .filter("contaminated")
        .select("row_key")
    )
    lookup_df = broadcast_if_small(contaminated_keys).alias("listed")
    return docs.join(lookup_df, _row_key() == F.col("listed.row_key"), "left_anti")


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, min_percent: int
) -> DataFrame:
    benchmark_windows, guarantee_thresholds = _build_benchmark_windows(
        benchmark, window
    )
    fingerprints = _winnow(
        docs.select(_row_key().alias("row_key"), _words().alias("words")),
        guarantee_thresholds,
    )
    candidates = checkpoint(
        _prefilter_fingerprints(fingerprints, benchmark_windows, window)
    )
    overlaps = _merge_spans(
        _extend_hits(candidates.filter("context is not null"), benchmark_windows)
    )

    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        candidates.filter("is_first")
        .select("row_key", "n_words")
        .join(overlaps, "row_key", "left")
        .select(
            "row_key",
            "row_key.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def _row_key() -> Column:
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def _words() -> Column:
    return F.regexp_extract_all(lower_ascii(sanitize_text()), F.lit(WORD_PATTERN), 0)


def _build_benchmark_windows(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """Return each window with its fingerprint, and the guarantee thresholds (span lengths) for winnowing the corpus.

    A short item's length is rounded down to a power of two, which keeps the number of distinct thresholds small.
    """
    n_words = F.size("item_words")
    length = F.least(n_words, F.lit(window))
    power_of_two = F.pow(2, F.length(F.bin(length)) - 1).cast("int")
    windows = checkpoint(
        benchmark.select("item_id", _words().alias("item_words"))
        .filter(n_words > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), n_words - length + 1)))
        .select(
            "item_id",
            F.slice("item_words", F.col("start"), length).alias("phrase"),
            F.when(length == window, window).otherwise(power_of_two).alias("guarantee"),
        )
    )
    guarantee_thresholds = sorted(
        row.guarantee for row in windows.select("guarantee").distinct().collect()
    ) or [window]
    fingerprinted_windows = union_all(
        _winnow(
            windows.filter(F.col("guarantee") == span).withColumn(
                "words", F.slice("phrase", 1, span)
            ),
            [span],
        )
        for span in guarantee_thresholds
    ).select(
        "item_id",
        "fingerprint",
        F.col("position").alias("words_before"),
        F.size("phrase").alias("length"),
        F.array_join("phrase", " ").alias("phrase"),
    )
    return checkpoint(fingerprinted_windows.distinct()), guarantee_thresholds


def _winnow(df: DataFrame, guarantee_thresholds: Sequence[int]) -> DataFrame:
    """Return one row per fingerprint of ``words``, with its ``position``. Each input row yields one ``is_first`` row.

    The sliding window runs over exploded rows rather than within arrays, because only that form supports codegen. In
    generated code, each row references its document's arrays instead of copying them.
    """
    hashed_df = df.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    exploded_df = hashed_df.select(
        "*", F.posexplode_outer("hashes").alias("start", "hash")
    ).withColumns(
        {
            _word_hash_column(offset): F.get("hashes", F.col("start") + offset)
            for offset in range(-1, max(guarantee_thresholds))
        }
    )
    selections_df = exploded_df.select(
        *df.columns,
        "start",
        F.array(*map(_select_new_fingerprint, guarantee_thresholds)).alias("picks"),
    )
    kgrams_df = selections_df.select(
        "*", F.posexplode_outer("picks").alias("level", "pick")
    )

    is_first = (F.coalesce("start", F.lit(0)) == 0) & (F.col("level") == 0)
    position = F.col("pick").bitwiseAND(_POSITION_MASK).cast("int")
    kgram = F.slice(
        "words", position + 1, F.shiftright("pick", _POSITION_BITS).cast("int")
    )
    return kgrams_df.filter(F.col("pick").isNotNull() | is_first).select(
        *df.columns,
        is_first.alias("is_first"),
        position.alias("position"),
        F.xxhash64(kgram).alias("fingerprint"),
    )


def _select_new_fingerprint(span: int) -> Column:
    """Return the position of the minimum-hash k-gram in the ``span`` words from ``start``, with k in the high bits.

    The result is null if the span runs past the end of the text, or if the previous span selected the same k-gram.
    """
    k, start = (span + 1) // 2, F.col("start")
    sort_keys = [_kgram_sort_key(offset, k) for offset in range(-1, span - k + 1)]
    min_key = reduce(F.least, sort_keys[1:])
    previous_min_key = reduce(F.least, sort_keys[:-1])
    is_new = ((min_key != previous_min_key) | (start == 0)) & F.col(
        _word_hash_column(span - 1)
    ).isNotNull()
    return F.when(
        is_new, min_key.bitwiseAND(_POSITION_MASK).bitwiseOR(k << _POSITION_BITS)
    )


def _kgram_sort_key(offset: int, k: int) -> Column:
    """Return a k-gram's hash with its position in the low bits, so that ties resolve to the leftmost k-gram."""
    hash_expr = " ^ ".join(
        f"shiftleft({_word_hash_column(offset + i)}, {i})" for i in range(k)
    )
    return F.expr(f"(({hash_expr}) & {~_POSITION_MASK}) | (start + {offset})")


def _word_hash_column(offset: int) -> str:
    """Return the name of the column that holds the hash of the word at ``start + offset``."""
    return f"hash_{offset + 1}"


def _prefilter_fingerprints(
    fingerprints: DataFrame, benchmark_windows: DataFrame, window: int
) -> DataFrame:
    """Keep the fingerprints that may occur in the benchmark, with their ``context``, plus each document's first row."""
    cell_index = F.pmod(F.shiftright("fingerprint", 6), F.lit(BITMAP_CELLS)).alias(
        "cell"
    )
    bit_mask = F.expr("shiftleft(1L, int(fingerprint & 63))")
    bitmap = benchmark_windows.groupBy(cell_index).agg(F.bit_or(bit_mask).alias("bits"))

    is_candidate = F.col("position").isNotNull() & (
        F.col("bits").bitwiseAND(bit_mask) != 0
    )
    context_start = F.greatest(F.col("position") - (window - 1), F.lit(0))
    return (
        fingerprints.select("*", cell_index)
        .join(F.broadcast(bitmap), "cell", "left")
        .filter(is_candidate | F.col("is_first"))
        .select(
            "row_key",
            F.size("words").cast("long").alias("n_words"),
            "is_first",
            "fingerprint",
            "position",
            context_start.alias("context_start"),
            F.when(
                is_candidate, F.slice("words", context_start + 1, 2 * window - 1)
            ).alias("context"),
        )
    )


def _extend_hits(fingerprints: DataFrame, benchmark_windows: DataFrame) -> DataFrame:
    """Join on fingerprint, extend each hit in both directions, and keep the phrases that match a benchmark window.

    Each hit is extended once per alignment rather than once per item, so a k-gram shared by many items does not
    cause join fan-out.
    """
    alignments = checkpoint(
        benchmark_windows.select("fingerprint", "words_before", "length").distinct()
    )
    start = F.col("position") - F.col("words_before")
    phrase_words = F.when(
        start >= 0,
        F.slice("context", start - F.col("context_start") + 1, F.col("length")),
    )
    extended_hits = fingerprints.join(alignments, "fingerprint").select(
        "row_key",
        start.alias("start"),
        (start + F.size(phrase_words)).alias("end"),
        F.array_join(phrase_words, " ").alias("phrase"),
    )
    return extended_hits.join(
        benchmark_windows.select("phrase", "item_id"), "phrase"
    ).drop("phrase")


def _merge_spans(matches: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("row_key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.withColumn("follows_gap", F.col("start") > previous_max_end)
        .withColumn("span", F.count_if("follows_gap").over(window_spec))
        .groupBy("row_key", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    return spans.groupBy("row_key").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )
