"""Learns a lexicon of words and stems that indicate toxicity from labeled texts in any language."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.execution import checkpoint
from freshet.llm.batches import map_slices, make_text_udf
from freshet.llm.toxicity_features import iter_lexicon_candidates, normalize_words

MAX_ENTRIES = 20_000
MIN_PRECISION = 0.8
# Cap the count per text, because repeated occurrences in one text are not independent evidence.
_MAX_OCCURRENCES_PER_TEXT = 4


def learn_lexicon(examples_df: DataFrame) -> list[str]:
    """Return the sorted lexicon entries that predict label 1 in the examples (``text``, ``label``).

    An entry qualifies if it occurs mostly in toxic texts and the association is significant after correcting for
    multiple comparisons. Only the highest-scoring entry of each toxic text is kept, which excludes words that merely
    co-occur with toxic terms.
    """
    partial_counts_df = map_slices(
        examples_df,
        _count_entry_occurrences,
        "entry string, toxic double, total double",
    )
    counts_df = checkpoint(
        partial_counts_df.groupBy("entry").agg(
            F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
        )
    )
    n_toxic, n_total, n_entries = counts_df.agg(
        F.sum("toxic"), F.sum("total"), F.count("*")
    ).first()
    if not n_toxic or n_toxic == n_total:
        return []

    toxic = F.col("toxic")
    total = F.col("total")
    base_rate = n_toxic / n_total
    log_likelihood_ratio = _log_likelihood_term(
        toxic, total * base_rate
    ) + _log_likelihood_term(total - toxic, total * (1 - base_rate))
    qualified_df = counts_df.filter(
        (toxic >= max(MIN_PRECISION, base_rate) * total)
        & (log_likelihood_ratio > math.log(n_entries))
    )
    ranked_df = qualified_df.orderBy(
        log_likelihood_ratio.desc(), F.length("entry").desc(), "entry"
    ).limit(MAX_ENTRIES)
    entries_by_score_asc = pa.array(
        [row.entry for row in reversed(ranked_df.collect())], pa.string()
    )

    strongest_entry_udf = make_text_udf(
        lambda texts: _find_strongest_entries(texts, entries_by_score_asc), pa.string()
    )
    selected_df = (
        examples_df.filter("label = 1")
        .select(strongest_entry_udf("text").alias("entry"))
        .dropna()
        .distinct()
    )
    return sorted(row.entry for row in selected_df.collect())


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)


def _count_entry_occurrences(rows: pa.RecordBatch) -> pa.RecordBatch:
    words, normalized, _ = normalize_words(rows["text"])
    labels = rows["label"].to_numpy()
    text_indices = words.text_numbers()
    count_batches = []
    for entries in iter_lexicon_candidates(normalized):
        encoded = entries.dictionary_encode(null_encoding="encode")
        codes = encoded.indices.to_numpy().astype(np.int64)[words.codes]
        pair_keys, counts = np.unique(
            codes * len(rows) + text_indices, return_counts=True
        )
        (entry_idx, text_idx), counts = np.divmod(pair_keys, len(rows)), np.minimum(
            counts, _MAX_OCCURRENCES_PER_TEXT
        )
        toxic, total = (
            np.bincount(entry_idx, weights).astype(float)
            for weights in (counts * labels[text_idx], counts)
        )
        count_batches.append(
            pa.record_batch(
                {"entry": encoded.dictionary, "toxic": toxic, "total": total}
            ).drop_null()
        )
    return pa.concat_batches(count_batches)


def _find_strongest_entries(
    texts: pa.Array, entries_by_score_asc: pa.Array
) -> pa.Array:
    words, normalized, _ = normalize_words(texts)
    ranks = [
        pc.index_in(entries, entries_by_score_asc).fill_null(-1).to_numpy()
        for entries in iter_lexicon_candidates(normalized)
    ]
    best_ranks = (
        words.reduce(1 + np.max(ranks, axis=0)[words.codes], np.maximum).astype(
            np.int64
        )
        - 1
    )
    return entries_by_score_asc.take(pa.array(best_ranks, mask=best_ranks < 0))
