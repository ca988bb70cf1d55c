"""Groups of near duplicates: circulant MinHash bands propose candidates, and full shingle sets confirm them.

No pair of documents ever becomes a row. Buckets with common members are gathered in one *home*, so that a text
travels once and not once per band, and a task returns only the links that span what it found. A home that is too
large for one task is settled in three steps, none of which loses a candidate:

1. It is dealt into blocks twice, in different ways. That connects a dense group of any size at linear cost.
2. Documents leave if their component has too few shingles in common with the others to link with any.
3. What remains is compared block against block, except within the home's largest component. Only this step is
   quadratic, in the number of documents that are almost, but not quite, similar enough.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.execution import checkpoint
from freshet.llm.batches import SMALL_SLICE_BYTES, map_slices, make_text_udf
from freshet.llm.components import connected_components
from freshet.llm.documents import get_texts_by_id, deduplicate_by_id, exclude_documents
from freshet.llm.jaccard import JaccardSimilarity
from freshet.llm.minhash import LSH_BUCKETS_TYPE, CirculantMinHash

BLOCK_BYTES = 8 * 2**20
# Charged on top of every text, which also limits the number of short documents in a block.
_BYTES_PER_DOCUMENT = 2048
_PLACE = ["home", "doc_id"]


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    minhash: CirculantMinHash = CirculantMinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group the documents that are connected by a chain of similar pairs.

    Returns per document ``doc_id``, ``n_shingles``, ``component_id`` (the least id in its group) and ``kept``. A text
    without words, or a null one, is linked with nothing. Rows that share an id are one document, with the text that
    sorts last. Rows without id are not reported, and an empty table gives an empty result. The default bands suit a
    similarity of 80 percent or more; a lower one needs more or shorter bands.
    """
    texts = get_texts_by_id(docs)
    band = make_text_udf(
        lambda batch: minhash.band(similarity.sets(batch)),
        LSH_BUCKETS_TYPE,
        max_bytes=SMALL_SLICE_BYTES,
    )
    load = (F.octet_length("text").cast("long") + _BYTES_PER_DOCUMENT).alias("load")
    banded = checkpoint(
        texts.select("doc_id", load, band("text").alias("bands")).select(
            "doc_id", "load", "bands.*"
        )
    )

    placed = checkpoint(_collect_shared_buckets(banded))
    n_blocks = F.ceil(F.sum("load") / block_bytes).alias("n_blocks")
    crowded = checkpoint(placed.groupBy("home").agg(n_blocks).filter("n_blocks > 1"))
    candidates = checkpoint(placed.join(crowded, "home", "left").join(texts, "doc_id"))
    stars = connected_components(
        _verify(_assign_initial_blocks(candidates), similarity)
    )
    if not crowded.isEmpty():
        unsettled = checkpoint(candidates.filter("n_blocks is not null"))
        further = _verify(
            _assign_pairwise_blocks(
                _filter_linkable_candidates(unsettled, stars, similarity), block_bytes
            ),
            similarity,
        )
        stars = (
            stars if further.isEmpty() else connected_components(stars.union(further))
        )

    return _with_component(banded.drop("buckets"), stars).selectExpr(
        "doc_id",
        "n_shingles",
        "component as component_id",
        "doc_id = component as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the least id, with all its columns, of each group. Rows without id pass unchanged."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, similarity).filter("not kept")
    )


def _collect_shared_buckets(banded: DataFrame) -> DataFrame:
    """List each document's shared buckets by home. A bucket's home is the least id that shares one with a member."""
    members = _explode_buckets(banded.select("doc_id", "buckets"))
    shared = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    neighbours = checkpoint(
        members.join(
            checkpoint(shared.filter("first_id != last_id").drop("last_id")), "bucket"
        )
        .groupBy("doc_id")
        .agg(
            F.min("first_id").alias("neighbour"),
            F.collect_list("bucket").alias("buckets"),
        )
    )
    homes = checkpoint(
        _explode_buckets(neighbours)
        .groupBy("bucket")
        .agg(F.min("neighbour").alias("home"))
    )
    placed = _explode_buckets(neighbours).join(homes, "bucket")
    listed = placed.groupBy(*_PLACE).agg(F.collect_list("bucket").alias("buckets"))
    return listed.join(banded.drop("buckets"), "doc_id")


def _assign_initial_blocks(candidates: DataFrame) -> DataFrame:
    """Make one block of each home that fits in one, and two independent sets of blocks of every other home."""
    deals = [_hash_to_block(deal, F.col("n_blocks")) * 2 + deal for deal in (0, 1)]
    blocks = F.when(F.col("n_blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.array(*deals)
    )
    return candidates.withColumn("block", F.explode(blocks)).withColumn(
        "component", F.col("doc_id")
    )


def _filter_linkable_candidates(
    candidates: DataFrame, stars: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """The candidates that could still be linked with another component, with the buckets in which they could."""
    contested = checkpoint(
        _filter_multi_component_buckets(
            _explode_buckets(_with_component(candidates.drop("text"), stars))
        )
    )
    texts = candidates.select(*_PLACE, "text")

    rivals = contested.select(*_PLACE, "component").distinct().join(texts, _PLACE)
    overlap = F.least("n_exposed", "n_shingles")
    best_case = similarity.is_reached(
        overlap, F.col("n_shingles") + F.greatest("smallest", overlap)
    )
    hopeful = contested.join(
        checkpoint(_count_shared_shingles(rivals, similarity)), ["home", "component"]
    ).filter(best_case)
    remaining = _filter_multi_component_buckets(hopeful.drop("smallest"))
    listed = remaining.groupBy(*_PLACE, "component", "load").agg(
        F.collect_list("bucket").alias("buckets")
    )
    return checkpoint(listed.join(texts, _PLACE))


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with the size of the bucket's ``smallest`` set."""
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    buckets = members.groupBy("bucket").agg(
        is_mixed, F.min("n_shingles").alias("smallest")
    )
    return members.join(
        checkpoint(buckets.filter("is_mixed").drop("is_mixed")), "bucket"
    )


def _count_shared_shingles(
    rivals: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Count, for each component of a home, its shingles that another component there has too."""

    def list_shingles(rows: pa.RecordBatch) -> pa.RecordBatch:
        sets = similarity.sets(rows["text"])
        owners = rows.select(["home", "component"]).take(
            np.repeat(np.arange(len(sets)), list(map(len, sets)))
        )
        return owners.append_column(
            "shingle", pa.array(np.concatenate(sets).view(np.int64))
        )

    schema = "home long, component long, shingle long"
    held = checkpoint(
        map_slices(
            rivals, list_shingles, schema, max_bytes=SMALL_SLICE_BYTES
        ).distinct()
    )
    holders = held.groupBy("home", "shingle").agg(
        F.min("component").alias("component"), F.count("*").alias("n")
    )
    private = holders.filter("n = 1").selectExpr("home", "component", "-1")
    tally = held.selectExpr("home", "component", "1 as n").union(private)
    return tally.groupBy("home", "component").agg(F.sum("n").alias("n_exposed"))


def _assign_pairwise_blocks(contenders: DataFrame, block_bytes: int) -> DataFrame:
    """Let every two documents of a home meet in some block, unless both are in its largest component."""
    loads = contenders.groupBy("home", "component").agg(F.sum("load").alias("load"))
    layouts = loads.groupBy("home").agg(
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        F.ceil(F.max("load") / block_bytes).alias("n_inner"),
        F.ceil((F.sum("load") - F.max("load")) / block_bytes).alias("n_outer"),
    )
    is_inner = F.col("component") == F.col("largest")
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    own = F.when(is_inner, n_outer + _hash_to_block(2, n_inner)).otherwise(
        _hash_to_block(2, n_outer)
    )
    n_partners = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    return (
        contenders.join(checkpoint(layouts), "home")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumn(
            "block", F.greatest(own, "partner") * n_outer + F.least(own, "partner")
        )
    )


def _verify(blocks: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    # Grouped by the two columns themselves, the rows could stay in an earlier partitioning by home alone.
    key = F.struct("home", "block").alias("key")
    grouped = blocks.select(key, "component", "buckets", "text").groupBy("key")
    return checkpoint(
        grouped.applyInArrow(
            lambda block: similarity.spanning_links(block), "node long, parent long"
        )
    )


def _hash_to_block(deal: int, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(deal), "doc_id"), n_blocks)


def _explode_buckets(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _with_component(rows: DataFrame, stars: DataFrame) -> DataFrame:
    labelled = rows.join(stars.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))
