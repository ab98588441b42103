"""Cluster and remove near-duplicate documents.

1. Deduplicate identical shingle sets, using the document with the smallest id as the canonical one.
2. Group candidates into *neighbourhoods* using an inverted index on sketch values.
3. Split neighbourhoods into *tiles* of bounded size. Within a tile, generate candidate pairs from
   the index, filter them with the union sketch and verify them by exact Jaccard similarity.
4. Compute the groups as connected components of the matches.

No step emits all pairs in a group, and only the candidates' texts are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    equal_null,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from weekone.llm.common.neighbourhoods import (
    find_candidates_by_prefix,
    min_required_overlap,
)
from weekone.llm.common.shingles import (
    select_keyed_texts,
    select_canonical_documents,
    assign_component_ids,
)
from weekone.llm.common.tiling import (
    SHINGLES_PER_BLOCK,
    join_candidate_texts,
    cluster_candidates,
)
from weekone.llm.minhash.sketches import Similarity, compute_sketches
from weekone.llm.minhash.tiles import find_tile_edges
from weekone.operators.joins import skew_safe_join
from weekone.scratch import materialize


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals ``doc_id``. Only ``doc_id`` and ``text`` are read, and texts are never truncated. Rows
    with no words or a null id match nothing and are kept. Duplicate rows are all returned, and
    different texts with the same smallest id are treated as connected. Empty input produces empty
    output.
    """
    texts = select_keyed_texts(documents)
    sketches = compute_sketches(texts, similarity)
    canonical = select_canonical_documents(sketches)
    min_overlap = least(
        lit(similarity.least_sketch_overlap), min_required_overlap(similarity.percent)
    )
    components = cluster_candidates(
        join_candidate_texts(
            find_candidates_by_prefix(canonical, min_overlap), canonical, texts
        ),
        lambda tiles: find_tile_edges(tiles, similarity),
        similarity.sets_of,
        similarity.percent,
        block_shingles,
    )
    groups = assign_component_ids(sketches, canonical, components)
    return groups.withColumn("kept", equal_null("doc_id", "component_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` keeps, with all columns unchanged.

    Rows with the same id and text are also deduplicated. Only rows with duplicate ids go through
    that comparison.
    """
    # Wrap the id in a struct to make the join key null-safe.
    join_key = struct(col("doc_id").cast("long").alias("doc_id")).alias("key")
    duplicate_keys = materialize(
        near_duplicate_groups(documents, similarity)
        .groupBy(join_key)
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .where("NOT kept OR rows > 1")
    )
    text_hash = xxhash64("text").alias("text_hash")
    keyed = documents.select(join_key, text_hash, struct("*").alias("row"))

    def filter_by_keys(how: str, keys: DataFrame) -> DataFrame:
        return skew_safe_join(
            keyed, keys.select("key"), ["key"], how, None, spark_partition_id()
        )

    deduped = filter_by_keys("left_anti", duplicate_keys)
    retained_keys = duplicate_keys.where("kept")
    if not retained_keys.isEmpty():
        deduped = deduped.unionByName(
            filter_by_keys("left_semi", retained_keys).dropDuplicates(
                ["key", "text_hash"]
            )
        )
    return deduped.select("row.*")
