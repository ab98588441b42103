"""Exact Jaccard similarity self-join of documents on their word n-grams."""

from weekone.llm.jaccard.join import (
    SimilarPairs,
    Threshold,
    jaccard_groups,
    similar_pairs,
)

__all__ = ["SimilarPairs", "Threshold", "jaccard_groups", "similar_pairs"]
