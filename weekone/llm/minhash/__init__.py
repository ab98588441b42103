"""Near-duplicate detection with bottom-k MinHash sketches."""

from weekone.llm.minhash.groups import drop_near_duplicates, near_duplicate_groups
from weekone.llm.minhash.sketches import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicate_groups"]
