"""Score documents with a hierarchical Pitman-Yor language model trained on the same corpus."""

from weekone.llm.pitman_yor.scoring import score_documents
from weekone.llm.pitman_yor.seating import Model, Process

__all__ = ["Model", "Process", "score_documents"]
