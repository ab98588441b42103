"""Detection of benchmark items in documents, verbatim or with different numbers, names and units."""

from weekone.llm.decontamination.leaks import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from weekone.llm.decontamination.windows import LeakRules

__all__ = ["LeakRules", "drop_contaminated", "find_leaks", "flag_contaminated"]
