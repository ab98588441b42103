"""First-week features of credit-card accounts, computed with Spark."""

from weekone.portfolio import Portfolio
from weekone.rules import DAILY, HISTORICAL, Rules
from weekone.schemas import SchemaError
from weekone.sources.inputs import Inputs
from weekone.sources.warehouse import Warehouse

__all__ = [
    "DAILY",
    "HISTORICAL",
    "Inputs",
    "Portfolio",
    "Rules",
    "SchemaError",
    "Warehouse",
]
