"""Read the issuer's tables from a data directory, each stored as ``<table>.parquet``."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from weekone.portfolio import Portfolio
from weekone.schemas import (
    ACCOUNTS,
    LEDGER,
    LOOKUP,
    LOOKUP_LINES,
    OUTCOMES,
    QA_LINES,
    RUN_LOG,
)
from weekone.sources.inputs import (
    Inputs,
    read_ledger,
    read_lookup,
    read_table,
    write_csv,
)

TABLES = {
    "card_transactions": LEDGER,
    "card_accounts": ACCOUNTS,
    "code_lookup": LOOKUP,
    "lookup_lines": LOOKUP_LINES,
    "qa_lines": QA_LINES,
    "daily_runs": RUN_LOG,
    "account_outcomes": OUTCOMES,
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in a data directory, used by the named queries."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its stored column names."""
        return read_table(self.spark, self.path(table), TABLES[table])

    def ledger(self) -> DataFrame:
        return read_ledger(self.spark, self.path("card_transactions"))

    def lookup(self) -> DataFrame:
        return read_lookup(self.spark, self.path("code_lookup"))

    def inputs(self) -> Inputs:
        return Inputs(
            *map(self.path, ("card_transactions", "card_accounts", "code_lookup"))
        )

    def inputs_with_lookup_file(self, work_dir: str) -> Inputs:
        """Export the lookup to CSV and return the inputs in the format used by scheduled jobs."""
        inputs = replace(self.inputs(), lookup=f"{work_dir}/code_lookup.csv")
        write_csv(self.read("code_lookup"), inputs.lookup)
        return inputs

    def portfolio(self) -> Portfolio:
        return self.inputs().read(self.spark)
