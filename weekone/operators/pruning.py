"""Account filters that avoid a full table scan when reading a small set of accounts."""

from collections.abc import Callable, Iterable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from weekone.operators.bloom import might_contain
from weekone.operators.joins import fits_broadcast
from weekone.scratch import materialize

MAX_PUSHDOWN_ACCOUNTS_CONF = "spark.weekone.listedAccounts"
DEFAULT_MAX_PUSHDOWN_ACCOUNTS = 4096

# For IN lists longer than the session's ``IN_FILTER_THRESHOLD_KEY`` setting, Parquet checks only
# the min and max against its page index. Sorted IDs are therefore split into up to this many lists.
ID_LISTS = 32

AccountFilter = Callable[[DataFrame], DataFrame]


def account_id_in(account_ids: Iterable[int | None]) -> Column:
    """Build an ``account_id`` IN predicate that can be pushed down to Parquet and databases."""
    literals = [f"{account_id:d}L" for account_id in sorted(set(account_ids) - {None})]
    chunk_size = max(ceil(len(literals) / ID_LISTS), 1)
    chunks = (
        ", ".join(literals[i : i + chunk_size])
        for i in range(0, len(literals), chunk_size)
    )
    return expr(" OR ".join(f"account_id IN ({chunk})" for chunk in chunks) or "false")


def narrowing(df: DataFrame) -> AccountFilter:
    """Build a best-effort filter that prunes a table to the accounts in ``df``.

    Up to ``MAX_PUSHDOWN_ACCOUNTS_CONF`` IDs are pushed down to the scan, which skips other accounts
    if the table is clustered by account. Larger sets use a broadcast semi join if they fit.
    Otherwise a Bloom filter drops most other accounts before any shuffle. False positives keep all
    their rows in every table, and the downstream plan must handle them correctly.
    """
    max_ids = int(
        df.sparkSession.conf.get(
            MAX_PUSHDOWN_ACCOUNTS_CONF, str(DEFAULT_MAX_PUSHDOWN_ACCOUNTS)
        )
    )
    accounts = materialize(df.select("account_id").distinct())
    ids = accounts.limit(max_ids + 1).toArrow()[0].to_pylist()
    if len(ids) <= max_ids:
        in_predicate = account_id_in(ids)
        return lambda table: table.where(in_predicate)
    if fits_broadcast(accounts):
        return lambda table: table.join(broadcast(accounts), "account_id", "left_semi")
    bloom_predicate = might_contain(accounts.dropna(), col("account_id"))
    return lambda table: table.where(bloom_predicate)
