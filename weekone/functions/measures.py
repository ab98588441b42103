"""Per-transaction measures that are aggregated into features.

The expressions use the match counts added by :func:`weekone.operators.lookup.qualifying_rows`.
A row that matches the lookup twice is weighted by two instead of being duplicated.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, least, lit, when

from weekone.functions.numbers import multiply_amount, to_cents
from weekone.rules import Rules

NET_MEASURES = ("purchase_cents", "cash_count", "watch_count")


def is_debit() -> Column:
    """Return whether the row is a debit.

    Only an exact ``D`` or ``C`` contributes to a feature; other rows can still start a week.
    """
    return col("debit_credit_indicator") == "D"


def is_credit() -> Column:
    return col("debit_credit_indicator") == "C"


def is_watchlist_debit(rules: Rules) -> Column:
    """Return whether the row is a debit in a watchlist merchant category.

    Applies to any transaction group. Credits in these categories are not subtracted.
    """
    return is_debit() & col("merchant_category_code").isin(*rules.watch_list)


def has_account_and_date() -> Column:
    return col("account_id").isNotNull() & col("transaction_date").isNotNull()


def net_measures(rules: Rules) -> dict[str, Column]:
    """Return the three additive measures from which all first-week features are derived."""
    row_weight, purchase_weight, cash_weight = _weights(rules)
    debit, credit = is_debit(), is_credit()
    cents = to_cents(col("transaction_amount")) * purchase_weight
    credit_cents = -cents if rules.subtract_credits else cents
    return {
        "purchase_cents": when(debit, cents).when(credit, credit_cents),
        "cash_count": when(debit, cash_weight).when(credit, -cash_weight),
        "watch_count": when(is_watchlist_debit(rules), row_weight),
    }


def gross_measures(rules: Rules) -> dict[str, Column]:
    """Return separate debit and credit measures, plus a qualifying row count."""
    row_weight, purchase_weight, cash_weight = _weights(rules)
    debit, credit = is_debit(), is_credit()
    amount = multiply_amount(col("transaction_amount"), purchase_weight)
    return {
        "qualifying_rows": row_weight,
        "purchase_debits": when(debit, amount),
        "purchase_credits": when(credit, amount),
        "cash_debits": when(debit, cash_weight),
        "cash_credits": when(credit, cash_weight),
        "watch_debits": when(is_watchlist_debit(rules), row_weight),
    }


def _weights(rules: Rules) -> tuple[Column, Column, Column]:
    """Return a row's overall, purchase and cash advance weights."""
    purchase_matches = col("purchase_matches")
    cash_matches = col("cash_matches")
    if rules.distinct_lookup:
        return (
            col("matched_groups"),
            least(purchase_matches, lit(1)),
            least(cash_matches, lit(1)),
        )
    return col("matches"), purchase_matches, cash_matches
