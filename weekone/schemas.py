"""Schemas for the tables that the library reads and writes."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


class SchemaError(ValueError):
    """Raised when a required column is missing or has an unexpected data type."""


def build_schema(*fields: StructField, **types: DataType) -> StructType:
    """Build a schema from existing fields followed by new nullable fields."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in types.items())]
    )


HISTORY_LEDGER = build_schema(
    account_id=LongType(),
    transaction_date=DateType(),
    transaction_amount=MONEY,
    output_transaction_code_internal=IntegerType(),
    transaction_category=IntegerType(),
    terms_balance=IntegerType(),
    merchant_sic_class_code=IntegerType(),
    debit_credit_indicator=StringType(),
)

# The three extra columns distinguish duplicate postings from separate charges with equal values.
LEDGER = build_schema(
    *HISTORY_LEDGER,
    transaction_reference_number=StringType(),
    transaction_id=LongType(),
    time_post=TimestampNTZType(),
)
POSTING_COLUMNS = tuple(LEDGER.names[len(HISTORY_LEDGER) :])

# Maps posting system column names to the internal names used after reading.
WORKING_NAMES = {
    "output_transaction_code_internal": "tran_code",
    "transaction_category": "tran_cat_code",
    "terms_balance": "tran_terms_bal",
    "merchant_sic_class_code": "merchant_category_code",
}
STORED_NAMES = {working: stored for stored, working in WORKING_NAMES.items()}
WORKING_LEDGER = build_schema(
    **{WORKING_NAMES.get(f.name, f.name): f.dataType for f in LEDGER}
)

ACCOUNTS = build_schema(
    account_id=LongType(), date_open=DateType(), original_credit_limit=MONEY
)

CODE_COLUMNS = ("tran_code", "tran_cat_code", "tran_terms_bal")
LOOKUP = build_schema(
    **dict.fromkeys(CODE_COLUMNS, IntegerType()), tran_group=StringType()
)

QA_ROWS = build_schema(
    account_id=LongType(),
    transaction_date=DateType(),
    transaction_amount=MONEY,
    date_open=DateType(),
    original_credit_limit=MONEY,
    **dict.fromkeys(CODE_COLUMNS, IntegerType()),
    merchant_category_code=IntegerType(),
    debit_credit_indicator=StringType(),
)

LEDGER_WITH_ACCOUNTS = build_schema(
    *QA_ROWS, *(LEDGER[name] for name in POSTING_COLUMNS)
)
LEDGER_WITH_GROUPS = build_schema(*LEDGER_WITH_ACCOUNTS, tran_group=StringType())

FEATURES = build_schema(
    account_id=LongType(),
    seventh_tran_date=DateType(),  # seventh calendar day of card usage
    days_to_ftran=LongType(),  # days from account opening to first use
    fwamtprch=MONEY,  # first-week purchase amount
    fwpctprchcl=MONEY,  # fwamtprch as a percentage of the credit limit
    fwmccnumth=LongType(),  # number of debits in high-risk merchant categories
    fwnumcash=LongType(),  # number of cash advances, net of reversals
    fwnumthigh=LongType(),  # fwmccnumth + fwnumcash
)
MODEL_INPUTS = tuple(FEATURES.names[2:])
WEEK_FEATURES = tuple(FEATURES.names[3:])

LOOKUP_LINES = build_schema(line_no=LongType(), line_text=StringType())
QA_LINES = build_schema(
    line_id=LongType(), file_name=StringType(), line_text=StringType()
)
RUN_LOG = build_schema(run_id=LongType(), run_date=DateType(), succeeded=BooleanType())
OUTCOMES = build_schema(
    account_id=LongType(), went_bad=BooleanType(), decided_on=DateType()
)
