"""Record-level validation rules for exchange product files."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.sql_text import identifier, literal, to_sql_literals

# Columns that must not be null or blank, in schema order.
MANDATORY_COLUMNS = """
    currency product_code instrument_code product_description product_type contract_date
    exchange_code contract_multiplier uic uic_order_book cfi_code clearing_business_date
    last_trading_date negative_price_eligibility report_id status unit_of_measure match_algo
    unit_of_measure_quantity settlement_method tick_increment flexible_product_eligibility_ind
    flex_indicator settlement_determination_method position_limit_linked_product
    filac_official_product_name minimum_tick_value uic_type
""".split()

_YES_NO = ("Y", "N")
_PRODUCT_TYPES = ("FUT", "OOF", "OOC", "CMDTYSWAP", "MLEG")

# Allowed codes by column, in schema order.
ALLOWED_CODES = {
    "option_type": ("0", "1"),
    "settlement_instr_product_type": _PRODUCT_TYPES,
    "product_type": _PRODUCT_TYPES,
    "settlement_put_call_indicator": ("0", "1"),
    "negative_price_eligibility": _YES_NO,
    "status": ("1", "5", "6"),
    "assignment_method": ("P", "R"),
    "match_algo": ("101", "102", "103", "104", "105"),
    "settlement_method": ("C", "P"),
    "option_expiration_type": ("0", "1", "2", "99"),
    "list_method": ("0", "1"),
    "flexible_product_eligibility_ind": _YES_NO,
    "flex_indicator": _YES_NO,
    "flow_schedule_type": ("5", "6", "7", "99"),
    "settlement_determination_method": ("1", "2", "5"),
    "option_payout_type": ("1", "2", "3", "4", "5", "6", "7", "8", "99"),
    "contrary_instructions_allowed": _YES_NO,
    "currency_inversion": ("20", "21"),
    "settlement_calculation_method": (
        "VWAP",
        "TWAP",
        "MBO",
        "LTTD",
        "BBID",
        "BOFR",
        "SPRD",
        "OTHR",
    ),
    "spot_period": _YES_NO,
    "active_month": _YES_NO,
    "uic_type": ("1", "2"),
}


@dataclass(frozen=True)
class ValidationRule:
    """A multi-column validation rule. `failures` maps each column to its SQL failure condition."""

    rule_id: int
    name: str
    message: str
    failures: Mapping[str, str]

    def is_broken(self) -> Column:
        """Return whether any column in the row violates the rule."""
        return self.failing_columns().isNotNull()

    def failing_columns(self) -> Column:
        """Return the row's failing column names, comma-separated in rule order, or null if none."""
        name_exprs = (
            f"if({condition}, {literal(name)}, NULL)"
            for name, condition in self.failures.items()
        )
        # Avoid `concat_ws`: codegen would put all checks in one method that is too large to compile.
        return F.expr(
            f"nullif(array_join(array_compact(array({', '.join(name_exprs)})), ','), '')"
        )


def missing_value_conditions(columns: Iterable[str]) -> dict[str, str]:
    """Build a SQL condition per column that matches null or blank values, for any data type."""
    return {
        name: f"{identifier(name)} IS NULL OR "
        f"typeof({identifier(name)}) = 'string' AND trim(string({identifier(name)})) = ''"
        for name in columns
    }


def invalid_code_conditions(codes: Mapping[str, Sequence[str]]) -> dict[str, str]:
    """Build a SQL condition per column for non-null values that do not exactly match a code."""
    return {
        name: f"{identifier(name)} NOT IN ({to_sql_literals(codes[name])})"
        for name in codes
    }


MANDATORY = ValidationRule(
    1,
    "mandatory",
    "The file contains records with values missing for Mandatory Columns. "
    "Missing values found in columns - ",
    missing_value_conditions(MANDATORY_COLUMNS),
)
ALLOWED_VALUES = ValidationRule(
    2,
    "allowed_values",
    "The table contains records with invalid values for the specified columns. "
    "Invalid values found in columns - ",
    invalid_code_conditions(ALLOWED_CODES),
)
RULES = (MANDATORY, ALLOWED_VALUES)

ACCEPT = "accept"
ACCEPT_WITH_NOTICE = "accept_with_notice"
REJECT = "reject"


def derive_file_decision(is_complete: Column, has_valid_codes: Column) -> Column:
    """Reject a file with missing values; otherwise accept it, with a notice for invalid codes."""
    return (
        F.when(~is_complete, REJECT)
        .when(has_valid_codes, ACCEPT)
        .otherwise(ACCEPT_WITH_NOTICE)
    )
