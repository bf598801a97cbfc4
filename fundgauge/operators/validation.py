"""Validation of the store's constraints, applied before every write.

A validator returns all input rows cast to their storage types, with three extra columns:
``reason`` lists the rules that a row violates and is null for a valid row, ``origin`` identifies
the input row, and ``record`` holds a rejected row's original values as JSON.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from fundgauge.functions.numbers import fits_in_type, is_finite, cast_to_storage_type
from fundgauge.functions.sql import exprs, matching_condition_names
from fundgauge.operators.bars import HAS_KEY
from fundgauge.operators.skew import skew_aware_join
from fundgauge.schemas import BAR_KEY, METRIC_TYPES, PRICE, TEXT_LIMITS

REJECTION_COLUMNS = ("origin", "reason", "record")
_JSON_OPTIONS = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"

LISTING_RULES = {
    "missing_value": "symbol IS NULL OR name IS NULL",
    "too_long": " OR ".join(
        f"length({name}) > {limit}" for name, limit in TEXT_LIMITS.items()
    ),
}

# These rules require the fund_name column added by with_fund_name.
IS_UNKNOWN_FUND = "fund_symbol IS NOT NULL AND fund_name IS NULL"
METRIC_KEY_RULES = {
    "missing_value": f"NOT ({HAS_KEY})",
    "too_long": f"length(fund_symbol) > {TEXT_LIMITS['symbol']}",
    "unknown_fund": IS_UNKNOWN_FUND,
}
SCORE_KEY_RULES = {
    "missing_value": "fund_symbol IS NULL",
    "unknown_fund": IS_UNKNOWN_FUND,
}


def with_fund_name(df: DataFrame, funds: DataFrame) -> DataFrame:
    """Add the catalogue's ``fund_name``, which is null for a missing or unknown symbol."""
    fund_names = funds.selectExpr("symbol AS fund_symbol", "name AS fund_name")
    return skew_aware_join(df, fund_names, ["fund_symbol"], "left")


def validate_rows(
    df: DataFrame,
    origin_cols: Sequence[str],
    rules: Mapping[str, str] | None = None,
    types: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Validate each row against ``rules``, which map a reason to a SQL predicate for a violation.

    The double columns in ``types`` are cast to those types; a finite value that does not fit
    marks its row as out_of_range. ``origin_cols`` identify a row.
    """
    rules = {**(rules or {}), **(_build_range_rule(types) if types else {})}
    flagged = df.selectExpr("*", f"{matching_condition_names(rules)} AS reason")
    return _cast_to_stored_types(flagged, origin_cols, types or {})


def origin_sql(columns: Sequence[str]) -> str:
    """Return SQL that concatenates ``columns`` into a row's identifier in the quarantine."""
    return f"concat_ws(' ', {', '.join(f'string({name})' for name in columns)})"


def _build_range_rule(types: Mapping[str, DataType]) -> dict[str, str]:
    predicates = [
        f"(NOT {fits_in_type(name, dtype)} AND {is_finite(name)})"
        for name, dtype in types.items()
    ]
    return {"out_of_range": " OR ".join(predicates)}


def _cast_to_stored_types(
    flagged: DataFrame, origin_cols: Sequence[str], types: Mapping[str, DataType]
) -> DataFrame:
    columns = [name for name in flagged.columns if name != "reason"]
    record_json = f"to_json(struct({', '.join(columns)}), {_JSON_OPTIONS})"
    return flagged.selectExpr(
        *(
            f"{cast_to_storage_type(c, types[c])} AS {c}" if c in types else c
            for c in columns
        ),
        f"CASE WHEN reason IS NOT NULL THEN {origin_sql(origin_cols)} END AS origin",
        "reason",
        f"CASE WHEN reason IS NOT NULL THEN {record_json} END AS record",
    )


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the rejection columns."""
    return validated.filter("reason IS NULL").drop(*REJECTION_COLUMNS)


def rejected(validated: DataFrame) -> DataFrame:
    """Return ``origin, reason, record`` for the rows that failed validation."""
    return validated.filter("reason IS NOT NULL").selectExpr(*REJECTION_COLUMNS)


def validate_listings(listings: DataFrame) -> DataFrame:
    """Validate required fields and length limits of catalogue submissions."""
    return validate_rows(listings, ["listing_id"], LISTING_RULES)


def get_rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return ``origin, reason, record`` for price deliveries missing a fund symbol or date."""
    is_missing_key = f"NOT ({HAS_KEY})"
    return rejected(
        validate_rows(
            deliveries.filter(is_missing_key),
            ["bar_id"],
            {"missing_value": is_missing_key},
        )
    )


def validate_metrics(metrics: DataFrame) -> DataFrame:
    """Round computed metrics of catalogued funds, and check that they fit their storage types."""
    decimal_types = {
        name: dtype for name, dtype in METRIC_TYPES.items() if name != "volume"
    }
    return validate_rows(metrics, BAR_KEY, types=decimal_types)


def validate_metric_updates(updates: DataFrame, funds: DataFrame) -> DataFrame:
    """Validate metric records from an external collector row by row."""
    return validate_rows(
        with_fund_name(updates, funds), ["update_id"], METRIC_KEY_RULES, METRIC_TYPES
    )


def validate_metric_batches(updates: DataFrame, funds: DataFrame) -> DataFrame:
    """Validate metric records per batch: any violation rejects all rows with that ``batch_id``.

    Each row's ``reason`` lists the violations of its whole batch.
    """
    rules = {**METRIC_KEY_RULES, **_build_range_rule(METRIC_TYPES)}
    violation_aggs = [
        f"any({predicate}) AS {name}" for name, predicate in rules.items()
    ]
    per_key = (
        with_fund_name(updates, funds)
        .groupBy("batch_id", *BAR_KEY)
        .agg(*exprs("count(*) > 1 AS duplicate_key", *violation_aggs))
    )
    rule_names = [*rules, "duplicate_key"]
    invalid_batches = (
        per_key.filter(" OR ".join(rule_names))
        .groupBy("batch_id")
        .agg(
            *exprs(
                f"{matching_condition_names({name: f'any({name})' for name in rule_names})} AS reason"
            )
        )
    )
    flagged = skew_aware_join(updates, invalid_batches, ["batch_id"], "left")
    return _cast_to_stored_types(flagged, ["update_id"], METRIC_TYPES)


def constraint_violations(
    listings: DataFrame, updates: DataFrame, scores: DataFrame, funds: DataFrame
) -> DataFrame:
    """Count violations per input table and rule, including rules with no violations."""
    reports = [
        _count_violations("fund_listings", listings, LISTING_RULES, unique=["symbol"]),
        _count_violations(
            "metric_updates",
            with_fund_name(updates, funds),
            {**METRIC_KEY_RULES, **_build_range_rule(METRIC_TYPES)},
            unique=["batch_id", *BAR_KEY],
        ),
        _count_violations(
            "pending_scores",
            with_fund_name(scores, funds),
            {**SCORE_KEY_RULES, **_build_range_rule({"current_price": PRICE})},
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def _count_violations(
    table_name: str, df: DataFrame, rules: Mapping[str, str], unique: Sequence[str] = ()
) -> DataFrame:
    per_key = df.groupBy(*unique).agg(
        *exprs(
            "count(*) AS copies",
            *(f"count_if({predicate}) AS {name}" for name, predicate in rules.items()),
        )
    )
    count_exprs = {name: name for name in rules}
    if unique:
        key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in unique)
        count_exprs["duplicate_key"] = f"CASE WHEN {key_not_null} THEN copies - 1 END"
    sum_exprs = {**count_exprs, "checked_rows": "copies"}
    totals = per_key.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in sum_exprs.items())
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in count_exprs)
    return totals.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(count_exprs)}, {stack_args}) AS (rule, violations)",
        "checked_rows",
    )
