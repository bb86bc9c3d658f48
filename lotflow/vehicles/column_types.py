"""Column type inference for decoder variables, used before creating a typed table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    length,
    lit,
    ltrim,
    nullif,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from lotflow.functions.attributes import SENTINEL
from lotflow.functions.conversions import NUMBER_PATTERN, convert_lossless, split_number
from lotflow.functions.text import full_match

# Maximum number of digits guaranteed to fit in an int, a bigint and a decimal.
_INT_DIGITS = 9
_LONG_DIGITS = 18
_DECIMAL_DIGITS = 38
# Non-numeric candidate types, narrowest first.
_NON_NUMERIC_TYPES = ("boolean", "date", "timestamp_ntz")


def suggest_column_types(values: DataFrame, min_percent: float = 90) -> DataFrame:
    """Infer the narrowest type per `variable` that losslessly stores `min_percent` of its values.

    Missing values are ignored, and a variable with only missing values is typed as string. Numeric
    types are sized to fit every number in the input. Returns `column_type`, the non-missing count
    (`value_rows`), the count the type would reject to the audit (`rejected_rows`), and the
    lexicographically smallest rejected value (`first_rejected`).
    """
    value = nullif(col("value"), lit(SENTINEL))
    fields = StructType.fromDDL(
        ", ".join(f"{candidate} {candidate}" for candidate in _NON_NUMERIC_TYPES)
    )
    reject_conditions = {"number": ~full_match(value, NUMBER_PATTERN)}
    reject_conditions |= {
        field.name: convert_lossless(value, field).reason.isNotNull()
        for field in fields
    }
    integer_part, fractional_part = split_number(
        when(~reject_conditions["number"], value)
    )

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    def summarize_rejects(is_rejected: Column) -> Column:
        first_rejected = F.min(when(is_rejected, value)).alias("first_rejected")
        return struct(
            count_rows_where(is_rejected).alias("rejected_rows"), first_rejected
        )

    # Most variables have low cardinality, so pre-aggregate to test each distinct value only once.
    value_counts = values.dropna(subset="variable").groupBy("variable", "value").count()
    type_stats = value_counts.groupBy("variable").agg(
        count_rows_where(value.isNotNull()).alias("value_rows"),
        F.max(length(ltrim(integer_part, lit("-0")))).alias("whole_digits"),
        F.max(length(fractional_part)).alias("scale"),
        *(
            summarize_rejects(is_rejected).alias(candidate)
            for candidate, is_rejected in reject_conditions.items()
        ),
    )

    def evaluate_candidate(candidate: str, type_name: Column) -> Column:
        valid_rows = col("value_rows") - col(candidate)["rejected_rows"]
        is_eligible = (
            (valid_rows > 0)
            & (100 * valid_rows >= min_percent * col("value_rows"))
            & type_name.isNotNull()
        )
        return when(is_eligible, col(candidate).withField("name", type_name))

    type_names = {"number": _infer_numeric_type()} | {
        candidate: lit(candidate) for candidate in _NON_NUMERIC_TYPES
    }
    return type_stats.withColumn(
        "chosen", coalesce(*map(evaluate_candidate, type_names, type_names.values()))
    ).select(
        "variable",
        coalesce("chosen.name", lit("string")).alias("column_type"),
        "value_rows",
        zeroifnull("chosen.rejected_rows").alias("rejected_rows"),
        "chosen.first_rejected",
    )


def _infer_numeric_type() -> Column:
    """Return the numeric type name that fits `whole_digits` and `scale`, or null if none does."""
    scale = col("scale")
    precision = col("whole_digits") + col("scale")
    return (
        when((scale == 0) & (precision <= _INT_DIGITS), "int")
        .when((scale == 0) & (precision <= _LONG_DIGITS), "bigint")
        .when(
            precision <= _DECIMAL_DIGITS,
            format_string("decimal(%d,%d)", precision, scale),
        )
    )
