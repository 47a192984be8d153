"""Column expressions for class labels: return classification, majority voting and signal names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.schemas import CRASH, NEUTRAL, PUMP, SIGNALS
from wickline.settings import LabelConfig


def classify_return(
    forward_return: Column, label_config: LabelConfig = LabelConfig()
) -> Column:
    """Classify a finite or null return. Thresholds are exclusive, null is neutral, and crash takes precedence over pump."""
    return (
        F.when(forward_return < label_config.crash_threshold, CRASH)
        .when(forward_return > label_config.pump_threshold, PUMP)
        .otherwise(NEUTRAL)
    )


def class_to_direction(class_id: Column) -> Column:
    """Map a class ID to a direction: 1 for pump, -1 for crash and 0 for neutral."""
    return F.when(class_id == CRASH, -1).otherwise(class_id)


def signal_name(class_id: Column) -> Column:
    """Map a class ID to ``neutral``, ``pump`` or ``crash``."""
    return F.get(F.array(*map(F.lit, SIGNALS)), class_id)


def majority_vote_lowest_class(vote_cols: Sequence[str]) -> Column:
    """Return the most frequent non-null vote, breaking ties by lowest class ID, as in batch scoring."""
    return F.expr(f"array_min(array({_top_votes_sql(vote_cols)}))")


def majority_vote_first_column(vote_cols: Sequence[str]) -> Column:
    """Return the most frequent non-null vote, breaking ties by column order, as in serving."""
    return F.expr(f"coalesce({_top_votes_sql(vote_cols)})")


def count_votes_for(class_col: str, vote_cols: Sequence[str]) -> Column:
    """Count the vote columns whose value equals that of ``class_col``."""
    return F.expr(_vote_count_sql(class_col, vote_cols))


def count_non_null_votes(vote_cols: Sequence[str]) -> Column:
    """Count the vote columns that are not null."""
    return F.expr(" + ".join(f"int({vote_col} IS NOT NULL)" for vote_col in vote_cols))


def _vote_count_sql(class_col: str, vote_cols: Sequence[str]) -> str:
    return " + ".join(f"IF({vote_col} = {class_col}, 1, 0)" for vote_col in vote_cols)


def _top_votes_sql(vote_cols: Sequence[str]) -> str:
    """Build one SQL expression per column, giving its vote if that class has the highest vote count and null otherwise."""
    max_count = f"greatest(0, {', '.join(_vote_count_sql(vote_col, vote_cols) for vote_col in vote_cols)})"
    return ", ".join(
        f"IF({_vote_count_sql(vote_col, vote_cols)} = {max_count}, {vote_col}, NULL)"
        for vote_col in vote_cols
    )
