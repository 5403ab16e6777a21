"""Feature table settings, persisted so that scoring builds the same features as training."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from typing import Any, Self

from pyspark.sql import SparkSession

from spendcast.sources import files

WINDOW_STRIDES = ("day", "week", "month")
# A customer counts as returning when their future value is above this amount.
RETURN_THRESHOLD = 1.0


@dataclass(frozen=True)
class StoredSettings:
    """Base class for settings dataclasses that load from JSON or YAML and save as JSON."""

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Self:
        """Build settings from a mapping. Unknown keys raise, so typos cannot silently fall back to defaults."""
        unknown_keys = sorted(set(values) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(
                f"Unknown settings for {cls.__name__}: {', '.join(unknown_keys)}"
            )
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in values.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load settings from any Hadoop-compatible file system."""
        return cls.from_mapping(files.read_config_file(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the settings as JSON."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))


@dataclass(frozen=True)
class Settings(StoredSettings):
    """Column roles, window lengths and feature options for a transaction log.

    Attributes:
        customer_id_column: Customer ID column. Any scalar type; cast to string in all outputs.
        date_column: Transaction date column. A date, a timestamp, or a strict yyyy-MM-dd string.
        value_column: Amount column whose future sum is the prediction target.
        days_lookback: Features cover the window date and this many days before it.
        days_lookahead: The label is summed over this many days after the window date.
        ignore_columns: Input columns to exclude from feature generation.
        column_roles: Input columns grouped under ``numeric``, ``boolean`` and ``text``. If unset,
            roles are inferred from the schema.
        numeric_transforms: Names of one-argument Spark aggregates for numeric and boolean columns.
        text_transforms: Any of ``n_distinct`` and ``unique_list``.
        exclude_columns: Generated columns to drop from the output table.
        trigger_date_column: If set, windows are generated only ``wait_days`` after these dates.
        wait_days: Days between a trigger date and its window date.
        window_stride: Rolling window frequency: ``day``, ``week`` (Mondays) or ``month`` (the 1st).
        max_windows_per_customer: If set, sample up to this many rolling windows per customer.
        require_full_lookahead: Exclude new customers whose lookahead extends past the end of the log.
        holdout_month: First-purchase windows in this month (yyyy-MM) form the test split.
        return_threshold: Future value above which the class label is 1.
    """

    customer_id_column: str = "customer_id"
    date_column: str = "date"
    value_column: str = "value"
    days_lookback: int = 365
    days_lookahead: int = 365
    ignore_columns: Sequence[str] = ()
    column_roles: Mapping[str, Sequence[str]] | None = None
    numeric_transforms: Sequence[str] = ("avg", "max", "min", "sum")
    text_transforms: Sequence[str] = ("n_distinct", "unique_list")
    exclude_columns: Sequence[str] = ()
    trigger_date_column: str | None = None
    wait_days: int = 0
    window_stride: str = "day"
    max_windows_per_customer: int | None = None
    require_full_lookahead: bool = False
    holdout_month: str = "2024-03"
    return_threshold: float = RETURN_THRESHOLD

    def __post_init__(self) -> None:
        if self.days_lookback < 0 or self.wait_days < 0:
            raise ValueError("days_lookback and wait_days cannot be negative")
        if self.days_lookahead < 1:
            raise ValueError("days_lookahead must be at least 1")
        if self.window_stride not in WINDOW_STRIDES:
            raise ValueError(f"window_stride must be one of {WINDOW_STRIDES}")
        if (
            self.max_windows_per_customer is not None
            and self.max_windows_per_customer < 1
        ):
            raise ValueError("max_windows_per_customer must be at least 1")
        if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", self.holdout_month):
            raise ValueError("holdout_month must have the form yyyy-MM")

    @property
    def role_columns(self) -> tuple[str, str, str]:
        """The names of the customer, date and value columns."""
        return self.customer_id_column, self.date_column, self.value_column
