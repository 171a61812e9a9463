"""Phone number detection and redaction across all string columns, regardless of column name."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    transform,
    when,
)

from stowline.functions import phones
from stowline.functions.cells import column
from stowline.models.phone_detector import SENSITIVITIES, PhoneDetector

REPORT_COLUMN = "DetectedEntities"


@dataclass(frozen=True)
class RedactionPolicy:
    """Detection and masking settings shared by all redaction jobs.

    Without a ``detector``, detection is rule-based and ``sensitivity`` has no effect on it.
    """

    mask: str = phones.MASK
    sensitivity: str = "HIGH"
    detector: PhoneDetector | None = None

    def __post_init__(self) -> None:
        if self.sensitivity not in SENSITIVITIES:
            raise ValueError(
                f"the sensitivity must be one of {', '.join(SENSITIVITIES)}"
            )

    @classmethod
    def of(
        cls, mask: str, sensitivity: str | None, detector: PhoneDetector | None
    ) -> RedactionPolicy:
        """Build a policy from job options. A sensitivity with no detector uses the built-in one."""
        if sensitivity is None:
            return cls(mask, detector=detector)
        return cls(mask, sensitivity, detector or PhoneDetector())

    @property
    def settings(self) -> dict[str, str | None]:
        """Settings that must match when a job resumes, so its output does not mix two policies."""
        digest = (
            self.detector
            and hashlib.sha256(self.detector.to_json().encode()).hexdigest()
        )
        return {"mask": self.mask, "sensitivity": self.sensitivity, "detector": digest}

    def redact(self, text: Column, column_name: Column | str = "") -> Column:
        """Redact free text, returning a struct of the masked ``text`` and the match ``count``."""
        if self.detector:
            return self.detector.redact(text, self.mask, self.sensitivity, column_name)
        masked = phones.redact_text(text, self.mask)
        count = phones.count_phones_in_text(text)
        return struct(masked.alias("text"), count.alias("count"))


def redact_table(
    df: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    exclude_cols: Sequence[str] = (),
) -> DataFrame:
    """Mask phone numbers in string columns not in ``exclude_cols`` and add ``DetectedEntities``.

    The report lists the row's affected columns in schema order, each with the entity type and the
    match count. It never includes the matched values. This does not trigger a shuffle.
    """
    text_cols = get_text_columns(df.drop(*exclude_cols))
    if policy.detector:
        cells = array(
            *(
                struct(lit(name).alias("name"), column(name).alias("cell"))
                for name in text_cols
            )
        )
        detections = transform(cells, lambda x: policy.redact(x["cell"], x["name"]))
        counts = {
            name: col("_found")[index]["count"] for index, name in enumerate(text_cols)
        }
        masked = {
            name: col("_found")[index]["text"] for index, name in enumerate(text_cols)
        }
    else:
        detections = array(
            *(phones.count_phones_in_cell(column(name)) for name in text_cols)
        )
        counts = {name: col("_found")[index] for index, name in enumerate(text_cols)}
        masked = {
            name: phones.redact_cell(column(name), policy.mask) for name in text_cols
        }
    redacted = {
        name: when(counts[name] > 0, masked[name]).otherwise(column(name))
        for name in text_cols
    }
    return df.withColumn("_found", detections).select(
        *(redacted.get(name, column(name)).alias(name) for name in df.columns),
        entity_report(counts),
    )


def entity_report(counts: Mapping[str, Column]) -> Column:
    """Build the ``DetectedEntities`` column from per-column phone number counts."""
    entities = [
        when(
            count > 0,
            struct(
                lit(name).alias("column"),
                lit(phones.ENTITY_TYPE).alias("entity_type"),
                count.alias("value_count"),
            ),
        )
        for name, count in counts.items()
    ]
    return array_compact(array(*entities)).alias(REPORT_COLUMN)


def detected_columns() -> Column:
    """Return the column names in a row's ``DetectedEntities`` as a comma-separated string."""
    return array_join(col(REPORT_COLUMN)["column"], ",")


def detection_report(df: DataFrame) -> DataFrame:
    """Return one row of phone number counts per string column, computed in a single scan."""
    column_stats = []
    for name in get_text_columns(df):
        cell = column(name)
        embedded_count = when(~phones.is_phone(cell), phones.count_phones_in_text(cell))
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                lit(phones.ENTITY_TYPE).alias("entity_type"),
                F.count(cell).alias("filled_cells"),
                count_if(phones.is_phone(cell)).alias("phone_cells"),
                coalesce(F.sum(embedded_count), lit(0)).alias("embedded_numbers"),
            )
        )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def get_text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, raising ``ValueError`` if there are none."""
    text_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    if not text_cols:
        raise ValueError("the table has no text column to examine")
    return text_cols
