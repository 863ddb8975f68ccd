"""Customer-record operators: validation, quarantine, latest record per customer.

A record is usable by the classifier when age and balance are present, the
balance is a number (not NaN) and the label is 0 or 1.  Of each customer the
latest usable record is the current one.  Ages out of range are kept: they are
plausible typing errors, not missing values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molino.operators.ranking import latest_per_key

CUSTOMER_KEY = ("cliente_id",)
RECORD_KEY = ("cliente_id", "recorded_at")
FEATURES = ("edad", "saldo")
LABEL = "comprara_producto"
RECORD_COLUMNS = ("cliente_id", "edad", "saldo", "comprara_producto", "recorded_at")


def rejection_reason(
    age: Column | None = None, balance: Column | None = None, label: Column | None = None
) -> Column:
    """The first reason a record is unusable, or NULL when it is usable.

    The columns default to edad, saldo and comprara_producto.
    """
    age = F.col("edad") if age is None else age
    balance = F.col("saldo") if balance is None else balance
    label = F.col(LABEL) if label is None else label
    return (
        F.when(age.isNull(), F.lit("edad_null"))
        .when(balance.isNull(), F.lit("saldo_null"))
        .when(F.isnan(balance), F.lit("saldo_nan"))
        .when(label.isNull(), F.lit("label_null"))
        .when(~label.isin(0, 1), F.lit("label_invalid"))
    )


def usable(df: DataFrame) -> DataFrame:
    """Records the classifier can use."""
    return df.where(rejection_reason().isNull())


def quarantined(records: DataFrame) -> DataFrame:
    """Unusable records, copies counted once: cliente_id, recorded_at, reason."""
    tagged = records.select(*RECORD_KEY, rejection_reason().alias("reason"))
    return tagged.where(F.col("reason").isNotNull()).distinct()


def latest_records(records: DataFrame) -> DataFrame:
    """The latest usable record of each customer, with its values unchanged."""
    return latest_per_key(
        usable(records.select(*RECORD_COLUMNS)),
        key=CUSTOMER_KEY,
        order=("recorded_at",),
        payload=("edad", "saldo", LABEL),
    ).select(*RECORD_COLUMNS)


def upsert(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw records into a current table of latest usable records.

    A record older than the stored one changes nothing; merging in any batches
    or order gives the same table as one pass over all records.
    """
    fresh = usable(batch.select(*RECORD_COLUMNS))
    combined = fresh if current is None else current.select(*RECORD_COLUMNS).unionByName(fresh)
    return latest_records(combined)


def prepared_customers(records: DataFrame) -> DataFrame:
    """Prepared customers: cliente_id, edad, saldo, label (int), recorded_at."""
    return latest_records(records).withColumnRenamed(LABEL, "label")
