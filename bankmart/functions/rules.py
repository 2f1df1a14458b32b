"""Classification rules as ordered `when` chains built from `config`.

Each rule is a first-match chain; comparisons are exact and case-sensitive,
and NULL handling follows SQL three-valued logic unless stated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankmart import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(age, bands=config.AGE_BANDS, fallback: str = config.AGE_FALLBACK_BAND) -> Column:
    """Inclusive age bands; NULL and every age outside the bands get `fallback`."""
    age = _col(age)
    chain = None
    for low, high, label in bands:
        cond = age.between(low, high)
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    return chain.otherwise(F.lit(fallback))


def asset_class(status, dpd, classes=config.DPD_CLASSES) -> Column:
    """CLOSED when the status says so, else the days-past-due class; NULL
    (no default) for NULL or negative days past due."""
    status, dpd = _col(status), _col(dpd)
    chain = F.when(status == config.LOAN_CLOSED_STATUS, F.lit("CLOSED"))
    for low, high, label in classes:
        cond = dpd >= low if high is None else dpd.between(low, high)
        chain = chain.when(cond, F.lit(label))
    return chain


def bad_reason(amount, owner) -> Column:
    """Why a transaction is rejected: a negative amount outranks a missing
    account owner; NULL when the row is valid."""
    amount, owner = _col(amount), _col(owner)
    return (
        F.when(amount < 0, F.lit(config.REASON_NEGATIVE_AMOUNT))
        .when(owner.isNull(), F.lit(config.REASON_ORPHAN_ACCOUNT))
    )


def relationship_tier(num_accounts, total_balance, segment) -> Column:
    """NO_ACCOUNT, PLATINUM, GOLD or SILVER, first match wins."""
    num_accounts, total_balance, segment = _col(num_accounts), _col(total_balance), _col(segment)
    return (
        F.when(num_accounts == 0, F.lit(config.TIER_NO_ACCOUNT))
        .when((total_balance >= F.lit(config.PLATINUM_BALANCE)) | (segment == config.PLATINUM_SEGMENT),
              F.lit(config.TIER_PLATINUM))
        .when(total_balance >= F.lit(config.GOLD_BALANCE), F.lit(config.TIER_GOLD))
        .otherwise(F.lit(config.TIER_SILVER))
    )


def attention_flag(max_dpd, fraud_txn_count, kyc_status) -> Column:
    """Severe arrears (NULL read as false) OR any fraud OR KYC not verified,
    in three-valued logic: a NULL KYC status with nothing else true is NULL."""
    max_dpd, fraud_txn_count, kyc_status = _col(max_dpd), _col(fraud_txn_count), _col(kyc_status)
    return (
        F.coalesce(max_dpd > config.ATTENTION_DPD, F.lit(False))
        | (fraud_txn_count > 0)
        | (kyc_status != config.KYC_VERIFIED)
    )
