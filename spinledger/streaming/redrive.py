"""Repair and republish dead-letter records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.operators.constraints import validate_records
from spinledger.operators.repair import REPAIRABLE_FAULTS, repair_messages
from spinledger.schema import LOG_ORDER, ROUND_KEY
from spinledger.sources.base import Topic
from spinledger.sources.tables import DeadLetters
from spinledger.sources.topics import with_source_position
from spinledger.workspace import reliable_checkpoint


def redrive(
    rejected_df: DataFrame, retry_topic: Topic, dead_letters: DeadLetters, label: str
) -> DataFrame:
    """Republish records that are valid after repair; dead-letter the rest with their original bytes.

    Returns the repair attempts, with their original `reason`, new `fault` and ledger values.
    """
    rejected_df = reliable_checkpoint(rejected_df)
    is_repairable = F.col("reason").isin(*REPAIRABLE_FAULTS)
    attempted_df = reliable_checkpoint(
        validate_records(repair_messages(rejected_df.where(is_repairable)))
    )
    repaired_df = with_source_position(attempted_df.where(F.isnull("fault")))
    retry_topic.publish(
        repaired_df, F.col(ROUND_KEY), F.col("msg_value"), LOG_ORDER, label
    )

    failed_df = attempted_df.where(F.isnotnull("fault")).withColumn(
        "msg_value", F.col("original_value")
    )
    dead_letters.append(
        rejected_df.where(~is_repairable).union(failed_df.select(*rejected_df.columns)),
        label,
    )
    return attempted_df
