"""Per-test Spark configuration overrides."""

from __future__ import annotations

from spinledger.operators.joins import BROADCAST_LIMIT_SETTING
from spinledger.plans.run import SEGMENT_ROWS_SETTING

# Exercise large-input code paths on small data: many blocks and batches, and no broadcast joins.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "-1",
    SEGMENT_ROWS_SETTING: "200",
}
