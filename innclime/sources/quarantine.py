"""Quarantine invalid messages so that they cannot fail a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.operators.decode import is_ok, is_rejected
from innclime.sources.folders import Folder
from innclime.sources.outputs import save_table

QUARANTINE_SCHEMA = "msg_id bigint, arrived_at timestamp, msg_key string, msg_value string, status string"


def rejected_text() -> Column:
    """Return the raw payload if rejected, else null, since typed columns replace it."""
    return F.when(is_rejected(), F.col("msg_value")).alias("msg_value")


def route_messages(decoded: DataFrame, folder: Folder) -> DataFrame:
    """Write messages partitioned by decoding outcome, and return all of them as stored.

    A single pass writes typed rows to ``destination=accepted`` and rejected messages to
    ``destination=quarantine``, which keeps the raw payload and the rejection reason in ``status``.
    """
    destination = (
        F.when(is_ok(), "accepted").when(is_rejected(), "quarantine").otherwise("empty")
    )
    routed = decoded.withColumns(
        {"msg_value": rejected_text(), "destination": destination}
    )
    return save_table(routed, folder, ["destination"])


def quarantine_invalid(decoded: DataFrame, folder: Folder) -> DataFrame:
    """Write messages with ``route_messages`` and return only the accepted ones."""
    return route_messages(decoded, folder).filter(F.col("destination") == "accepted")
