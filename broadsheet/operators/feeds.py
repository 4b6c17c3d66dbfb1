"""Change feeds for issue deliveries and catalog edits.

Messages may be duplicated, late or out of order. Conflicts are resolved per key by send time
(last write wins).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet import schemas
from broadsheet.functions.dates import parse_iso_date
from broadsheet.operators.joins import lookup_join

PUT = "put"
WITHDRAW = "withdraw"
OK = "ok"


@dataclass(frozen=True)
class FeedSpec:
    """The schema, key columns and ordering columns of a feed's accepted messages."""

    schema: StructType
    keys: tuple[str, ...]
    sent_at: str
    message_id: str

    def stamp(self) -> Column:
        """Return a version that orders messages by send time, then by message ID."""
        return F.struct(self.sent_at, self.message_id)

    def latest(self, messages: DataFrame) -> DataFrame:
        """Return the latest message for each key."""
        latest_message = F.max_by(F.struct(*self.schema.names), self.stamp())
        return (
            messages.groupBy(*self.keys)
            .agg(latest_message.alias("last"))
            .select("last.*")
        )

    def newer(self, messages: DataFrame, applied: DataFrame) -> DataFrame:
        """Return the latest message for each key, unless `applied` has an equal or newer one."""
        applied_versions = applied.select(*self.keys, self.stamp().alias("applied"))
        applied_versions = lookup_join(
            applied_versions, messages.select(*self.keys).distinct(), self.keys, "semi"
        )
        return (
            self.latest(messages)
            .join(applied_versions, list(self.keys), "left")
            .where(F.col("applied").isNull() | (self.stamp() > F.col("applied")))
            .drop("applied")
        )


DELIVERIES = FeedSpec(
    schemas.DELIVERED_ISSUES, ("series", "issue"), "delivered_at", "delivery_id"
)
CATALOG_EDITS = FeedSpec(schemas.CATALOG_EDITS, ("series",), "edited_at", "edit_id")


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add the parsed `issue_date`, and a `status` that is "ok" or the first validation error."""
    kind = F.col("kind")
    status = (
        F.when(F.col("series").isNull() | F.col("issue").isNull(), "no_key")
        .when(kind.isNull() | ~kind.isin(PUT, WITHDRAW), "bad_kind")
        .when((kind == PUT) & F.col("issue_date").isNull(), "bad_date")
        .when((kind == PUT) & F.col("text").isNull(), "no_text")
        .otherwise(OK)
    )
    parsed = deliveries.withColumn("issue_date", parse_iso_date(F.col("date_text")))
    return parsed.withColumn("status", status)


def accepted_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that pass validation, with parsed dates."""
    accepted = validate_deliveries(deliveries).where(F.col("status") == OK)
    return accepted.select(*DELIVERIES.schema.names)


def rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that fail validation, with the reason in `status`."""
    return validate_deliveries(deliveries).where(F.col("status") != OK)


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by message ID."""
    return deliveries.dropDuplicates([DELIVERIES.message_id])


def accepted_edits(edits: DataFrame) -> DataFrame:
    """Return the catalog edits with a non-null `series` and a valid `kind`."""
    return edits.where(F.col("series").isNotNull() & F.col("kind").isin(PUT, WITHDRAW))


def filter_upserts(messages: DataFrame) -> DataFrame:
    """Return the messages that insert or update a row."""
    return messages.where(F.col("kind") == PUT)
