"""Maintenance jobs that repair the fact tables or derive metadata tables from them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.functions.identifiers import add_hash_suffix
from foliolake.operators.feeds import get_paper_descriptions, get_latest_titles
from foliolake.operators.latest import latest
from foliolake.operators.merges import merge_titles
from foliolake.operators.skew import salted_join
from foliolake.reports.ingestion import daily_paper_sketches
from foliolake.reports.lineage import text_history
from foliolake.reports.storage import LANDING_MAX_AGE, LANDING_PREFIX, with_expiry
from foliolake.schemas import AUDIT
from foliolake.scratch import materialize
from foliolake.sources.lake import AUDIT_PATH, Lake
from foliolake.sources.tables import Written, missing_required_reason

STATUS_PATH = "metadata/paper_overview"
STATUS_SCHEMA = "paper_id string NOT NULL, title string, status string"

KEYED_AUDIT_PATH = f"{AUDIT_PATH}_keyed"
KEYED_AUDIT_SCHEMA = (
    f"unique_id string NOT NULL, {AUDIT}, copies bigint, sharing bigint"
)

HISTORY_PATH = "silver/paper_text_history"
HISTORY_SCHEMA = (
    "paper_id string NOT NULL, version int NOT NULL, valid_from timestamp NOT NULL, valid_to timestamp, "
    "observations bigint, text_sha256 string"
)

CATALOG_PATH = "metadata/paper_catalog"
CATALOG_SCHEMA = (
    "full_id string NOT NULL, paper_id string NOT NULL, version int, title string, abstract string, "
    "authors array<string> NOT NULL, categories array<string> NOT NULL, entries bigint"
)

SKETCHES_PATH = "metadata/daily_paper_sketches"
SKETCHES_SCHEMA = "event_date date NOT NULL, events bigint, sketch binary"

EXPIRED_PATH = "metadata/expired_objects"
EXPIRED_SCHEMA = "object_key string NOT NULL, size_bytes bigint, expires_at timestamp"


def overwrite_status(lake: Lake) -> Written:
    """Overwrite the table of each paper's latest title and status, and verify that it is readable.

    Events with a null paper_id go to its rejects. If verification fails, the existing rows are kept.
    """
    audit = lake.audit.read()
    has_paper_id = F.col("paper_id").isNotNull()
    statuses = latest(
        audit.filter(has_paper_id), ["paper_id"], ["timestamp", "status"]
    ).select("paper_id", "status")
    titles = latest(
        lake.silver.read(), ["paper_id"], ["processed_timestamp", "title"]
    ).select("paper_id", "title")
    rows = statuses.join(titles, "paper_id", "left").unionByName(
        audit.filter(~has_paper_id).select("paper_id", "status"),
        allowMissingColumns=True,
    )
    validated = rows.withColumn("reason", missing_required_reason(STATUS_SCHEMA))
    return lake.table(STATUS_PATH, STATUS_SCHEMA).replace(
        validated, verify=_validate_readable
    )


def _validate_readable(stored: DataFrame) -> None:
    stored.write.format("noop").mode("append").save()


def rekey_audit(lake: Lake) -> Written:
    """Deduplicate audit events and write them with unique IDs derived only from each event's values.

    ``copies`` counts an event's occurrences, and ``sharing`` counts distinct events with the same original ID.
    """
    audit = lake.audit.read()
    events = materialize(
        audit.groupBy(*audit.columns).agg(F.count("*").alias("copies"))
    )
    id_counts = events.groupBy("event_id").agg(F.count("*").alias("sharing"))
    key_cols = [
        *map(F.col, ("event_id", "paper_id", "storage_path", "status")),
        F.unix_micros("timestamp"),
    ]
    keyed = salted_join(events, id_counts, ["event_id"]).withColumn(
        "unique_id", add_hash_suffix(key_cols[0], *key_cols)
    )
    return lake.table(KEYED_AUDIT_PATH, KEYED_AUDIT_SCHEMA).replace(
        keyed, verify=_require_unique_ids
    )


def _require_unique_ids(stored: DataFrame) -> None:
    duplicate = stored.groupBy("unique_id").count().filter(F.col("count") > 1).first()
    if duplicate:
        raise ValueError(
            f"The id {duplicate['unique_id']} was given to {duplicate['count']} events"
        )


def backfill_titles(lake: Lake, feeds: DataFrame) -> dict[str, Written]:
    """Replace placeholder titles in silver and gold with feed titles, and return each layer's write result."""
    titles = materialize(get_latest_titles(feeds))
    layers = {"silver": lake.silver, "gold": lake.gold}
    return {
        layer: table.replace(merge_titles(table.read(), titles), notes=["action"])
        for layer, table in layers.items()
    }


def write_catalog(lake: Lake, feeds: DataFrame) -> Written:
    """Overwrite the catalog with the papers in ``feeds``, which must be read with `atom.FEED_DESCRIPTIONS`."""
    return lake.table(CATALOG_PATH, CATALOG_SCHEMA).replace(
        get_paper_descriptions(feeds)
    )


def write_text_history(lake: Lake) -> Written:
    """Overwrite the version history table for paper texts."""
    return lake.table(HISTORY_PATH, HISTORY_SCHEMA).replace(
        text_history(lake.silver.read())
    )


def write_daily_sketches(lake: Lake) -> Written:
    """Overwrite the sketch table with one mergeable sketch of ingested papers per day."""
    return lake.table(SKETCHES_PATH, SKETCHES_SCHEMA).replace(
        daily_paper_sketches(lake.audit.read())
    )


def write_expiration_manifest(
    lake: Lake,
    objects: DataFrame,
    as_of: datetime,
    prefix: str = LANDING_PREFIX,
    max_age: timedelta = LANDING_MAX_AGE,
) -> DataFrame:
    """Write a manifest of expired objects and return the expiry status of every listed object.

    This job deletes nothing. The manifest is the input to the object store's own bulk delete operation.
    """
    expiry_status = with_expiry(objects, as_of, prefix, max_age)
    lake.table(EXPIRED_PATH, EXPIRED_SCHEMA).replace(expiry_status.filter("expired"))
    return expiry_status
