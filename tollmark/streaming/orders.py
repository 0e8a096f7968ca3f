"""Streaming order funnel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, least, when

from tollmark.functions.rules import first_match
from tollmark.operators.joins import anti_join, union_by_name
from tollmark.plans.orders.fields import is_accepted
from tollmark.plans.orders.logistics import explode_parcel_tags, with_tag_code
from tollmark.plans.orders.lookups import with_first_activation
from tollmark.sinks.tables import KeyedTable
from tollmark.sources import Source
from tollmark.sources.schemas import LONG, TEXT, TIMESTAMP, struct_schema
from tollmark.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, StreamJob
from tollmark.workspace import materialize

PROGRESS_SCHEMA = struct_schema(
    order_number=LONG,
    ordered_at=TIMESTAMP,
    delivered_at=TIMESTAMP,
    activated_at=TIMESTAMP,
    stage=TEXT,
)
_TAG_SCHEMA = struct_schema(code=TEXT, order_number=LONG)
_ACTIVATION_SCHEMA = struct_schema(code=TEXT, activated_at=TIMESTAMP)


def stream_order_progress(
    spark: SparkSession,
    source: Source,
    *,
    buckets: int = 16,
    folder: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Track each accepted order's stage, from ordered to activated, allowing for out-of-order events.

    An order's imports and parcels are aggregated into one row of streaming state. Activations link to orders only
    by tag code, and a stream-stream join on that key would pair every order and activation of a hot code. Codes are
    therefore stored in two tables of ``buckets`` buckets, and a micro-batch reads only the buckets for its codes.
    """
    job = StreamJob(spark, source, "order_progress", folder, pace)
    imports = (
        job.read("tag_orders")
        .filter(is_accepted())
        .select("order_number", "ordered_at")
    )
    parcels = explode_parcel_tags(
        job.read("order_shipments").filter(col("order_number").isNotNull())
    )
    orders = (
        union_by_name(imports, parcels)
        .groupBy("order_number")
        .agg(
            F.min("ordered_at").alias("ordered_at"),
            F.min("delivered_at").alias("delivered_at"),
            count("integration_id").alias("parcels"),
            count("shipment_id").alias("shipped"),
            collect_set("code").alias("codes"),
        )
        .filter(col("ordered_at").isNotNull())
    )
    activations = (
        with_tag_code(job.read("activations"))
        .select(*_ACTIVATION_SCHEMA.names)
        .dropna()
    )
    funnel = _FunnelTables(spark, job, buckets)
    return job.maintain(
        funnel.progress, union_by_name(orders, activations), funnel.apply
    )


class _FunnelTables:
    """The order progress table and the tag and activation lookup tables.

    Each table skips batches it has already committed, so a replay performs only the missing writes.
    """

    def __init__(self, spark: SparkSession, job: StreamJob, buckets: int):
        self.progress = KeyedTable(
            spark, job.table_path, PROGRESS_SCHEMA, ["order_number"], buckets
        )
        self._tags, self._activations = (
            KeyedTable(spark, f"{job.folder}/{name}", schema, schema.names, buckets)
            for name, schema in (
                ("tags", _TAG_SCHEMA),
                ("activations", _ACTIVATION_SCHEMA),
            )
        )

    def apply(self, batch_df: DataFrame, batch_key: str) -> None:
        events = materialize(batch_df)
        changed_orders = events.filter(col("order_number").isNotNull())
        tags = changed_orders.select(explode("codes").alias("code"), "order_number")
        activations = events.select(*_ACTIVATION_SCHEMA.names).dropna()
        self._tags.upsert(tags, batch=batch_key)
        self._activations.upsert(activations.distinct(), batch=batch_key)

        stage = first_match(
            (col("delivered_at").isNotNull(), "delivered"),
            (col("shipped") > 0, "shipped"),
            (col("parcels") > 0, "handed_off"),
            default="ordered",
        )
        # The only possible update to an unchanged order is an earlier activation, via a tag code in this batch.
        activated_tags = materialize(
            anti_join(self._tags.lookup(activations), changed_orders, ["order_number"])
        )
        orders = union_by_name(
            changed_orders.select(
                "order_number", "ordered_at", "delivered_at", stage.alias("stage")
            ),
            self.progress.lookup(activated_tags).withColumnRenamed(
                "activated_at", "known"
            ),
        )
        tags = union_by_name(tags, activated_tags)
        progress = (
            with_first_activation(orders, tags, self._activations.lookup(tags))
            .withColumn("activated_at", least("activated_at", "known"))
            .withColumn(
                "stage",
                when(col("activated_at").isNull(), col("stage")).otherwise("activated"),
            )
        )
        self.progress.upsert(progress, batch=batch_key)
