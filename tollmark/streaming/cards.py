"""Streaming view of payment gateway token registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tollmark.operators.joins import flag_matching
from tollmark.plans.subscriptions.cards import (
    is_approved,
    read_offer_bins,
    token_attempts,
)
from tollmark.settings import BANK_OFFER, Offer
from tollmark.sinks.tables import KeyedTable
from tollmark.sources import Source
from tollmark.sources.schemas import BOOLEAN, LONG, TEXT, struct_schema
from tollmark.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, StreamJob

TOKEN_SCHEMA = struct_schema(
    document=TEXT,
    attempts=LONG,
    approvals=LONG,
    card_id=LONG,
    card_bin=TEXT,
    in_offer=BOOLEAN,
)


def stream_current_token(
    spark: SparkSession,
    source: Source,
    *,
    offer: Offer = BANK_OFFER,
    folder: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER
) -> DataFrame:
    """Track each document's registration counts, its current approved token and that token's offer eligibility."""
    job = StreamJob(spark, source, "current_token", folder, pace)
    table = KeyedTable(spark, job.table_path, TOKEN_SCHEMA, ["document"])
    tokens_by_document = (
        token_attempts(job.read("payment_cards"))
        .filter(col("document").isNotNull())
        .groupBy("document")
        .agg(
            count("*").alias("attempts"),
            count_if(is_approved()).alias("approvals"),
            F.max(when(is_approved(), struct("card_id", "card_bin"))).alias("card"),
        )
        .select("document", "attempts", "approvals", "card.*")
    )

    # A few BINs cover most cards. Join per micro-batch to get the skew handling that streaming joins lack.
    def upsert_batch(batch_df: DataFrame, batch: str) -> None:
        table.upsert(
            flag_matching(
                batch_df,
                read_offer_bins(spark, source, offer),
                ["card_bin"],
                "in_offer",
            ),
            batch=batch,
        )

    return job.maintain(table, tokens_by_document, upsert_batch)
