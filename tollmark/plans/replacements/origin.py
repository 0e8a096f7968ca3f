"""Acquisition channel attribution for contracts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, explode_outer, lit, when

from tollmark.functions.text import contains_ignore_case
from tollmark.operators.joins import semi_join, skew_join
from tollmark.plans.orders.logistics import with_tag_code
from tollmark.plans.replacements.orders import BillingRun
from tollmark.settings import BANK_OFFER, LANDING_PAGE, MIGRATED, RUN_DATE, Offer
from tollmark.sources import Source

_CONTRACT_KEY = "root_subscription_id"


def subscription_origin(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    offer: Offer = BANK_OFFER
) -> DataFrame:
    """Attribute individual customers' subscriptions to their contract's origin: landing page or migration."""
    run = BillingRun(spark, source, run_date, offer)
    subscriptions = run.activations.select(
        "subscription_id", _CONTRACT_KEY, "customer_id", "document"
    ).distinct()
    return with_contract_origin(
        subscriptions, run.activations, run.campaign_orders, offer
    )


def with_contract_origin(
    df: DataFrame, activations: DataFrame, orders: DataFrame, offer: Offer
) -> DataFrame:
    """Add the contract's ``origin``, derived from the campaigns of its first tag.

    Uses the campaigns on the tag's orders or, if it was never ordered, the one-off campaigns that distributed it.
    Conflicting campaigns produce one output row per origin. Contracts with no campaign default to ``MIGRATED``.
    """

    def classify_origin(campaign_col: str) -> Column:
        return when(
            contains_ignore_case(campaign_col, offer.landing_page_campaign),
            LANDING_PAGE,
        ).otherwise(MIGRATED)

    one_off_campaigns = F.filter(
        "tag_campaigns",
        lambda campaign: contains_ignore_case(campaign, offer.one_off_campaign),
    )
    first_tags = (
        with_tag_code(activations)
        .filter(col("parent_subscription_id").isNull())
        .select(
            _CONTRACT_KEY, "code", explode_outer(one_off_campaigns).alias("handed_out")
        )
        .distinct()
    )
    ordered_tags = semi_join(
        with_tag_code(orders.withColumn("nfc_code", explode("web_tags"))),
        first_tags,
        ["code"],
    )
    order_origins = ordered_tags.select(
        "code", classify_origin("campaign_code").alias("ordered_as")
    ).distinct()
    contract_origins = (
        skew_join(first_tags, order_origins, ["code"], "left")
        .select(
            _CONTRACT_KEY,
            coalesce("ordered_as", classify_origin("handed_out")).alias("origin"),
        )
        .distinct()
    )
    return skew_join(df, contract_origins, [_CONTRACT_KEY], "left").select(
        *df.columns, coalesce("origin", lit(MIGRATED)).alias("origin")
    )
