"""Test reports on tables with a single hot key, where a many-to-many join would explode to billions of rows."""

import pytest
from pyspark.sql.functions import count, count_if, expr

from tollmark.catalog import REPORTS
from tollmark.sources import SCHEMAS

ROW_COUNT = 60_000
# One row every 20 seconds from the start of the billing month (4,320 rows per day).
TIMESTAMP_EXPR = "TIMESTAMP_NTZ '2024-08-01' + make_dt_interval(0, 0, 0, id * 20)"


@pytest.fixture(scope="module")
def one_fleet(spark):
    def make_table(name, **column_exprs):
        columns = [
            expr(column_exprs.get(field.name, "NULL")).cast(field.dataType)
            for field in SCHEMAS[name]
        ]
        return name, spark.range(ROW_COUNT).select(*columns).toDF(*SCHEMAS[name].names)

    return dict(
        [
            make_table(
                "tag_transactions",
                transaction_id="id",
                subscription_id="0",
                posted_at=TIMESTAMP_EXPR,
                amount="5",
            ),
            make_table(
                "parking_stays",
                transaction_id="id",
                merchant_id="1",
                entered_at="TIMESTAMP_NTZ '2024-08-01'",
            ),
            make_table(
                "activations",
                subscription_id="id",
                parent_subscription_id="if(id > 0, 0, NULL)",
                root_subscription_id="0",
                activated_at=TIMESTAMP_EXPR,
                cancelled_at=f"{TIMESTAMP_EXPR} + INTERVAL 21 SECONDS",
                document="'7'",
                customer_id="id",
                is_individual="1",
                nfc_code="'A'",
                tag_id="id",
            ),
            make_table(
                "tag_orders",
                order_number="id",
                ordered_at=TIMESTAMP_EXPR,
                status="6",
                campaign_code="'BankOfferLifetime'",
                document="'7'",
                channel="'App'",
                replaced_subscription_id="0",
                sale="struct('7', true, 0, 0)",
                web_tags="array('A')",
            ),
            make_table(
                "order_shipments",
                integration_id="id",
                order_number="id",
                origin_id="18",
                nfc_codes="array('A')",
            ),
            make_table(
                "payment_cards",
                card_id="id",
                card_source="'token'",
                customer_ref="'7'",
                card_bin="'1'",
                registered_at=TIMESTAMP_EXPR,
                gateway_status="'Approved'",
            ),
            make_table("offer_criteria", offer_id="315", kind="'Bin'", value="'1'"),
            make_table(
                "replacement_history",
                order_number="-1 - id",
                order_date="DATE '2022-01-01' + CAST(id % 365 AS INT)",
                root_subscription_id="0",
                outcome="'OK'",
            ),
        ]
    )


@pytest.mark.parametrize(
    ("report", "row_count", "holds_for_every_row"),
    [
        (
            "replacement_billing",
            ROW_COUNT,
            "sponsor_fee = if(order_number = 0, 8, 0) AND origin = 'landing_page'",
        ),
        (
            "replacement_lookback",
            ROW_COUNT,
            f"prior_orders = order_number + {ROW_COUNT}",
        ),
        (
            "sponsor_fee_replay",
            ROW_COUNT,
            "coalesce(blocked_by, order_number) = -1 - 164 * 365",
        ),
        (
            "order_activation_asof",
            ROW_COUNT,
            "subscription_id = order_number DIV 4320 * 4320",
        ),
        ("order_token_asof", ROW_COUNT, "card_id = order_number DIV 4320 * 4320"),
        (
            "order_funnel",
            ROW_COUNT,
            "seq = order_number + 1 AND activation_date = '2024-08-01'",
        ),
        ("card_offer_coverage", ROW_COUNT, f"card_id = {ROW_COUNT - 1} AND in_offer"),
        (
            "customer_identity_clusters",
            ROW_COUNT,
            f"cluster_id = 0 AND cluster_customers = {ROW_COUNT}",
        ),
        (
            "overlapping_tag_activations",
            ROW_COUNT - 1,
            "subscription_b = subscription_a + 1",
        ),
        (
            "double_charges",
            ROW_COUNT - 1,
            "previous_transaction_id = transaction_id - 1",
        ),
        (
            "charges_outside_subscription",
            ROW_COUNT - 2,
            "reason = 'after_cancellation'",
        ),
    ],
)
def test_report_is_complete_and_correct_with_hot_key(
    spark, one_fleet, scattered, report, row_count, holds_for_every_row
):
    result_df = REPORTS[report](spark, one_fleet)
    assert result_df.agg(count("*"), count_if(expr(holds_for_every_row))).first() == (
        row_count,
        row_count,
    )
