from tests.support.compare import to_sorted_tuples
from tests.support.tables import parse_timestamp, parse_date
from tollmark.plans.orders.funnel import order_funnel


def order(order_number, ordered_at="2024-08-01", **overrides):
    return (
        dict(
            order_number=order_number,
            ordered_at=parse_timestamp(ordered_at),
            status=6,
            campaign_code="bankofferlifetime",
        )
        | overrides
    )


def make_shipment(order_number, **overrides):
    return (
        dict(integration_id=order_number, order_number=order_number, origin_id=18)
        | overrides
    )


def test_run_on_first_of_month_covers_previous_seven_full_months(spark, tables):
    order_dates = {
        40: "2024-01-31 23:59",
        30: "2024-02-01",
        20: "2024-08-31 23:59",
        10: "2024-09-01",
    }
    source = tables(
        tag_orders=[
            order(order_number, ordered_at)
            for order_number, ordered_at in order_dates.items()
        ],
        order_shipments=[make_shipment(order_number) for order_number in order_dates],
    )
    funnel_df = order_funnel(spark, source, run_date=parse_date("2024-09-01"))
    assert to_sorted_tuples(funnel_df.select("seq", "order_number")) == [
        (1, 20),
        (2, 30),
    ]


def test_selects_first_activated_tag_using_latest_activation_per_tag(spark, tables):
    source = tables(
        tag_orders=[order(1)],
        order_shipments=[
            make_shipment(
                1, nfc_codes=["unused"], delivered_at=parse_timestamp("2024-08-02")
            ),
            make_shipment(
                1, nfc_codes=["reused"], delivered_at=parse_timestamp("2024-08-03")
            ),
            make_shipment(
                1, nfc_codes=["fresh"], delivered_at=parse_timestamp("2024-08-04")
            ),
        ],
        activations=[
            dict(
                subscription_id=1,
                tag_id=1,
                nfc_code="REUSED",
                activated_at=parse_timestamp("2022-01-01"),
            ),
            dict(
                subscription_id=2,
                tag_id=1,
                nfc_code="REUSED",
                activated_at=parse_timestamp("2024-08-09"),
            ),
            dict(
                subscription_id=3,
                tag_id=2,
                nfc_code="FRESH",
                activated_at=parse_timestamp("2024-08-05"),
            ),
        ],
    )
    dates_df = order_funnel(spark, source).select("delivery_date", "activation_date")
    assert to_sorted_tuples(dates_df) == [
        (parse_date("2024-08-04"), parse_date("2024-08-05"))
    ]


def test_paid_replacement_is_freight_exempt_unless_computed_exemption_is_enabled(
    spark, tables
):
    source = tables(
        tag_orders=[order(1, replaced_subscription_id=5, amount_cents=2990)],
        order_shipments=[make_shipment(1)],
    )
    assert order_funnel(spark, source).first().freight_exempt is True
    assert (
        order_funnel(spark, source, use_computed_exemption=True).first().freight_exempt
        is False
    )
