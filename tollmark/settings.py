"""Business constants and default report parameters.

Reports never read the system clock. Each takes its run date as an argument, so past runs are reproducible.
The CLI and the scheduled jobs that take ``run_at`` default it to the current time.
"""

from dataclasses import dataclass
from datetime import date, time

RUN_DATE = date(2024, 8, 21)
RUN_TIME = time(6, 0)
REPORTING_START = date(2024, 1, 1)
FIRST_COHORT = date(2023, 3, 1)
MALL_GROUP_ID = 30

# Order system status codes.
INVOICED = 3
APPROVED = 6
ACCEPTED_STATUSES = (INVOICED, APPROVED)

# Order system payment method codes.
CREDIT_CARD = 4
DEBIT_CARD = 7

# Sentinel value that the order and logistics systems use for an unknown tag code.
UNKNOWN_TAG = "0"

# Acquisition origins. MIGRATED also labels every campaign that is not part of the offer.
LANDING_PAGE = "landing_page"
MIGRATED = "migrated"

# Outcomes of a replacement that passed the eligibility rules.
SPONSORED = "OK"
REPEAT = "repeat"


@dataclass(frozen=True)
class Offer:
    """The terms of a bank's tag sponsorship and the criteria that identify its orders.

    Campaigns and channels are matched as substrings. Origins are the ids of the upstream systems that send
    orders to logistics.
    """

    offer_id: int = 315
    started_on: date = date(2021, 10, 1)
    replacement_fee: int = 8
    lookback_months: int = 12
    campaign: str = "BankOffer"
    intake_campaign: str = "BankOfferLi"
    lifetime_campaign: str = "BankOfferLifetime"
    financing_campaign: str = "financing"
    one_off_campaign: str = "Festival"
    landing_page_campaign: str = "lifetime"
    reseller_channel: str = "Reseller"
    support_channel: str = "Support"
    replacement_origins: tuple[int, ...] = (5, 18)
    funnel_origins: tuple[int, ...] = (17, 18, 32, 33, 34, 35)


BANK_OFFER = Offer()
