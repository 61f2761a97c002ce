"""Business parameters and report header spellings.

Every value here is a default; the functions that use one take it as a
keyword argument so a caller can override it per run.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Singapore dollar to taka conversion rate used for ads spend.
FX_SGD_TO_BDT = Decimal("95")

# Orders below this amount (BDT) are class MCO, the rest PCMO.
ORDER_CLASS_THRESHOLD = Decimal("2000")

# Substrings of "<campaign> <ad set>" (lowercased) that mark a cold audience,
# and the substrings that mark a warm one and veto the cold mark.
COLD_KEYWORDS = ("prospecting", "cold", "broad")
WARM_KEYWORDS = ("remarketing", "retarget", "rmk", "retargeting", "rm")

# Workbook sheet holding the ads rows, and the text that marks its header row.
RAW_SHEET_NAME = "Raw Data Report"
HEADER_MARKER = "campaign name"

# Texts of which one marks the header row of a workbook with orders.
ORDER_HEADER_MARKERS = ("invoice number", "order id")

# Alerts need at least this many KPI dates of history.
MIN_HISTORY_DAYS = 7

# Length of the alert feed.
ALERT_FEED_LENGTH = 200

# Daily account scope written on every KPI row.
ACCOUNT_SCOPE = "account"
EMPTY_SCOPE_KEYS = "{}"


@dataclass(frozen=True)
class Targets:
    """Daily business targets; ranges include both ends."""

    revenue_min: float = 35000
    orders_min: int = 30
    orders_max: int = 35
    spend_min: float = 9500
    spend_max: float = 12500
    roas_min: float = 5
    cpa_max: float = 300


DEFAULT_TARGETS = Targets()

# North-star colour bands: points at or above each bound earn the colour.
GREEN_MIN_POINTS = 4
YELLOW_MIN_POINTS = 3

# Header spellings of the ads report, in priority order per field.
AD_DATE_HEADERS = ("Reporting ends", "Date")
AD_CAMPAIGN_HEADERS = ("Campaign name", "Campaign")
AD_ADSET_HEADERS = ("Ad Set Name", "Ad set name")
AD_NAME_HEADER = "Ad name"
AD_ACCOUNT_HEADER = "Account ID"
AD_ID_HEADER = "Ad ID"
AD_OBJECTIVE_HEADER = "Objective"
AD_LEVEL_HEADERS = ("Delivery level", "Delivery Level")
AD_SPEND_SGD_HEADERS = ("Amount spent (SGD)", "Amount Spent (SGD)")
AD_SPEND_BDT_HEADER = "Amount spent (BDT)"
AD_CONVERSATIONS_HEADER = "Messaging conversations started"
AD_RESULTS_HEADER = "Results"
AD_CLICKS_HEADERS = ("Clicks (all)", "Link clicks")
AD_IMPRESSIONS_HEADER = "Impressions"
AD_CTR_HEADER = "CTR (all)"
AD_CPM_HEADER = "CPM (cost per 1,000 impressions)"
AD_FREQUENCY_HEADER = "Frequency"
AD_COST_PER_CONVERSATION_HEADER = "Cost per messaging conversation started"

# The only spellings the prospecting flag looks at.
PROSPECTING_CAMPAIGN_HEADER = "Campaign name"
PROSPECTING_ADSET_HEADER = "Ad Set Name"

# Header spellings of the sales export, in priority order per field.
ORDER_ID_HEADERS = ("Invoice Number", "Order ID")
ORDER_DATE_HEADERS = ("Creation Date", "Order Date")
ORDER_STATUS_HEADERS = ("Order Status", "Status")
ORDER_PAID_HEADERS = ("Paid Amount", "Paid Amount (BDT)")
ORDER_DUE_HEADERS = ("Due Amount", "Due Amount (BDT)")
ORDER_CONVERSATION_HEADER = "Conversation ID"
