"""Pick report fields from alternative header spellings, row by row.

Rule "first non-empty": take the first listed header whose cell is present,
non-null and non-empty; when none is, take the cell under the last listed
header (null when that header is absent). Headers match exactly, case and
spaces included, and values are never trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger import config as C
from adledger.sources.grid import cell

AD_HEADERS = (
    *C.AD_DATE_HEADERS,
    *C.AD_CAMPAIGN_HEADERS,
    *C.AD_ADSET_HEADERS,
    C.AD_NAME_HEADER,
    C.AD_ACCOUNT_HEADER,
    C.AD_ID_HEADER,
    C.AD_OBJECTIVE_HEADER,
    *C.AD_LEVEL_HEADERS,
    *C.AD_SPEND_SGD_HEADERS,
    C.AD_SPEND_BDT_HEADER,
    C.AD_CONVERSATIONS_HEADER,
    C.AD_RESULTS_HEADER,
    *C.AD_CLICKS_HEADERS,
    C.AD_IMPRESSIONS_HEADER,
    C.AD_CTR_HEADER,
    C.AD_CPM_HEADER,
    C.AD_FREQUENCY_HEADER,
    C.AD_COST_PER_CONVERSATION_HEADER,
    C.PROSPECTING_CAMPAIGN_HEADER,
    C.PROSPECTING_ADSET_HEADER,
)

ORDER_HEADERS = (
    *C.ORDER_ID_HEADERS,
    *C.ORDER_DATE_HEADERS,
    *C.ORDER_STATUS_HEADERS,
    *C.ORDER_PAID_HEADERS,
    *C.ORDER_DUE_HEADERS,
    C.ORDER_CONVERSATION_HEADER,
)

AD_FIELD_COLUMNS = (
    "date_text",
    "account_id",
    "campaign_name",
    "adset_name",
    "ad_name",
    "ids",
    "objective",
    "delivery_level",
    "spend_sgd_text",
    "spend_bdt_text",
    "conversations_text",
    "results_text",
    "clicks_text",
    "impressions_text",
    "ctr_text",
    "cpm_text",
    "frequency_text",
    "cost_per_conversation_text",
)

ORDER_FIELD_COLUMNS = (
    "order_id",
    "order_date_text",
    "order_status",
    "paid_text",
    "due_text",
    "conversation_id",
)


def _filled(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def first_filled(headers: tuple[str, ...]) -> Column:
    """First non-empty cell among ``headers``, else the last header's cell."""
    cells = [cell(h) for h in headers]
    out = cells[-1]
    for c in reversed(cells[:-1]):
        out = F.when(_filled(c), c).otherwise(out)
    return out


def first_present(headers: tuple[str, ...]) -> Column:
    """First non-null cell among ``headers`` (an empty cell counts as present)."""
    return F.coalesce(*[cell(h) for h in headers])


def resolve_ad_fields(rows: DataFrame) -> DataFrame:
    """Add the ads report fields (as text) to rows of ``report_rows`` built with AD_HEADERS."""
    return rows.withColumns(
        {
            "date_text": first_filled(C.AD_DATE_HEADERS),
            "account_id": F.nullif(first_filled((C.AD_ACCOUNT_HEADER,)), F.lit("")),
            "campaign_name": first_filled(C.AD_CAMPAIGN_HEADERS),
            "adset_name": first_filled(C.AD_ADSET_HEADERS),
            "ad_name": cell(C.AD_NAME_HEADER),
            "ids": F.nullif(first_filled((C.AD_ID_HEADER,)), F.lit("")),
            "objective": F.nullif(first_filled((C.AD_OBJECTIVE_HEADER,)), F.lit("")),
            "delivery_level": F.when(_filled(first_filled(C.AD_LEVEL_HEADERS)), first_filled(C.AD_LEVEL_HEADERS))
            .otherwise(F.lit("")),
            "spend_sgd_text": first_present(C.AD_SPEND_SGD_HEADERS),
            "spend_bdt_text": cell(C.AD_SPEND_BDT_HEADER),
            "conversations_text": cell(C.AD_CONVERSATIONS_HEADER),
            "results_text": cell(C.AD_RESULTS_HEADER),
            "clicks_text": first_filled(C.AD_CLICKS_HEADERS),
            "impressions_text": cell(C.AD_IMPRESSIONS_HEADER),
            "ctr_text": cell(C.AD_CTR_HEADER),
            "cpm_text": cell(C.AD_CPM_HEADER),
            "frequency_text": cell(C.AD_FREQUENCY_HEADER),
            "cost_per_conversation_text": cell(C.AD_COST_PER_CONVERSATION_HEADER),
            "prospecting_campaign": cell(C.PROSPECTING_CAMPAIGN_HEADER),
            "prospecting_adset": cell(C.PROSPECTING_ADSET_HEADER),
        }
    )


def resolve_order_fields(rows: DataFrame) -> DataFrame:
    """Add the sales export fields (as text) to rows of ``report_rows`` built with ORDER_HEADERS."""
    return rows.withColumns(
        {
            "order_id": first_filled(C.ORDER_ID_HEADERS),
            "order_date_text": first_filled(C.ORDER_DATE_HEADERS),
            "order_status": first_filled(C.ORDER_STATUS_HEADERS),
            "paid_text": first_filled(C.ORDER_PAID_HEADERS),
            "due_text": first_filled(C.ORDER_DUE_HEADERS),
            "conversation_id": F.nullif(first_filled((C.ORDER_CONVERSATION_HEADER,)), F.lit("")),
        }
    )
