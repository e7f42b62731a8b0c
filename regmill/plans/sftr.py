"""Business column mappings for SFTR financing trades. Ingestion uses only the regime's XSDs."""

from __future__ import annotations

from regmill.operators.mapping import ColumnMapping, value
from regmill.plans.table import PAYLOAD
from regmill.sources.xml_headers import HEADER

LOAN_FIELDS = ColumnMapping(
    PAYLOAD,
    [
        value("action_type", "ActnTp"),
        value("trade_id", "LnData.UnqTradIdr"),
        value("reporter_lei", "CtrPty.RptgCtrPty.LEI"),
        value("reporting_ts", "RptgDtTm"),
        value("event_dt", "LnData.EvtDt"),
        value("principal", "LnData.PrncplAmt._VALUE"),
        value("principal_ccy", "LnData.PrncplAmt._Ccy"),
        value("collateral_isins", "CollData.Scty[].Id"),
    ],
)
ENVELOPE_FIELDS = ColumnMapping(HEADER, [value("biz_msg_id", "Hdr.AppHdr.BizMsgIdr")])
