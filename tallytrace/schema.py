"""Ledger schema definitions: columns, labels, and node and edge types."""

from typing import NamedTuple


class LedgerField(NamedTuple):
    """The CSV header, raw column name and cleaned column name of a posting line field."""

    header: str
    raw: str
    clean: str


# Fields selected from an ERP export: CSV header, raw column name, cleaned column name.
LEDGER_FIELDS = (
    LedgerField("Belegnummer", "belegnummer", "doc_number"),
    LedgerField("Position", "belegposition", "line_position"),
    LedgerField("Kreditor", "kreditor", "vendor_id"),
    LedgerField("Sachkonto", "sachkonto", "gl_account_id"),
    LedgerField("Material", "material", "material_id"),
    LedgerField("Buchungsschluessel", "buchungsschluessel", "posting_key"),
    LedgerField("Soll/Haben-Kennz_", "soll_haben_kennz", "debit_credit"),
    LedgerField("Transaktionsart", "transaktionsart", "transaction_type"),
    LedgerField("Betrag Hauswaehr", "betrag_hauswaehr", "amount"),
    LedgerField("Erfassungsuhrzeit", "erfassungsuhrzeit", "timestamp"),
    LedgerField("Label", "label", "label"),
    LedgerField("Kostenstelle", "kostenstelle", "cost_centre"),
    LedgerField("Hauptbuchkonto", "hauptbuchkonto", "gl_account_alt"),
    LedgerField("Betrag", "betrag", "amount_alt"),
)

CLEAN_LABEL = "NonFraud"
TOTAL_ROW = "ALL"

DOCUMENT = "Document"
VENDOR = "Vendor"
ACCOUNT = "Account"
MATERIAL = "Material"
ENTITY_LABELS = (VENDOR, ACCOUNT, MATERIAL)
NODE_LABELS = (DOCUMENT, *ENTITY_LABELS)

# Edge types keyed by the posting line's transaction type, with fallbacks for unmapped types.
VENDOR_EDGE_TYPES = {
    "Kreditorische Rechnung": "INVOICED_BY",
    "Kreditorische Gutschrift": "CREDITED_BY",
    "Materialzugang": "RECEIVED_FROM",
    "Sachkontenbuchung": "POSTED_VIA",
}
UNTYPED_VENDOR_EDGE = "RELATED_TO"
MATERIAL_EDGE_TYPES = {
    "Materialzugang": "MATERIAL_RECEIVED",
    "Materialabgang": "MATERIAL_WITHDRAWN",
}
UNTYPED_MATERIAL_EDGE = "INVOLVES_MATERIAL"
ACCOUNT_EDGE = "POSTED_TO"
TEMPORAL_EDGE = "TEMPORAL_NEXT"
EDGE_TYPES = (
    *VENDOR_EDGE_TYPES.values(),
    UNTYPED_VENDOR_EDGE,
    *MATERIAL_EDGE_TYPES.values(),
    UNTYPED_MATERIAL_EDGE,
    ACCOUNT_EDGE,
    TEMPORAL_EDGE,
)

# Vendor edge types for ledgers that use document type codes instead of descriptions.
VENDOR_EDGE_TYPES_BY_CODE = {
    "KR": "INVOICED_BY",
    "RE": "INVOICED_BY",
    "KG": "CREDITED_BY",
    "WE": "RECEIVED_FROM",
    "SA": "POSTED_VIA",
}

# Vendor edge types that create a liability, which a later posting can cover in a lapping scheme.
LAPPING_EDGE_TYPES = ("INVOICED_BY", "RECEIVED_FROM")

DOCUMENT_SCHEMA = """
    doc_id string, doc_number string, total_amount decimal(28,2), line_count bigint, timestamp timestamp,
    transaction_type string, label string, is_fraud int, source_file string, dataset_type string
"""
DOCUMENT_COLUMNS = tuple(DOCUMENT_SCHEMA.split()[::2])

LINE_AMOUNT = "decimal(18,2)"
TOTAL_AMOUNT = "decimal(28,2)"
