"""Declared schemas of the landed tables, the API documents and the line tables.

Nothing is inferred: every read binds to one of these, so a changed source
fails loudly instead of silently producing other types.
"""

from pyspark.sql.types import StructType

MONEY = "decimal(18,4)"

_CLIENT = "struct<id:string,name:string,identification:string>"
_SELLER = "struct<id:string,name:string>"
_INVOICE_LINE = (
    "struct<id:string,name:string,description:string,reference:string,"
    f"price:{MONEY},discount:{MONEY},quantity:{MONEY},total:{MONEY}>"
)
_BILL_LINE = (
    "struct<id:string,name:string,description:string,"
    f"price:{MONEY},discount:{MONEY},quantity:{MONEY},total:{MONEY}>"
)
_BILL_CATEGORY = f"struct<id:string,name:string,price:{MONEY},quantity:{MONEY},total:{MONEY}>"

INVOICE_FIELDS = (
    "id string, date date, dueDate date, datetime timestamp_ntz, status string, "
    f"client {_CLIENT}, seller {_SELLER}, total {MONEY}, totalPaid {MONEY}, "
    "paymentMethod string, numberTemplate struct<prefix:string,number:string>, "
    "warehouse struct<id:string,name:string>, observations string, "
    f"items array<{_INVOICE_LINE}>"
)
BILL_FIELDS = (
    "id string, date date, dueDate date, type string, status string, billNumber string, "
    f"total {MONEY}, provider {_CLIENT}, observations string, "
    f"purchases struct<items:array<{_BILL_LINE}>,categories:array<{_BILL_CATEGORY}>>"
)
ITEM_FIELDS = (
    "id string, name string, description string, reference string, type string, "
    f"status string, price array<struct<idPriceList:string,name:string,price:{MONEY}>>, "
    "inventory map<string,string>, customFields array<struct<id:string,name:string,value:string>>"
)

# Landed tables: the document fields plus the time the load fetched that copy.
INVOICES = f"{INVOICE_FIELDS}, fetched_at timestamp_ntz"
BILLS = f"{BILL_FIELDS}, fetched_at timestamp_ntz"
PRODUCTS = f"{ITEM_FIELDS}, fetched_at timestamp_ntz"

API_PAGES = (
    "page_id bigint, resource string, start bigint, page_limit int, with_metadata boolean, "
    "fetched_at timestamp_ntz, http_status int, body string"
)

# Pages of full catalog reads; the attempts of one request share its id.
CATALOG_PAGES = f"{API_PAGES}, request_id bigint"

# Document schema per API resource, used to type page documents.
DOCUMENT_FIELDS = {"invoices": INVOICE_FIELDS, "bills": BILL_FIELDS, "items": ITEM_FIELDS}

# Stored line tables, keyed by (doc_id, line_no).
SALES_LINES = (
    "doc_id bigint, line_no int, id bigint, fecha date, hora timestamp_ntz, nombre string, "
    f"precio {MONEY}, cantidad {MONEY}, total {MONEY}, cliente string, totalFact {MONEY}, "
    "metodo string, vendedor string"
)
PURCHASE_LINES = (
    "doc_id bigint, line_no int, id bigint, fecha date, nombre string, "
    f"cantidad {MONEY}, precio {MONEY}, total {MONEY}, totalFact {MONEY}, proveedor string"
)

# Columns of the CSV exports, in the order downstream readers expect.
SALES_EXPORT_COLUMNS = [
    "id", "fecha", "hora", "nombre", "precio", "cantidad", "total",
    "cliente", "totalFact", "metodo", "vendedor",
]
PURCHASE_EXPORT_COLUMNS = [
    "id", "fecha", "nombre", "cantidad", "precio", "total", "totalFact", "proveedor",
]

COST_REPORT = (
    "nombre string, cantidad_x decimal(18,4), familia string, `fecha-inicial` date, "
    "proveedor string, fecha_ult_compra date, promedio bigint, precio_ult_compra bigint"
)


def struct_of(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def export_schema(ddl: str, columns: list[str]) -> StructType:
    """The sub-schema of ``ddl`` holding ``columns`` in that order."""
    full = struct_of(ddl)
    return StructType([full[c] for c in columns])
