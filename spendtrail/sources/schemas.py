"""The data dictionary: fields, staging tables, flat extracts and the references between tables."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

_AMOUNT_TYPE = DecimalType(13, 2)
_ITEM_KEY_TYPE = StructType(
    [StructField(name, StringType()) for name in ("ebeln", "ebelp")]
)

# Field codes of the purchasing system, each with its declared type and meaning.
# A code has the same type and width in every table that uses it.
FIELDS: dict[str, tuple[DataType, str]] = {
    "afnam": (VarcharType(12), "requester"),
    "amount": (_AMOUNT_TYPE, "amount paid, or come back if negative"),
    "badat": (DateType(), "requisition date"),
    "banfn": (VarcharType(10), "requisition number"),
    "bedat": (DateType(), "order date"),
    "belnr": (VarcharType(10), "invoice number"),
    "bismt": (VarcharType(18), "old material number"),
    "bldat": (DateType(), "document date"),
    "bnfpo": (VarcharType(5), "requisition item"),
    "brtwr": (_AMOUNT_TYPE, "item value before rebates"),
    "bsart": (VarcharType(4), "order type"),
    "bstyp": (VarcharType(1), "order category"),
    "budat": (DateType(), "posting date"),
    "bukrs": (VarcharType(4), "company"),
    "buzei": (VarcharType(4), "invoice line"),
    "bwart": (VarcharType(3), "movement type"),
    "charg": (VarcharType(10), "batch"),
    "created_at": (TimestampNTZType(), "time of entry"),
    "dmbtr": (_AMOUNT_TYPE, "amount"),
    "ebeln": (VarcharType(10), "order number"),
    "ebelp": (VarcharType(5), "order item"),
    "eindt": (DateType(), "due date"),
    "ekgrp": (VarcharType(3), "buyer group"),
    "ekorg": (VarcharType(4), "purchasing organisation"),
    "elikz": (VarcharType(1), "flag: delivery complete"),
    "erdat": (DateType(), "date of creation"),
    "extracted_on": (DateType(), "night that delivered the row"),
    "gjahr": (ShortType(), "invoice year"),
    "inco1": (VarcharType(3), "delivery terms"),
    "inco2": (VarcharType(28), "place named in the delivery terms"),
    "infnr": (VarcharType(10), "price record"),
    "is_blocked": (BooleanType(), "whether the invoice is blocked for payment"),
    "items": (ArrayType(_ITEM_KEY_TYPE), "order items billed"),
    "kdatb": (DateType(), "valid from"),
    "kdate": (DateType(), "valid to"),
    "ktokk": (VarcharType(4), "vendor account group"),
    "land1": (VarcharType(3), "country"),
    "lfdat": (DateType(), "date wanted"),
    "lgort": (VarcharType(4), "store"),
    "lifnr": (VarcharType(10), "vendor number"),
    "loekz": (VarcharType(1), "flag: deleted"),
    "loevm": (VarcharType(1), "flag: vendor deleted"),
    "maktx": (VarcharType(40), "material description"),
    "matkl": (VarcharType(9), "material group"),
    "matnr": (VarcharType(18), "material number"),
    "mblnr": (VarcharType(10), "goods document number"),
    "mbrsh": (VarcharType(1), "industry"),
    "meins": (VarcharType(3), "unit"),
    "menge": (DecimalType(13, 3), "quantity"),
    "mjahr": (ShortType(), "goods document year"),
    "mtart": (VarcharType(4), "material type"),
    "mwskz": (VarcharType(2), "tax code"),
    "name1": (VarcharType(40), "vendor name"),
    "netpr": (DecimalType(11, 2), "unit price"),
    "netwr": (_AMOUNT_TYPE, "item value"),
    "on_time": (BooleanType(), "whether the source ticked the receipt as on time"),
    "ort01": (VarcharType(25), "town"),
    "paid_on": (DateType(), "payment date"),
    "park_no": (LongType(), "number of the parked bill"),
    "parked_on": (DateType(), "date of parking"),
    "payment_no": (LongType(), "payment number"),
    "peinh": (DecimalType(9, 3), "price unit"),
    "price_variance_pct": (DecimalType(7, 2), "price variance as noted by the source"),
    "rbstat": (VarcharType(1), "invoice status"),
    "repos": (VarcharType(1), "flag: invoice expected"),
    "row_no": (LongType(), "position in delivery order"),
    "sperr": (VarcharType(1), "flag: vendor blocked"),
    "statu": (VarcharType(1), "order status"),
    "stblg": (VarcharType(10), "reversal document"),
    "stras": (VarcharType(30), "street"),
    "telf1": (VarcharType(16), "telephone"),
    "txz01": (VarcharType(40), "item description"),
    "usnam": (VarcharType(12), "entered by"),
    "vendor_name": (VarcharType(40), "vendor name"),
    "waers": (VarcharType(5), "currency"),
    "webre": (VarcharType(1), "flag: billing by receipt"),
    "werks": (VarcharType(4), "plant"),
    "wkurs": (DecimalType(9, 5), "exchange rate"),
    "wmwst": (_AMOUNT_TYPE, "tax"),
    "zeile": (VarcharType(4), "goods document line"),
    "zterm": (VarcharType(4), "payment terms"),
}

# Columns that say when an extract row arrived. They precede its business fields.
ARRIVAL_COLUMNS = ["row_no", "extracted_on"]


def struct_field(name: str) -> StructField:
    """A field as DataFrames carry it. Text is unbounded there, since data may break a width."""
    declared, _ = FIELDS[name]
    return StructField(
        name, StringType() if isinstance(declared, VarcharType) else declared
    )


@dataclass(frozen=True, eq=False)
class TableLayout:
    """A table's columns in order, its business key, and the values that replace nulls on load."""

    name: str
    key: list[str]
    columns: list[str]
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The columns with their types."""
        return StructType([struct_field(name) for name in self.columns])

    @property
    def arrival_schema(self) -> StructType:
        """The schema of a typed extract: when each row arrived, then the columns."""
        return StructType(
            [struct_field(name) for name in [*ARRIVAL_COLUMNS, *self.columns]]
        )

    @property
    def declaration(self) -> str:
        """The columns as a catalog declares them, with their widths and meanings."""
        fields = ((name, *FIELDS[name]) for name in self.columns)
        return ", ".join(
            f"{n} {kind.simpleString()} COMMENT '{text}'" for n, kind, text in fields
        )

    @property
    def widths(self) -> dict[str, int]:
        """The declared width of each text column, in code points."""
        types = {name: FIELDS[name][0] for name in self.columns}
        return {
            name: t.length for name, t in types.items() if isinstance(t, VarcharType)
        }


def _layout(name: str, key: str, columns: str, **defaults: str) -> TableLayout:
    return TableLayout(name, key.split(), columns.split(), defaults)


def _index_by_name(*layouts: TableLayout) -> dict[str, TableLayout]:
    return {layout.name: layout for layout in layouts}


STAGING_TABLES = _index_by_name(
    # Vendors
    _layout(
        "lfa1",
        key="lifnr",
        columns="lifnr name1 land1 ort01 stras telf1 ktokk sperr loevm created_at",
        sperr="",
        loevm="",
    ),
    # Materials
    _layout(
        "mara", key="matnr", columns="matnr mtart matkl meins mbrsh bismt maktx erdat"
    ),
    # Requisition items
    _layout(
        "eban",
        key="banfn bnfpo",
        columns="banfn bnfpo matnr txz01 menge meins badat lfdat afnam werks ekgrp lifnr "
        "ebeln ebelp loekz",
        loekz="",
    ),
    # Order headers
    _layout(
        "ekko",
        key="ebeln",
        columns="ebeln bukrs bstyp bsart lifnr ekorg ekgrp bedat kdatb kdate zterm inco1 inco2 "
        "waers wkurs loekz statu created_at",
        bstyp="F",
        loekz="",
    ),
    # Order items
    _layout(
        "ekpo",
        key="ebeln ebelp",
        columns="ebeln ebelp matnr txz01 werks lgort matkl menge meins netpr peinh netwr brtwr "
        "waers eindt infnr loekz elikz repos webre",
        loekz="",
        elikz="",
        repos="",
        webre="X",
    ),
    # Goods movement lines
    _layout(
        "mseg",
        key="mblnr mjahr zeile",
        columns="mblnr mjahr zeile bwart matnr werks lgort ebeln ebelp lifnr menge meins dmbtr "
        "waers budat charg",
    ),
    # Invoice headers
    _layout(
        "rbkp",
        key="belnr gjahr",
        columns="belnr gjahr bukrs bldat budat lifnr dmbtr wmwst waers zterm rbstat stblg",
    ),
    # Invoice lines
    _layout(
        "rseg",
        key="belnr gjahr buzei",
        columns="belnr gjahr buzei ebeln ebelp matnr menge meins dmbtr mwskz",
    ),
)

# Goods document headers can be loaded, audited and transferred, but no report needs them.
GOODS_DOCUMENTS = _layout(
    "mkpf", key="mblnr mjahr", columns="mblnr mjahr bldat budat usnam"
)

# Tables that only some jobs read, in the form in which they are delivered.
EXTRA_TABLES = _index_by_name(
    TableLayout("mkpf", ["row_no"], ["row_no", *GOODS_DOCUMENTS.columns]),
    _layout(
        "parked_invoices",
        key="park_no",
        columns="park_no parked_on bukrs lifnr bldat dmbtr waers items",
    ),
    _layout(
        "payments",
        key="payment_no",
        columns="payment_no belnr gjahr bukrs lifnr paid_on amount waers",
    ),
)

ORDERS = _layout(
    "order_extract",
    key="ebeln matnr",
    columns="ebeln bukrs bsart lifnr vendor_name ekorg ekgrp bedat werks matnr txz01 matkl "
    "menge meins netpr netwr eindt elikz repos loekz",
)
REQUISITIONS = _layout(
    "requisition_extract",
    key="banfn bnfpo",
    columns="banfn bnfpo matnr txz01 menge meins badat ebeln werks ekgrp lifnr afnam",
)
RECEIPTS = _layout(
    "receipt_extract",
    key="mblnr mjahr zeile",
    columns="mblnr mjahr zeile bwart ebeln matnr werks lgort menge meins budat lifnr dmbtr "
    "waers on_time",
)
INVOICES = _layout(
    "invoice_extract",
    key="belnr lifnr",
    columns="belnr bukrs gjahr bldat budat lifnr ebeln mblnr matnr menge dmbtr waers rbstat "
    "price_variance_pct is_blocked",
)
EXTRACTS = _index_by_name(ORDERS, REQUISITIONS, RECEIPTS, INVOICES)

LAYOUTS = EXTRACTS | STAGING_TABLES | _index_by_name(GOODS_DOCUMENTS)

# (child, parent): the child holds the parent's key under the same column names.
FOREIGN_KEYS = [
    ("ekko", "lfa1"),
    ("ekpo", "ekko"),
    ("ekpo", "mara"),
    ("mseg", "ekpo"),
    ("rbkp", "lfa1"),
    ("rseg", "rbkp"),
    ("rseg", "ekpo"),
]
