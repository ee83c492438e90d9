"""Schemas, keys and validation rules for the eight tables of a loyalty programme."""

from dataclasses import dataclass

ID = "bigint"
AMOUNT = "decimal(18,4)"
TIME = "timestamp_ntz"
TEXT = "string"
PERCENT = "int"

# Decimal types for exact sums of amounts, and for exact sums involving a product of two amounts.
AMOUNT_SUM = "decimal(28,4)"
PRODUCT_SUM = "decimal(38,8)"


@dataclass(frozen=True)
class Field:
    """A column definition. ``shape`` names a format rule that its values must satisfy."""

    name: str
    type: str
    required: bool = True
    shape: str | None = None

    @property
    def rules(self) -> list[str]:
        """Names of the validation rules that apply to this column."""
        rules = ["not_null"] if self.required else []
        if self.type == TEXT:
            rules.append("length")
        if self.shape:
            rules.append(self.shape)
        return rules


@dataclass(frozen=True)
class Table:
    """A table definition. If ``keyed`` is true, the first column is the primary key.

    A table with a ``parent`` has a foreign key with the same name as the parent's primary key.
    """

    name: str
    fields: tuple[Field, ...]
    keyed: bool = False
    parent: "Table | None" = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> list[str]:
        return [field.type for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def key(self) -> str | None:
        return self.fields[0].name if self.keyed else None

    @property
    def foreign_key(self) -> str | None:
        return self.parent.key if self.parent else None

    @property
    def depth(self) -> int:
        """Number of ancestors. Tables at the same depth never depend on each other."""
        return self.parent.depth + 1 if self.parent else 0


PERSONAL_DATA = Table(
    "personal_data",
    (
        Field("customer_id", ID),
        Field("customer_name", TEXT, shape="name_case"),
        Field("customer_surname", TEXT, shape="name_case"),
        Field("customer_primary_email", TEXT, shape="email"),
        Field("customer_primary_phone", TEXT, shape="phone"),
    ),
    keyed=True,
)
CARDS = Table(
    "cards",
    (Field("customer_card_id", ID), Field("customer_id", ID)),
    keyed=True,
    parent=PERSONAL_DATA,
)
GROUPS = Table(
    "groups_sku", (Field("group_id", ID), Field("group_name", TEXT)), keyed=True
)
SKU = Table(
    "sku",
    (
        Field("sku_id", ID),
        Field("sku_name", TEXT),
        Field("group_id", ID, required=False),
    ),
    keyed=True,
    parent=GROUPS,
)
STORES = Table(
    "stores",
    (
        Field("transaction_store_id", ID, required=False),
        Field("sku_id", ID, required=False),
        Field("sku_purchase_price", AMOUNT),
        Field("sku_retail_price", AMOUNT),
    ),
    parent=SKU,
)
CHECKS = Table(
    "checks",
    (
        Field("transaction_id", ID),
        Field("sku_id", ID),
        Field("sku_amount", AMOUNT),
        Field("sku_summ", AMOUNT),
        Field("sku_summ_paid", AMOUNT),
        Field("sku_discount", AMOUNT),
    ),
    parent=SKU,
)
RECEIPTS = Table(
    "card_transactions",
    (
        Field("transaction_id", ID),
        Field("customer_card_id", ID),
        Field("transaction_summ", AMOUNT),
        Field("transaction_datetime", TIME),
        Field("transaction_store_id", ID),
    ),
    keyed=True,
    parent=CARDS,
)
ANALYSIS_DATE = Table(
    "date_of_analysis_formation", (Field("analysis_formation", TIME, required=False),)
)

# In load order: parents before their children.
TABLES = {
    table.name: table
    for table in (
        PERSONAL_DATA,
        CARDS,
        GROUPS,
        SKU,
        STORES,
        CHECKS,
        RECEIPTS,
        ANALYSIS_DATE,
    )
}

# Alternative table names used in source data.
ALIASES = {"transactions": RECEIPTS.name}

# Staging table: one row per line of a text file pending import.
INBOX = Table(
    "import_lines",
    (
        Field("line_id", ID),
        Field("file_id", ID),
        Field("table_name", TEXT),
        Field("field_separator", TEXT),
        Field("received_at", TIME),
        Field("raw_line", TEXT),
    ),
    keyed=True,
)

# Randomised discount trials: the offers (discount depth 0 is the control group) and the orders
# placed under them.
PAST_OFFERS = Table(
    "past_offers",
    (
        Field("offer_id", ID),
        Field("campaign_id", ID),
        Field("customer_id", ID),
        Field("group_id", ID),
        Field("offer_discount_depth", PERCENT),
        Field("start_date", TIME),
        Field("end_date", TIME),
    ),
    keyed=True,
)
OFFER_SALES = Table(
    "offer_sales",
    (
        Field("offer_id", ID, required=False),
        Field("sold_at", TIME),
        Field("group_cost", AMOUNT),
        Field("group_summ", AMOUNT),
        Field("group_summ_paid", AMOUNT),
    ),
)


def get_table(name: str) -> Table:
    """Look up one of the eight tables by name or alias, case-insensitively."""
    canonical_name = ALIASES.get(name.lower(), name.lower())
    if canonical_name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {', '.join(TABLES)}")
    return TABLES[canonical_name]
