"""Schema definitions for all input tables."""

from dataclasses import dataclass, field

from tallyfold.functions.values import quoted


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema.

    ``headers`` maps column names to their CSV headers where they differ. ``position`` names the
    column that defines row order; if CSV files omit it, rows are numbered in read order.
    """

    name: str
    columns: dict[str, str]
    headers: dict[str, str] = field(default_factory=dict)
    position: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ddl(self.columns)


def ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


LINE_COLUMNS = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "string",
    "price": "double",
    "customer_id": "bigint",
    "country": "string",
}

# Column headers in the retail CSV exports.
LINE_HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}

PASSENGER_COLUMNS = {
    "survived": "bigint",
    "sex": "string",
    "age": "double",
    "n_siblings_spouses": "bigint",
    "parch": "bigint",
    "fare": "double",
    "ticket_class": "string",
    "deck": "string",
    "embark_town": "string",
    "alone": "string",
}

# One row per text line of a CSV file; the header has record_no 0.
RECORD_COLUMNS = {
    "record_id": "bigint",
    "file_name": "string",
    "record_no": "bigint",
    "raw_line": "string",
}

RETAIL_LINES = TableSpec(
    "retail_lines", {"line_no": "bigint", **LINE_COLUMNS}, LINE_HEADERS, "line_no"
)
RETAIL_RESENDS = TableSpec(
    "retail_resends",
    {"line_no": "bigint", "export_no": "int", **LINE_COLUMNS},
    LINE_HEADERS,
)
RETAIL_CSV = TableSpec("retail_csv", RECORD_COLUMNS)
LABELLED_INVOICES = TableSpec(
    "labelled_invoices",
    {
        "invoice": "bigint",
        "value_m": "double",
        "invoice_month": "int",
        "customer_id": "bigint",
        "churn": "int",
    },
    {
        "invoice": "Invoice",
        "value_m": "ValueM",
        "invoice_month": "InvoiceDate",
        "customer_id": "Customer ID",
        "churn": "Churn",
    },
)

PASSENGERS_TRAIN, PASSENGERS_EVAL = (
    TableSpec(
        name,
        {"passenger_id": "bigint", **PASSENGER_COLUMNS},
        {"ticket_class": "class"},
        "passenger_id",
    )
    for name in ("passengers_train", "passengers_eval")
)
PASSENGER_CSV = TableSpec("passenger_csv", RECORD_COLUMNS)
SAVED_NETWORKS = TableSpec(
    "saved_networks",
    {
        "variant": "string",
        "categories": (
            "struct<sex:array<string>,ticket_class:array<string>,deck:array<string>,"
            "embark_town:array<string>,alone:array<string>>"
        ),
        "layers": "array<struct<weights:array<array<double>>,biases:array<double>>>",
    },
)

HOLDOUT_KEYS = TableSpec("holdout_keys", {"id": "bigint", "fold": "int"})
SAVED_MODELS = TableSpec(
    "saved_models",
    {
        "model_name": "string",
        "family": "string",
        "fold": "int",
        "intercept": "double",
        "weights": "array<double>",
        "nodes": (
            "array<struct<feature:int,threshold:double,left_node:int,right_node:int,label:int>>"
        ),
    },
)

# Base schemas of the wide tables; ``with_features`` adds the feature columns.
WIDE_TRAIN = TableSpec("wide_train", {"id": "bigint", "target": "double"})
WIDE_TEST = TableSpec("wide_test", {"id": "bigint"})


def feature_names(num_features: int) -> list[str]:
    """Return a wide table's feature column names in numeric order."""
    return [f"f{index}" for index in range(num_features)]


def with_features(table: TableSpec, num_features: int) -> TableSpec:
    """Add feature columns ``f0``, ``f1``, ... (CSV headers 0, 1, ...) to a wide table's spec."""
    names = feature_names(num_features)
    headers = {name: name.removeprefix("f") for name in names}
    return TableSpec(
        table.name, table.columns | dict.fromkeys(names, "double"), headers
    )
