"""Specs for the ten warehouse tables: published names, schemas, layouts and labels."""

from tillhouse.sources import schemas
from tillhouse.sources.schemas import TableSpec

INVOICE_DAY = "invoice_date_date"

# The database each layer is published to.
DATABASES = {
    "bronze": "staging_bronze",
    "silver": "analytics_datawarehouse",
    "gold": "analytics_datamart",
}

BRONZE = TableSpec(
    "bronze",
    f"{schemas.DELIVERED_LINE}, source_system string, {INVOICE_DAY} date",
    partition_by=INVOICE_DAY,
    labels={"layer": "bronze", "table_type": "raw", "source": "csv"},
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    schemas.CUSTOMER_VERSION,
    cluster_by=("country_name",),
    labels={"layer": "silver", "table_type": "dimension", "entity": "customer"},
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    schemas.PRODUCT_VERSION,
    cluster_by=("stock_code",),
    labels={"layer": "silver", "table_type": "dimension", "entity": "product"},
)
DIM_COUNTRY = TableSpec(
    "dim_country",
    schemas.COUNTRY_VERSION,
    labels={"layer": "silver", "table_type": "dimension", "entity": "country"},
)
DIM_DATE = TableSpec(
    "dim_date",
    schemas.DATE_VERSION,
    cluster_by=("year", "month"),
    labels={"layer": "silver", "table_type": "dimension", "entity": "date"},
)
FACT = TableSpec(
    "fact_transaction",
    schemas.TRANSACTION,
    partition_by=INVOICE_DAY,
    cluster_by=("customer_key", "product_key", "country_key"),
    labels={"layer": "silver", "table_type": "fact", "entity": "transaction"},
)

REVENUE_MONTHLY = TableSpec(
    "revenue_monthly",
    "year int, month int, total_revenue decimal(18,2)",
    cluster_by=("year", "month"),
    labels={
        "layer": "gold",
        "table_type": "aggregate",
        "metric": "revenue",
        "grain": "monthly",
    },
)
TOP_PRODUCTS = TableSpec(
    "product_revenue_performance",
    "stock_code string, description string, total_revenue decimal(18,2)",
    cluster_by=("stock_code",),
    labels={
        "layer": "gold",
        "table_type": "aggregate",
        "metric": "revenue",
        "grain": "product",
    },
)
REVENUE_COUNTRY = TableSpec(
    "revenue_country",
    "country_name string, total_revenue decimal(18,2)",
    cluster_by=("country_name",),
    labels={
        "layer": "gold",
        "table_type": "aggregate",
        "metric": "revenue",
        "grain": "country",
    },
)
RFM_ANALYSIS = TableSpec(
    "rfm_analysis",
    "customer_id bigint, recency int, frequency bigint, monetary decimal(18,2), "
    "r_score int, f_score int, m_score int, segment string",
    cluster_by=("recency", "frequency"),
    labels={"layer": "gold", "table_type": "analytics", "analysis_type": "rfm"},
)

SILVER = (DIM_CUSTOMER, DIM_PRODUCT, DIM_COUNTRY, DIM_DATE, FACT)
GOLD = (REVENUE_MONTHLY, TOP_PRODUCTS, REVENUE_COUNTRY, RFM_ANALYSIS)
LOAD_ORDER = (BRONZE, *SILVER, *GOLD)
