"""Input table schemas and schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

TABLES: dict[str, dict[str, str]] = {
    "codebooks": {
        "code": "string",
        "book": "string",
        "code_value": "string",
        "price_periods": "array<struct<valid_from:date,valid_to:date,list_price:decimal(18,6)>>",
        "metric_keys": "array<string>",
    },
    "catalogue_items": {
        "item_id": "bigint",
        "product_name": "string",
        "product_layer": "string",
        "product_class": "string",
    },
    "register_entities": {
        "entity_id": "bigint",
        "registration_no": "string",
        "entity_name": "string",
        "legal_form_code": "string",
        "industry_code": "string",
        "employee_band": "string",
        "founded_year": "int",
        "municipality_id": "string",
        "region_code": "string",
        "status_code": "string",
        "registered_on": "date",
    },
    "crm_accounts": {
        "account_id": "bigint",
        "registration_no": "string",
        "account_name": "string",
        "customer_segment": "string",
        "is_customer": "boolean",
        "is_excluded": "boolean",
    },
    "crm_activities": {
        "activity_id": "bigint",
        "account_id": "bigint",
        "activity_ts": "timestamp_ntz",
        "direction": "string",
        "outcome_code": "string",
        "owning_user_id": "bigint",
        "payload": "string",
        "received_at": "timestamp_ntz",
    },
    "order_lines": {
        "order_line_id": "bigint",
        "entity_id": "bigint",
        "item_id": "bigint",
        "product_family": "string",
        "product_name_at_sale": "string",
        "order_date": "date",
        "order_status": "string",
        "net_amount": MONEY,
        "source_channel": "string",
        "first_order_date": "date",
        "contract_start_date": "date",
        "contract_status": "string",
        "payment_status": "string",
        "activation_date": "date",
    },
    "crm_contracts": {
        "contract_id": "bigint",
        "customer_id": "bigint",
        "item_id": "bigint",
        "product_key": "string",
        "product_family": "string",
        "source_channel": "string",
        "contract_value": MONEY,
        "contract_date": "date",
        "contract_status": "string",
        "valid_from": "date",
        "valid_to": "date",
    },
    "account_statuses": {
        "status_id": "bigint",
        "account_id": "bigint",
        "status_type_id": "string",
        "applied_by_role": "string",
        "team": "string",
        "account_type": "string",
        "sales_stage": "string",
        "outcome": "string",
        "valid_from": "date",
        "valid_to": "date",
    },
    "legacy_scores": {
        "entity_id": "bigint",
        "product_family": "string",
        "freeze_date": "date",
        "propensity_score": "double",
    },
    "usage_events": {
        "event_id": "bigint",
        "event_ts": "timestamp_ntz",
        "customer_id": "bigint",
        "user_id": "bigint",
        "email_domain": "string",
        "product_key": "string",
        "model_setting": "string",
        "billable_units": "bigint",
        "metered_units": "bigint",
        "service_key": "string",
        "stated_service": "string",
        "charged_amount": "decimal(18,6)",
        "received_at": "timestamp_ntz",
    },
    "ledger_lines": {
        "document_id": "bigint",
        "layer": "string",
        "line_no": "int",
        "document_type": "string",
        "document_date": "date",
        "customer_id": "bigint",
        "item_id": "bigint",
        "billed_units": "bigint",
        "net_amount": MONEY,
        "shares": f"array<struct<seller_code:string,period_start:date,weight:{MONEY}>>",
        "settlement_date": "date",
        "gross_amount_before_tax": MONEY,
        "reporting_date": "date",
        "reported_amount": MONEY,
    },
    "report_rows": {
        "report": "string",
        "origin": "string",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "week_start": "date",
        "customer_id": "bigint",
        "headers": "array<string>",
        "metric_values": f"array<{MONEY}>",
    },
    "commission_rules": {
        "rule_id": "bigint",
        "seller_code": "string",
        "product_class": "string",
        "commission_rate": "decimal(18,4)",
        "is_excluded": "boolean",
        "requires_payment": "boolean",
    },
}

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def require_columns(
    df: DataFrame, columns: Mapping[str, str], source_name: str
) -> DataFrame:
    """Return `df`, or raise `SchemaError` listing every missing or mistyped column. Reads no data.

    Extra columns are allowed, and integer types of different widths are treated as compatible.
    """
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in columns.items()
        if actual_types.get(name) != dtype
        and not {actual_types.get(name), dtype} <= _INTEGER_TYPES
    ]
    if errors:
        raise SchemaError(f"{source_name}: " + "; ".join(errors))
    return df
