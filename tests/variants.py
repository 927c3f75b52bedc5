"""Build modified copies of a directory of tables. All data corruption here is synthetic and for testing only."""

from collections.abc import Mapping
from pathlib import Path

import duckdb

from custometry.sources.schemas import TABLES

# Non-nullable key columns. Rows with the same key are duplicates and remain duplicates after corruption.
KEY_COLUMNS = {
    "commission_rules": ["rule_id"],
    "codebooks": ["code", "book"],
    "catalogue_items": ["item_id"],
    "register_entities": ["entity_id", "registration_no"],
    "crm_accounts": ["account_id"],
    "crm_activities": ["activity_id", "received_at"],
    "order_lines": ["order_line_id"],
    "crm_contracts": ["contract_id"],
    "account_statuses": ["status_id"],
    "legacy_scores": ["entity_id", "product_family", "freeze_date"],
    "usage_events": ["event_id", "received_at"],
    "ledger_lines": ["document_id", "layer", "line_no"],
    "report_rows": ["report", "origin"],
}

_BOUNDARY_DATE_SQL = """['2023-12-31', '2024-01-01', '2025-01-01', '2026-01-01', '2026-05-02', '2026-06-01', '2026-06-02',
                '2026-08-30', '1995-01-01', '9999-12-31'][(1 + dice // 7 % 10)::int]::date"""

# (n, value) rules per table and column: set the value on about 1 in n rows, selected by row hash.
# Rules with the same n select the same rows.
CORRUPTION_RULES = {
    "codebooks": {
        "price_periods": [
            (
                2,
                "price_periods || [null, {valid_from: null, valid_to: null, list_price: 1}]",
            )
        ]
    },
    "catalogue_items": {
        "product_name": [(23, "'  '"), (29, "'a + b'"), (31, "'𝒜 \"x\"'"), (37, "'Ａ'")]
    },
    "register_entities": {
        "municipality_id": [(3, "'M0001'")],
        "registration_no": [(41, "' 007 '"), (43, "'000'")],
        "industry_code": [(47, "'8'"), (53, "''")],
        "registered_on": [(19, _BOUNDARY_DATE_SQL)],
    },
    "crm_accounts": {
        "account_name": [(3, "' Same Name'"), (17, "' '")],
        "registration_no": [(13, "'7'")],
    },
    "crm_activities": {
        "account_id": [(3, "24")],
        "activity_ts": [(5, f"{_BOUNDARY_DATE_SQL}::timestamp")],
    },
    "order_lines": {
        "entity_id": [(3, "24")],
        "order_date": [(11, _BOUNDARY_DATE_SQL)],
        "first_order_date": [(5, _BOUNDARY_DATE_SQL)],
        "source_channel": [(17, "'fax'")],
        "product_family": [(61, "'Flagship'")],
    },
    "crm_contracts": {
        "customer_id": [(3, "24")],
        "product_key": [(3, "'hot'")],
        "valid_from": [(6, "date '2023-06-01'"), (11, _BOUNDARY_DATE_SQL)],
        "valid_to": [(5, _BOUNDARY_DATE_SQL)],
        "contract_value": [(13, "-contract_value"), (17, "100")],
        "product_family": [(17 * 5, "'one price'")],
    },
    "account_statuses": {
        "status_type_id": [(3, "'S07'")],
        "valid_to": [(5, "valid_from + 30"), (13, _BOUNDARY_DATE_SQL)],
    },
    "legacy_scores": {
        "propensity_score": [
            *((3, "0.05"), (13, "'nan'::double"), (17, "1.5")),
            *((19, "'-0'::double"), (23, "0"), (29, "1")),
        ]
    },
    "usage_events": {
        "customer_id": [(3, "24")],
        "user_id": [(6, "1")],
        "email_domain": [(9, "'office01.agency.example'")],
        # The first timestamp falls in the America/New_York DST gap, so it does not exist in that time zone.
        "event_ts": [
            (17, "timestamp '2026-03-08 02:30:00'"),
            (5, "time_bucket(interval 30 minute, event_ts)"),
            (11, "date_trunc('day', event_ts)"),
        ],
        "charged_amount": [(97, "0")],
    },
    "ledger_lines": {
        "customer_id": [(3, "24")],
        "document_date": [(17, _BOUNDARY_DATE_SQL)],
        "net_amount": [(101, "-9999999999999.99"), (19, "0.01")],
        "shares": [
            (
                5,
                "[null] || shares || shares || [{seller_code: null, period_start: null, weight: 7e13}]",
            )
        ],
    },
    "report_rows": {
        "customer_id": [(3, "24")],
        "file_name": [
            (29, "'a/b %+é_2026-05-25.csv'"),
            (31, "'_2026-02-30.csv'"),
            (37, "file_name || chr(10)"),
        ],
        "headers": [
            (13, "list_reverse(headers)"),
            (17, "['seats', 'seats', null, '']"),
            (59, "['Seats', ' a,\"b\" ', 'two' || chr(10) || 'lines', 'x\\y']"),
        ],
        "metric_values": [(19, "metric_values[:2]"), (23, "[]")],
        "report": [(41, "'other/é'")],
    },
    "commission_rules": {
        "commission_rate": [(7, "0.005")],
        "requires_payment": [(3, "true")],
    },
}


def copy_tables(source_dir, target_dir: Path, queries: Mapping[str, str]) -> Path:
    """Copy all tables to `target_dir`, applying an optional SQL query per table that reads the source as `t`."""
    target_dir.mkdir(parents=True, exist_ok=True)
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"create or replace view t as select * from read_parquet('{source_dir}/{table}.parquet')"
        )
        connection.execute("create or replace table typed as from t limit 0")
        connection.execute(
            f"insert into typed by name {queries.get(table, 'select * from t')}"
        )
        connection.execute(f"copy typed to '{target_dir}/{table}.parquet'")
    return target_dir


def _build_corruption_sql(table: str) -> str:
    key_columns = KEY_COLUMNS[table]
    hash_columns = ", ".join(TABLES[table] if table == "report_rows" else key_columns)
    select_exprs = []
    for column in TABLES[table]:
        when_clauses = [
            f"when dice % {n} = 0 then {value}"
            for n, value in CORRUPTION_RULES[table].get(column, [])
        ]
        if column not in key_columns:
            when_clauses.append(
                f"when md5_number_lower(dice || '{column}') % 16 = 0 then null"
            )
        select_exprs.append(
            f"case {' '.join(when_clauses)} else {column} end as {column}"
            if when_clauses
            else column
        )
    return f"select {', '.join(select_exprs)} from (select *, md5_number_lower(row({hash_columns})::varchar) as dice from t)"


def make_adversarial_copy(source_dir, target_dir: Path) -> Path:
    """Copy the tables, injecting key skew (a third of the rows on one key), nulls, ties and boundary dates."""
    return copy_tables(
        source_dir,
        target_dir,
        {table: _build_corruption_sql(table) for table in TABLES},
    )


def make_empty_copy(source_dir, target_dir: Path) -> Path:
    """Create empty copies of the tables with the same schemas."""
    return copy_tables(
        source_dir, target_dir, dict.fromkeys(TABLES, "select * from t limit 0")
    )
