"""DuckDB reference queries for the revenue jobs with default parameters."""

from custometry.plans.inputs_sql import rounded_ratio_sql

_DATED_LEDGER_LINES = """(
    select *, if(layer = 'mart', reported_amount, net_amount) as amt,
           case layer when 'source' then document_date when 'staging' then settlement_date else reporting_date end as dt
    from ledger_lines where layer in ('source', 'staging', 'mart')
)"""

_DEDUPLICATED_REVENUE = """(
    select distinct * from ledger_lines where layer = 'source' and document_type in ('invoice', 'credit_note')
)"""

REVENUE_RECONCILIATION = f"""
select period, source_amount, staging_amount, staging_alt_amount, mart_amount,
       {rounded_ratio_sql("100 * staging_amount", "source_amount", 2)} as staging_pct_of_source,
       {rounded_ratio_sql("100 * mart_amount", "source_amount", 2)} as mart_pct_of_source,
       {rounded_ratio_sql("100 * staging_alt_amount", "source_amount", 2)} as alt_column_pct_of_source,
       source_rows, staging_rows, mart_rows, if(apart, 'INVESTIGATE', 'OK') as verdict, apart is not null as comparable
from (select date_trunc('month', dt)::date as period,
             (sum(amt) filter (layer = 'source'))::decimal(28, 2) as source_amount,
             (sum(amt) filter (layer = 'staging'))::decimal(28, 2) as staging_amount,
             (sum(gross_amount_before_tax) filter (layer = 'staging'))::decimal(28, 2) as staging_alt_amount,
             (sum(amt) filter (layer = 'mart'))::decimal(28, 2) as mart_amount,
             count(*) filter (layer = 'source') as source_rows,
             nullif(count(*) filter (layer = 'staging'), 0) as staging_rows,
             nullif(count(*) filter (layer = 'mart'), 0) as mart_rows,
             50 * abs(mart_amount - source_amount) > nullif(abs(source_amount), 0) as apart
      from {_DATED_LEDGER_LINES} where dt >= '2024-01-01' and (layer != 'source' or document_type in ('invoice', 'credit_note'))
      group by period)
where source_rows > 0
"""

KPI_VS_REVENUE = f"""
select period, source_amount as erp_net_revenue, mart_amount as kpi_amount, staging_alt_amount as staging_amount,
       mart_pct_of_source as kpi_pct_of_revenue, alt_column_pct_of_source as staging_pct_of_revenue
from ({REVENUE_RECONCILIATION})
"""

DOCUMENTS_MISSING_BETWEEN_LAYERS = f"""
select 'missing_in_' || next_layer as issue, document_id, dt as document_date, net_amount
from (select *, if(layer = 'source', 'staging', 'mart') as next_layer from {_DATED_LEDGER_LINES} where layer != 'mart') up
where dt >= '2024-01-01'
  and not exists (select 1 from ledger_lines down where down.document_id = up.document_id and down.layer = next_layer)
"""

DOCUMENT_TRACE = f"""
select layer, document_id, line_no, dt, amt from {_DATED_LEDGER_LINES}
where document_id in (
    select first(document_id order by amount desc, document_id)
    from (select date_trunc('month', dt) as period, document_id, sum(amt) as amount from {_DATED_LEDGER_LINES}
          where layer = 'source' and document_type = 'invoice' and dt is not null and amt is not null group by all)
    group by period)
"""

ACCRUAL_CASH_BASIS_SHIFT = """
select date_trunc('month', issued)::date as document_month,
       date_trunc('month', settlement_date)::date as settlement_month,
       date_diff('month', document_month, settlement_month)::int as months_shifted,
       count(*) as n_lines, sum(net_amount)::decimal(28, 2) as amount
from (select *, min(document_date) filter (layer = 'source') over (partition by document_id) as issued
      from ledger_lines)
where layer = 'staging' group by document_month, settlement_month
"""

INVOICE_AMOUNT_ALLOCATION = f"""
with lines as (
    select *, (abs(net_amount)::decimal(30, 2) * 100)::hugeint as cents
    from {_DEDUPLICATED_REVENUE} where net_amount is not null
), usable as (
    select document_id, line_no, share_no, entry, cents, cents * (entry.weight::decimal(30, 2) * 100)::hugeint as due,
           (sum(entry.weight) over (partition by document_id, line_no) * 100)::hugeint as weights
    from (select *, unnest(shares) as entry, generate_subscripts(shares, 1) as share_no from lines)
    where entry.weight > 0
), parts as (
    select document_id, line_no, share_no, entry, due // weights + (
        row_number() over (partition by document_id, line_no order by due % weights desc, share_no)
            <= cents - sum(due // weights) over (partition by document_id, line_no))::int as part
    from usable
)
select document_id, line_no, coalesce(share_no, 0)::int as share_no, item_id, entry.seller_code, entry.period_start,
       ((sign(net_amount) * coalesce(part, cents))::decimal(30, 0) * 0.01)::decimal(18, 2) as allocated_amount
from lines left join parts using (document_id, line_no)
"""

COMMISSIONABLE_AMOUNT = f"""
select seller_code, a.item_id, period_start, count(*) as n_shares,
       sum(if(document_type = 'invoice', allocated_amount, 0))::decimal(28, 2) as invoiced_amount,
       sum(if(document_type = 'credit_note', allocated_amount, 0))::decimal(28, 2) as credited_amount,
       sum(if(seller_code is not null, allocated_amount, 0))::decimal(28, 2) as commissionable_amount,
       sum(if(seller_code is null, allocated_amount, 0))::decimal(28, 2) as unassigned_amount
from ({INVOICE_AMOUNT_ALLOCATION}) a join {_DEDUPLICATED_REVENUE} using (document_id, line_no)
group by all
"""

SELLER_COMMISSIONS = f"""
with sales as (
    select seller_code, product_class, period_start, sum(allocated_amount)::decimal(28, 2) as net_amount,
           coalesce(sum(allocated_amount) filter (document_id in (
               select document_id from ledger_lines where layer = 'staging' and settlement_date <= '2026-06-01')
           ), 0)::decimal(28, 2) as paid_amount
    from ({INVOICE_AMOUNT_ALLOCATION}) left join catalogue_items using (item_id)
    where seller_code is not null group by seller_code, product_class, period_start
)
select s.*, rule_id, commission_rate,
       round(if(requires_payment, paid_amount, net_amount) * if(is_excluded, 0, commission_rate), 2) as payable,
       round(net_amount * if(is_excluded, 0, commission_rate), 2) - payable as deferred,
       case when rule_id is null then 'NO_RULE' when is_excluded then 'EXCLUDED'
            when commission_rate is null then 'NO_RATE' else 'OK' end as status
from sales s left join commission_rules r
  on (r.seller_code is null or r.seller_code = s.seller_code)
 and (r.product_class is null or r.product_class = s.product_class)
qualify row_number() over (
    partition by s.seller_code, s.product_class, period_start
    order by r.seller_code is null, r.product_class is null, rule_id desc
) = 1
"""


def _metering_reconciliation_sql(
    metered_expr: str, metered_col: str, billed_expr: str, billed_col: str
) -> str:
    return f"""
    select customer_id, period, {metered_col}, {billed_col}, coalesce({billed_col}, 0) - coalesce({metered_col}, 0) as difference,
           case when {billed_col} is null then 'NOT_BILLED' when {metered_col} is null then 'NO_USAGE'
                when 50 * abs(difference) > abs({metered_col}) then 'INVESTIGATE' else 'OK' end as verdict
    from (select customer_id, date_trunc('month', event_ts)::date as period, {metered_expr} as {metered_col}
          from (select distinct * from usage_events) group by all)
    full join (select customer_id, date_trunc('month', document_date)::date as period, {billed_expr} as {billed_col}
               from {_DEDUPLICATED_REVENUE} where billed_units is not null group by all) using (customer_id, period)
    where customer_id is not null and period is not null and coalesce({metered_col}, {billed_col}) is not null
    """


USAGE_BILLING_CONTROL_TOTALS = _metering_reconciliation_sql(
    "sum(metered_units)::bigint",
    "used_units",
    "sum(billed_units)::bigint",
    "billed_units",
)

CHARGES_INVOICE_CONTROL_TOTALS = _metering_reconciliation_sql(
    "sum(charged_amount)", "charged_amount", "sum(net_amount)", "invoiced_amount"
)

_ORDER_AND_INVOICE_LINES = f"""(
    select * from (select true as ordered, entity_id as customer_id, item_id, order_date as dt, net_amount
                   from order_lines where order_status = 'confirmed'
                   union all
                   select false, customer_id, item_id, document_date, net_amount
                   from {_DEDUPLICATED_REVENUE} where document_type = 'invoice')
    join catalogue_items using (item_id)
    where dt >= '2024-01-01' and net_amount is not null and product_class is not null
)"""

ORDERS_LEDGER_CONTROL_TOTALS = f"""
select product_class, date_trunc('month', dt)::date as period,
       count(*) filter (ordered) as order_count, count(*) filter (not ordered) as ledger_count,
       count(distinct customer_id) filter (ordered) as order_customers,
       count(distinct customer_id) filter (not ordered) as ledger_customers,
       sum(if(ordered, net_amount, 0))::decimal(28, 2) as order_amount,
       sum(if(ordered, 0, net_amount))::decimal(28, 2) as ledger_amount,
       case when least(order_count, ledger_count) = 0 then 'ONE_SIDED'
            when 50 * abs(order_amount - ledger_amount) > abs(ledger_amount) then 'INVESTIGATE' else 'OK' end as verdict
from {_ORDER_AND_INVOICE_LINES} group by product_class, period
"""

BUYERS_FINANCE_CONTROL_TOTALS = f"""
select product_class, count(distinct customer_id) filter (ordered) as order_customers,
       count(distinct customer_id) filter (not ordered) as ledger_customers,
       count(distinct customer_id) - ledger_customers as never_invoiced,
       count(distinct customer_id) - order_customers as never_ordered,
       if(50 * (never_invoiced + never_ordered) > ledger_customers, 'INVESTIGATE', 'OK') as verdict
from {_ORDER_AND_INVOICE_LINES} where customer_id is not null group by product_class
"""
