"""DuckDB reference queries for the lifecycle jobs with their default parameters."""

from custometry.plans.inputs_sql import (
    BINDING_CONTRACTS,
    active_contracts_sql,
    rounded_ratio_sql,
)

_PHASE = """
    case when days > 180 then 'open' when days > 90 then 'quiet' when days >= 0 then 'retention'
         when days < 0 then 'post_contract' end
"""

_IS_CORE = (
    "item_id in (select item_id from catalogue_items where product_layer = 'core')"
)

LIFECYCLE_PHASE_MODEL = f"""
select {_PHASE} as lifecycle_phase, count(*) as customers,
       {rounded_ratio_sql("sum(days)", "count(*)", 0)}::bigint as avg_days_to_end,
       if(min(days) > 180, 'upsell_allowed', 'renewal_only') as permitted_action
from (select valid_to - date '2026-06-01' as days from crm_contracts where contract_status = 'active')
where days is not null group by lifecycle_phase
"""

LIFECYCLE_PHASE_CONFLICTS = f"""
select customer_id, count(distinct phase)::int as n_phases, string_agg(distinct phase, ',' order by phase) as phases,
       count(*) as n_contracts, if(n_phases = 0, 'UNASSIGNED', 'MULTIPLE') as issue
from (select customer_id, valid_to - date '2026-06-01' as days, {_PHASE} as phase
      from {BINDING_CONTRACTS} where contract_status = 'active')
group by customer_id having n_phases != 1
"""

CRM_ACCOUNT_CARDS = f"""
select account_id, days::int as days_to_end, coalesce({_PHASE}, 'open_ended') as lifecycle_phase,
       if(days <= 180, 'renewal_only', 'upsell_allowed') as permitted_action, unheld[1] as next_product,
       permitted_action = 'upsell_allowed' and next_product is not null as offer_now
from (select *, [name for name in if(customer_segment = 'public', ['flagship', 'municipal', 'corporate'],
                                     ['flagship', 'corporate', 'municipal']) if not list_contains(held, name)] as unheld
      from (select customer_id as account_id, min(valid_to) - date '2026-06-01' as days, list(product_family) as held
            from {active_contracts_sql("2026-06-01")} where product_family is not null group by all)
      join crm_accounts using (account_id))
"""

CONTRACT_TIMELINE = f"""
select contract_id, customer_id, product_key, source_channel, valid_from, valid_to,
       (row_number() over in_order)::int as sequence_no, lead(valid_from) over in_order as next_start,
       (next_start - valid_to)::int as gap_days, valid_to is null as open_ended
from {BINDING_CONTRACTS} where product_key is not null and valid_from is not null
window in_order as (partition by customer_id, product_key order by valid_from, contract_id)
"""

RELATIVE_CLOCK_OUTCOMES = f"""
select product_family, floor((activity_ts::date - valid_to) / 30)::int as offset_bucket, count(*) as n_pairs,
       count(distinct customer_id) as n_customers, count(*) filter (outcome_code = 'accepted') as accepted,
       count(*) filter (outcome_code = 'refused') as refused,
       accepted / n_pairs as accept_rate, refused / n_pairs as refusal_rate
from {BINDING_CONTRACTS} join (select distinct * from crm_activities) on account_id = customer_id
where {_IS_CORE} and product_family is not null and activity_ts::date - valid_to between -360 and 179
group by product_family, offset_bucket
"""

PHASE_BREAKPOINTS = f"""
with months as (select * from ({RELATIVE_CLOCK_OUTCOMES}) where offset_bucket < 0)
select b.product_family, (row_number() over by_size)::int as break_rank, -b.offset_bucket as months_before_end,
       a.accept_rate as rate_before, b.accept_rate as rate_after, rate_after - rate_before as rate_change
from months a join months b on a.product_family = b.product_family and b.offset_bucket = a.offset_bucket + 1
window by_size as (partition by b.product_family
                   order by round(abs(b.accept_rate - a.accept_rate), 13) desc, b.offset_bucket desc)
qualify break_rank <= 2
"""

LIFECYCLE_TRANSITION_RATES = f"""
with terms as (
    select *, lead(valid_from) over in_order - valid_to as gap
    from {BINDING_CONTRACTS} where product_key is not null and valid_from <= '2026-06-01'
    window in_order as (partition by customer_id, product_key order by valid_from, contract_id)
), firsts as (select customer_id, product_key, min(valid_from) as began from terms group by all)
select product_family, count(*) as ended, count(*) filter (gap <= 30) as renewed, ended - renewed as lapsed,
       count(*) filter (gap > 30) as won_back, count(*) filter (gap <= 30 and took_more) as extra_purchases,
       renewed / ended as renewal_rate, won_back / nullif(lapsed, 0) as win_back_rate,
       extra_purchases / nullif(renewed, 0) as extra_purchase_rate
from (select *, exists (select 1 from firsts f where f.customer_id = t.customer_id and f.product_key != t.product_key
                                                 and abs(began - valid_to) <= 30) as took_more
      from terms t where {_IS_CORE} and date '2026-06-01' - valid_to > 30)
group by product_family
"""
