"""DuckDB SQL equivalents of the recommendation jobs with their default parameters."""

from custometry.plans.inputs_sql import (
    BINDING_CONTRACTS,
    VALID_SCORES,
    WINS,
    active_contracts_sql,
)

NEXT_BEST_PRODUCT = f"""
select distinct on (account_id) account_id as customer_id, customer_segment, s.product_family as next_best_product
from legacy_scores s join crm_accounts on account_id = entity_id
anti join {active_contracts_sql("2024-01-01")} held on held.customer_id = account_id and held.product_family = s.product_family
where freeze_date = '2024-01-01'
order by account_id, nullif(propensity_score, 'nan'::double) desc nulls last, s.product_family
"""

RECOMMENDATION_RULE_BACKTEST = f"""
with held as (
    select customer_id as entity_id, product_family from {active_contracts_sql("2024-01-01")} where product_family is not null
), offers as (
    select *, (entity_id, product_family) in (
        select (customer_id, product_family) from {BINDING_CONTRACTS}
        where valid_from > '2024-01-01' and valid_from < '2026-01-01' and product_family is not null) as taken
    from (select account_id as entity_id, unnest(['flagship', 'municipal', 'corporate']) as product_family,
                 unnest([1, 2, 3]) as rung, unnest(if(customer_segment = 'public', [1, 2, 3], [1, 3, 2])) as own_rung
          from crm_accounts where account_id in (select entity_id from held))
    left join (select * from {VALID_SCORES} where freeze_date = '2024-01-01') using (entity_id, product_family)
    anti join held using (entity_id, product_family)
), advice as (
    select unnest(['ladder', 'segment', 'score']) as rule_name, bool_or(taken) as bought_any,
           unnest([first(taken order by rung), first(taken order by own_rung),
                   first(taken order by propensity_score desc, product_family) filter (propensity_score >= 0)]) as hit
    from offers group by entity_id
)
select rule_name, count(hit) as recommended, count(hit) filter (bought_any) as buyers, count(*) filter (hit) as hits,
       hits / nullif(buyers, 0) as accuracy
from (values ('ladder'), ('segment'), ('score')) rules (rule_name) left join advice using (rule_name)
group by rule_name
"""

PRODUCT_LADDER_TEST = f"""
with bought as (
    select *, min(won_on) over (partition by entity_id) as joined,
           min(won_on) over (partition by product_family) as launch
    from {WINS} where product_family in ('flagship', 'municipal', 'corporate')
), cohorts as (
    select 'all' as cohort, * from bought
    union all select 'after_launch', * from bought where joined >= (select max(launch) from bought)
)
select cohort, a.product_family as product_a, b.product_family as product_b, count(*) as n_both,
       count(*) filter (a.won_on < b.won_on) as a_first, count(*) filter (a.won_on > b.won_on) as b_first,
       count(*) filter (a.won_on = b.won_on) as same_day, a_first / n_both as a_first_share
from cohorts a join cohorts b using (cohort, entity_id)
where a.product_family < b.product_family
group by cohort, product_a, product_b
"""
