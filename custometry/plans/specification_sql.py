"""DuckDB reference queries for the model specification checks with default parameters."""

from custometry.plans.inputs_sql import (
    WINS,
    labelled_population_sql,
    population_sql,
    rounded_ratio_sql,
)

PARAMETER_BUDGET = f"""
with market as {population_sql("2024-01-01")}
select *, {rounded_ratio_sql("100 * positive_events", "total_rows", 3)} as base_rate_pct,
       positive_events // 10 as max_defensible_params
from (select product_family,
             (select count(*) from {WINS} w semi join market using (entity_id)
              where w.product_family = sold.product_family and won_on < '2024-01-01') as positive_events,
             (select count(*) from market) as total_rows
      from (select distinct product_family from order_lines where product_family is not null) sold)
"""

COLLINEARITY_SCREEN = f"""
with market as (select left(industry_code, 2) as own_group, legal_form_code from {population_sql("2025-01-01")})
select industry_group, sector_flag,
       (select nullif(corr((own_group is not distinct from industry_group)::int,
                           coalesce(list_contains(forms, legal_form_code), false)::int), 'nan'::double)
        from market) as pearson_r,
       (select count(*) from market) as n
from (select distinct own_group as industry_group,
             unnest(['is_municipal', 'is_education', 'is_public_sector']) as sector_flag,
             unnest([['MUNI'], ['EDU'], ['MUNI', 'EDU', 'STATE']]) as forms
      from market where own_group is not null)
"""

_CANDIDATE_FEATURES = (
    "['legal_form_code', 'employee_band', 'territory_id', 'industry_group']"
)

FEATURE_SELECTION_WITHIN_BUDGET = f"""
with market as {labelled_population_sql("2025-01-01", "municipal")},
levels as (
    select feature_name, count(*) as n, sum(bought) as buyers, (select avg(bought) from market) as rate
    from (select bought, unnest({_CANDIDATE_FEATURES}) as feature_name,
                 unnest([legal_form_code, employee_band, territory_id, left(industry_code, 2)]) as level
          from market)
    group by feature_name, level
), tested as (
    select feature_name, greatest(count(n) - 1, 0) as cost,
           coalesce(sum((buyers - n * rate) ** 2 / nullif(n * rate * (1 - rate), 0)), 0) as chi_square,
           (select count(*) filter (bought = 1) from market) as events
    from (select unnest({_CANDIDATE_FEATURES}) as feature_name) left join levels using (feature_name)
    group by feature_name
)
select feature_name, cost, chi_square, (row_number() over best)::int as signal_rank,
       (sum(cost) over best)::bigint as cumulative_cost, events // 10 as budget,
       cumulative_cost <= budget as selected, events / nullif(cumulative_cost, 0) as events_per_param
from tested
window best as (order by round(chi_square / nullif(cost, 0), 9) desc nulls last, feature_name)
"""
