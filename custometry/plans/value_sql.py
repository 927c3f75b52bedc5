"""DuckDB SQL for the expected results of the contract value profiling jobs with default parameters."""

from custometry.plans.inputs_sql import population_sql

FIRST_CONFIRMED_CONTRACTS = """(
    select distinct on (customer_id, product_family) customer_id as entity_id, product_family,
           contract_value::double as worth
    from crm_contracts where contract_status = 'confirmed' and product_family is not null
    order by customer_id, product_family, contract_date nulls last, contract_id
)"""

CONTRACT_VALUE_CELLS = f"""
select case legal_form_code when 'MUNI' then 'municipal' when 'EDU' then 'education' when 'STATE' then 'state'
            else 'private' end as sector_group,
       employee_band, count(*) as n, avg(worth) as mean_value, stddev_pop(worth) as sd_within_cell
from {FIRST_CONFIRMED_CONTRACTS} join {population_sql("2026-01-01")} using (entity_id)
where product_family = 'flagship' group by all
"""

CONTRACT_VALUE_DIAGNOSTICS = f"""
select product_family, count(*) as n, var_pop(cell_mean) / nullif(var_pop(worth), 0) as between_share,
       avg(pow(worth - family_mean, 3)) / pow(nullif(var_pop(worth), 0), 1.5) as skewness,
       quantile_cont(worth, 0.5) as median_value,
       quantile_cont(worth, 0.99) / nullif(median_value, 0) as p99_over_median
from (select *, avg(worth) over (partition by product_family) as family_mean,
             avg(worth) over (partition by product_family, legal_form_code, employee_band) as cell_mean
      from {FIRST_CONFIRMED_CONTRACTS} join register_entities using (entity_id) where worth is not null)
group by product_family
"""
