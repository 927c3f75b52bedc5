"""DuckDB reference queries for the feature jobs with their default parameters."""

from custometry.plans.inputs_sql import TERRITORIES, WINS, labelled_population_sql


def feature_snapshot_sql(freeze_date: str, product_family: str) -> str:
    """Return the feature snapshot query for one freeze date and product family."""
    return f"""
    select entity_id, date '{freeze_date}' as freeze_date, legal_form_code, left(industry_code, 2) as industry_group,
           employee_band, (year(freeze_date) - founded_year)::int as entity_age_years,
           coalesce(legal_form_code in ('MUNI', 'EDU', 'STATE'), false)::int as is_public_sector,
           coalesce(legal_form_code = 'MUNI', false)::int as is_municipal,
           coalesce(legal_form_code = 'EDU', false)::int as is_education, territory_id,
           coalesce(calls, 0) as contact_count, coalesce(said_no, false)::int as ever_refused,
           coalesce(callers, 0) as distinct_owners, (calls is null)::int as never_contacted,
           (freeze_date - first_call)::int as days_since_first_contact,
           coalesce(other_families, 0) as other_products_owned, bought as is_converted
    from {labelled_population_sql(freeze_date, product_family)}
    left join (select account_id as entity_id, count(*) as calls, bool_or(outcome_code = 'refused') as said_no,
                      count(distinct owning_user_id) as callers, min(activity_ts)::date as first_call
               from crm_activities where activity_ts < '{freeze_date}' group by all) using (entity_id)
    left join (select entity_id, count(*) as other_families from {WINS}
               where product_family != '{product_family}' and won_on < '{freeze_date}' group by all) using (entity_id)
    """


PROPENSITY_FEATURE_TABLE = feature_snapshot_sql("2024-01-01", "flagship")

FEATURE_SNAPSHOT_BACKFILL = f"""
select freeze_date, entity_id, contact_count, days_since_first_contact, other_products_owned, is_converted
from ({" union all ".join(feature_snapshot_sql(f"{year}-01-01", "flagship") for year in range(2022, 2027))})
"""

TERRITORY_PROXY_MISMATCH = f"""
select district_code, territory_id, count(*) as n_entities,
       count(*) filter (region_code is distinct from territory_id) as mismatches,
       mismatches / n_entities as mismatch_rate
from register_entities left join {TERRITORIES} using (municipality_id)
group by district_code, territory_id
"""

RARE_LEVEL_COLLAPSE = f"""
select *, case when industry_code is null then 'OTHER'
               when positives >= 10 then industry_code
               when sum(positives) filter (positives < 10) over (partition by left(industry_code, 2)) >= 10
                   then left(industry_code, 2)
               else 'OTHER' end as model_level
from (select industry_code, count(*) as n_entities, sum(bought)::bigint as positives
      from {labelled_population_sql("2024-01-01", "flagship")} group by all)
"""

FEATURE_LEAKAGE_AUDIT = f"""
with seen as (
    select 'contacts' as feature_source, account_id as entity_id, activity_ts::date as seen_on from crm_activities
    union all
    select 'other_products', entity_id, order_date from order_lines
    where order_status = 'confirmed' and product_family != 'flagship'
)
select feature_source, count(entity_id) as source_rows,
       count(entity_id) filter (seen_on is null) as undated_rows,
       count(entity_id) filter (seen_on >= '2024-01-01') as after_freeze_rows,
       count(*) filter (seen_on >= won_on) as after_conversion_rows,
       count(*) filter (seen_on >= won_on and seen_on < '2024-01-01') as leaking_rows,
       count(distinct entity_id) filter (seen_on >= won_on and seen_on < '2024-01-01') as leaking_entities
from (values ('contacts'), ('other_products')) sources (feature_source)
left join seen using (feature_source)
left join (select * from {WINS} where product_family = 'flagship') using (entity_id)
group by all
"""
