"""DuckDB reference queries for the buyer profiling jobs with default parameters."""

from custometry.plans.inputs_sql import WINS

SEGMENT_CONVERSION_PROFILE = f"""
select *, wins / n_entities as conversion_rate,
       wins / nullif(sum(wins) over same_product, 0) as share_of_wins,
       recent_wins / nullif(sum(recent_wins) over same_product, 0) as share_of_recent_wins
from (select product_family, legal_form_code, count(*) as n_entities, count(*) filter (won_on <= '2026-06-01') as wins,
             count(*) filter (won_on between '2024-01-01' and '2026-06-01') as recent_wins
      from (select *, unnest(['flagship', 'municipal', 'corporate']) as product_family
            from register_entities where status_code = 'active')
      left join {WINS} using (entity_id, product_family)
      group by all)
window same_product as (partition by product_family)
"""

# The p-value is computed by integrating the standard normal tail with the midpoint rule.
CUSTOMER_BASE_OVERLAP_TEST = f"""
with buyers as (
    select legal_form_code, bool_or(product_family = 'flagship') as a, bool_or(product_family = 'municipal') as b
    from {WINS} join register_entities using (entity_id) where won_on <= '2026-06-01'
    group by entity_id, legal_form_code
), forms as (
    select legal_form_code, count(*) filter (a) as n_a, count(*) filter (b) as n_b,
           count(*) filter (a and b) as n_shared,
           nullif(sum(n_a) over (), 0) as all_a, nullif(sum(n_b) over (), 0) as all_b
    from buyers where a or b group by legal_form_code
), tested as (
    select *, n_a / all_a as share_a, n_b / all_b as share_b, (n_a + n_b) / (all_a + all_b) as pooled,
           (share_a - share_b) / nullif(sqrt(pooled * (1 - pooled) * (1 / all_a + 1 / all_b)), 0) as z
    from forms
)
select legal_form_code, n_a, n_b, n_shared, share_a, share_b, z,
       round(list_sum([exp(-pow(abs(z) + (i + 0.5) / 5000, 2) / 2) for i in range(40000)]) / 5000 * sqrt(2 / pi()), 4)
           as p_value
from tested
"""

CONTACT_BEFORE_WIN = f"""
select product_family, count(*) as wins, count(*) filter (was_called) as contacted_before,
       contacted_before / wins as contacted_share
from (select *, exists (select 1 from crm_activities where account_id = entity_id and direction = 'outbound'
                                                       and activity_ts::date < won_on) as was_called
      from {WINS})
group by product_family
"""
