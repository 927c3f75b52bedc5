"""DuckDB reference queries for the score jobs with default parameters."""

from custometry.plans.inputs_sql import (
    FLAGSHIP_CONVERSIONS,
    VALID_SCORES,
    WINS,
    rounded_ratio_sql,
)

_LABELLED_SCORES = f"""(
    select *, coalesce(won_on < freeze_date, false)::int as is_converted,
           entity_id in (select entity_id from register_entities where status_code = 'active') as is_active
    from {VALID_SCORES} left join {WINS} using (entity_id, product_family)
)"""

SCORED_REGISTER_RANKING = f"""
select freeze_date, product_family, entity_id, propensity_score,
       row_number() over (partition by freeze_date, product_family order by propensity_score desc, entity_id)
           as call_rank
from {_LABELLED_SCORES} where is_active and is_converted = 0
"""

HOLDOUT_AUC = f"""
select product_family, count(*) filter (bought) as positives, count(*) filter (not bought) as negatives,
       (sum(mid_rank) filter (bought) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) as auc
from (select product_family, coalesce(year(won_on) < 2026, false) as bought,
             rank() over (partition by product_family order by propensity_score)
                 + (count(*) over (partition by product_family, propensity_score) - 1) / 2 as mid_rank
      from {_LABELLED_SCORES} where freeze_date = '2024-01-01' and is_converted = 0)
group by product_family
"""

CALIBRATION_DECILES = f"""
select tile::int as score_decile, count(*) as n, round(favg(propensity_score) + 1e-13, 4) as mean_predicted,
       {rounded_ratio_sql("sum(bought)", "count(*)", 4)} as observed_rate,
       round(fsum(propensity_score) / nullif(sum(bought), 0) + 1e-11, 2) as over_prediction_factor
from (select propensity_score, coalesce(year(converted_on) < 2026, false)::int as bought,
             ntile(10) over (order by propensity_score desc, entity_id) as tile
      from {VALID_SCORES} left join {FLAGSHIP_CONVERSIONS} using (entity_id)
      where product_family = 'flagship' and freeze_date = '2024-01-01' and coalesce(converted_on >= freeze_date, true))
group by tile
"""

SCORE_DISTRIBUTION_BY_LABEL = f"""
select freeze_date, product_family, is_converted, count(*) as n, avg(propensity_score) as mean_score,
       quantile_cont(propensity_score, 0.25) as p25, quantile_cont(propensity_score, 0.5) as p50,
       quantile_cont(propensity_score, 0.75) as p75
from {_LABELLED_SCORES} group by all
"""

PROSPECT_WHITESPACE = f"""
select entity_id, call_rank, count(distinct activity_id) as contact_count, max(activity_ts)::date as last_contact_date,
       case when contact_count = 0 then 'never_contacted'
            when contact_count = 1 and date '2026-06-01' - last_contact_date > 730 then 'contacted_once_dormant'
            else 'worked' end as whitespace_class
from (select entity_id, row_number() over (order by propensity_score desc, entity_id) as call_rank
      from {_LABELLED_SCORES}
      where is_active and product_family = 'flagship' and freeze_date = '2026-01-01'
        and coalesce(won_on >= '2026-06-01', true)
      qualify call_rank <= (count(*) over () + 9) // 10)
left join crm_activities on account_id = entity_id and activity_ts < '2026-06-01'
group by entity_id, call_rank
"""
