"""DuckDB reference queries for the conversion jobs with default parameters."""

from custometry.plans.inputs_sql import (
    CONVERSION_EVIDENCE,
    FLAGSHIP_CONVERSIONS,
    WINS,
    population_sql,
    rounded_ratio_sql,
)

CONVERSION_DATE_RESOLUTION = f"""
select entity_id, list_min(days) as converted_on, array_to_string(names, ',') as channels,
       len(names)::int as channels_agreeing, (list_max(days) - converted_on)::int as evidence_spread_days,
       if(len(names) = 1, 'single_source', if(evidence_spread_days > 365, 'REVIEW_wide_spread', 'consistent'))
           as evidence_quality
from (select entity_id, list(shown_on) as days, list_sort(list(distinct source_channel)) as names
      from {CONVERSION_EVIDENCE} where credible group by all)
"""

SINGLE_CHANNEL_DATING_BIAS = f"""
select source_channel, count(*) as entities, count(*) filter (shown_on > truth) as would_have_been_dated_too_late,
       count(distinct entity_id) as distinct_entities,
       count(distinct entity_id) filter (by_channel > truth) as distinct_too_late
from (select *, min(shown_on) filter (credible) over (partition by entity_id) as truth,
             min(shown_on) over (partition by entity_id, source_channel) as by_channel
      from {CONVERSION_EVIDENCE})
where truth is not null
group by all
"""

OUT_OF_TIME_SPLIT = f"""
select entity_id, converted_on, coalesce(year(converted_on) < 2024, false)::int as y_train,
       coalesce(year(converted_on) in (2024, 2025), false)::int as y_holdout,
       if(y_train = 1, 'exclude_already_customer', 'scoreable') as holdout_eligibility,
       if(year(converted_on) >= 2024, 'holdout', 'train') as split
from {population_sql("2024-01-01")} left join {FLAGSHIP_CONVERSIONS} using (entity_id)
"""

HOLDOUT_POWER_CHECK = f"""
select *, {rounded_ratio_sql("100 * train_positives", "n_rows", 3)} as train_base_rate_pct,
       if(holdout_positives >= 50, 'OK', 'TOO FEW HOLDOUT EVENTS - AUC WILL NOT BE MEANINGFUL') as power_verdict
from (select count(*) as n_rows, count(*) filter (y_train = 1) as train_positives,
             count(*) filter (y_holdout = 1) as holdout_positives
      from ({OUT_OF_TIME_SPLIT}))
"""

HOLDOUT_DISTORTION_CHECK = f"""
select *, case when ratio is null then 'NO BASELINE'
               when abs(ratio - avg(ratio) over ()) / nullif(stddev_pop(ratio) over (), 0) > 3 + 1e-11
                   then 'INVESTIGATE'
               else 'OK' end as verdict
from (select *, wins / lag(wins) over (order by period) as ratio
      from (select date_trunc('month', won_on)::date as period, count(*) as wins from {WINS}
            where product_family = 'flagship' and year(won_on) between 2020 and 2025 group by all))
qualify year(period) >= 2024
"""
