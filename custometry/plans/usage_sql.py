"""DuckDB SQL for the expected results of the usage jobs with default parameters."""

from custometry.plans.inputs_sql import rounded_ratio_sql

_PILOT_EVENTS = """(
    select e.*, code is not null as mapped, code_value as sub_unit
    from usage_events e left join codebooks on book = 'email_domain' and code = email_domain
    where event_ts is not null and customer_id = (
        select customer_id from usage_events where customer_id is not null
        group by all order by count(*) desc, customer_id limit 1)
)"""

WEEKLY_CONSUMPTION_REPORT = f"""
select *, {rounded_ratio_sql("100 * (billable_units - billable_units_prev)", "billable_units_prev", 1)} as pct_change
from (select date '2026-05-25' as week_start, customer_id, product_key, count(*) as request_count,
             sum(billable_units)::bigint as billable_units,
             (select sum(was.billable_units)::bigint from usage_events was
              where was.customer_id = e.customer_id and was.product_key = e.product_key
                and date_trunc('week', was.event_ts) = '2026-05-18') as billable_units_prev
      from usage_events e where date_trunc('week', event_ts) = '2026-05-25' group by customer_id, product_key)
"""

PILOT_HEAVY_USERS = f"""
select consumption_rank, sub_unit_name, request_count, metered_units,
       {rounded_ratio_sql("metered_units", "request_count", 1)} as units_per_request,
       {rounded_ratio_sql("100 * so_far", "overall", 1)} as cumulative_pct
from (select *, (row_number() over heaviest)::int as consumption_rank, sum(metered_units) over heaviest as so_far,
             sum(metered_units) over () as overall
      from (select user_id, sub_unit as sub_unit_name, count(*) as request_count,
                   sum(metered_units)::bigint as metered_units
            from {_PILOT_EVENTS} where mapped and user_id is not null group by all)
      window heaviest as (order by metered_units desc nulls last, user_id, sub_unit_name nulls last))
where consumption_rank <= 100
"""

PILOT_USAGE_BREAKDOWN = f"""
select case grouping(sub_unit_name, week_start) when 3 then 'overall' when 2 then 'week' when 1 then 'sub_unit'
            else 'sub_unit_week' end as breakdown,
       sub_unit_name, week_start, count(distinct user_id) as active_users, count(*) as request_count,
       sum(units)::bigint as metered_units, sum(units) / nullif(any_value(overall), 0) as share_of_units
from (select coalesce(sub_unit, 'UNMAPPED') as sub_unit_name, date_trunc('week', event_ts)::date as week_start, user_id,
             coalesce(metered_units, 0) as units, sum(units) over () as overall
      from {_PILOT_EVENTS})
group by cube (sub_unit_name, week_start) having count(*) > 0
"""

UNMAPPED_EMAIL_DOMAINS = f"""
select email_domain, count(distinct user_id) as active_users, count(*) as request_count,
       coalesce(sum(metered_units), 0)::bigint as metered_units, max(event_ts) as last_event
from {_PILOT_EVENTS} where not mapped group by all
"""

HEAVY_USER_SESSIONS = f"""
with requests as (
    select user_id, event_ts, coalesce(metered_units, 0) as units,
           event_ts > lag(event_ts) over (partition by user_id order by event_ts) + interval 30 minute as after_pause
    from {_PILOT_EVENTS} where user_id is not null
)
select user_id, min(event_ts) as session_start, max(event_ts) as session_end, count(*) as request_count,
       sum(units)::bigint as metered_units, max(units) as max_request_units, avg(units) as units_per_request
from (select *, count(*) filter (after_pause) over (partition by user_id order by event_ts) as pauses from requests)
where user_id in (select user_id from requests group by all order by sum(units) desc, user_id limit 100)
group by user_id, pauses
"""

OBSERVED_USAGE_WINDOW = """
select *, units_before / nullif(metered_units, 0) as share_before
from (select customer_id, min(event_ts) as first_event, max(event_ts) as last_event,
             greatest(date '2026-03-01' - first_event::date, 0)::int as days_before_stated, count(*) as request_count,
             coalesce(sum(e.metered_units), 0)::bigint as metered_units,
             count(*) filter (event_ts < '2026-03-01') as requests_before,
             coalesce(sum(e.metered_units) filter (event_ts < '2026-03-01'), 0)::bigint as units_before
      from usage_events e where customer_id is not null and event_ts is not null group by customer_id)
"""

USER_CONSUMPTION_CONCENTRATION = """
select customer_id, n as n_users, total::bigint as metered_units,
       (2 * sum((n + 1 - place) * units) - (n + 1) * total) / (n * total) as gini,
       sum(units) filter (place <= (n + 9) // 10) / total as top_tenth_share,
       min(place) filter (2 * so_far >= total) as users_for_half
from (select *, row_number() over heaviest as place, sum(units) over heaviest as so_far,
             count(*) over (partition by customer_id) as n, sum(units) over (partition by customer_id) as total
      from (select customer_id, user_id, sum(metered_units) as units from usage_events
            where customer_id is not null and user_id is not null and metered_units > 0 group by all)
      window heaviest as (partition by customer_id order by units desc, user_id))
group by customer_id, n, total
"""
