"""DuckDB SQL equivalents of the pricing jobs with their default parameters."""

from custometry.plans.inputs_sql import rounded_ratio_sql

TRANSACTIONS = """(
    select *, charged_amount::double / metered_units as price from usage_events
    where metered_units > 0 and event_ts is not null and charged_amount is not null and service_key is not null
)"""


def hourly_steps_sql(source_sql: str, min_transactions: int) -> str:
    """Build a subquery that aggregates `source_sql` by service and hour and flags step changes.

    Hours with fewer than `min_transactions` transactions are dropped. The `was` struct holds the
    values of the previous remaining hour.
    """
    return f"""(
        select *, price / nullif(was.price, 0) as price_change, abs(price_change - 1) > 0.1 + 1e-13 as price_moved,
               10 * abs(units * was.n - was.units * tx_count) > was.units * tx_count as units_moved
        from (select *, lag({{'hour': hour_start, 'n': tx_count, 'price': price, 'units': units}})
                            over (partition by service_key order by hour_start) as was
              from (select service_key, date_trunc('hour', event_ts) as hour_start, count(*) as tx_count,
                           favg(charged_amount::double / metered_units) as price, sum(metered_units) as units
                    from {source_sql} group by all having count(*) >= {min_transactions}))
    )"""


_METERED_EVENTS = (
    "select * from usage_events where event_ts >= '2025-12-01' and metered_units > 0"
)

PRICE_VOLUME_DRIFT_CHECK = f"""
select hour_start, service_key, tx_count, round(price, 6) as unit_price, round(price_change, 4) as price_ratio,
       {rounded_ratio_sql("units", "tx_count", 1)} as units_per_tx,
       {rounded_ratio_sql("units * was.n", "was.units * tx_count", 4)} as units_ratio,
       case when was is null then 'no_baseline' when price_moved and units_moved then 'CONFOUNDED_BOTH_MOVED'
            when price_moved then 'PRICE_STEP' when units_moved then 'VOLUME_STEP' else 'stable' end as verdict
from {hourly_steps_sql(f"({_METERED_EVENTS} and charged_amount is not null)", 5)}
"""

HOURLY_UNIT_PRICE_SERIES = f"""
select hour_start, service_key, tx_count, round(price, 6) as unit_price,
       {rounded_ratio_sql("units", "tx_count", 1)} as units_per_tx, round(price_change, 4) as price_ratio_vs_prev_hour
from {hourly_steps_sql(f"({_METERED_EVENTS})", 1)}
"""

UNIT_PRICE_FORENSICS = f"""
with largest as (
    select distinct on (service_key) service_key, was.hour as start, hour_start + interval 1 hour as finish,
           was.price as old_price, price as new_price
    from {hourly_steps_sql(TRANSACTIONS, 5)} where price_moved
    order by service_key, round(abs(price_change - 1), 12) desc, hour_start
), traced as (
    select *, min(event_ts) filter (event_ts >= start and event_ts < finish
                                    and abs(price - new_price) < abs(price - old_price) * (1 - 1e-11))
                  over (partition by service_key) as effective_ts
    from {TRANSACTIONS} join largest using (service_key)
)
select service_key, effective_ts, old_price, new_price,
       avg(metered_units) filter (event_ts < effective_ts) as units_before,
       avg(metered_units) filter (event_ts >= effective_ts) as units_after,
       avg(charged_amount) filter (event_ts >= effective_ts)
           / nullif(avg(charged_amount) filter (event_ts < effective_ts), 0) as cost_ratio
from traced group by service_key, effective_ts, old_price, new_price
"""

UNPRICED_SERVICES = """
with periods as (select code, unnest(price_periods, recursive := true) from codebooks where book = 'service')
select service_key, min(event_ts) as first_charged, max(event_ts) as last_charged, count(*) as tx_count
from usage_events
where event_ts >= '2025-12-01' and not exists (
    select 1 from periods
    where code = service_key and valid_from <= event_ts and event_ts <= coalesce(valid_to, date '2026-06-01'))
group by all
"""

_BEFORE_AFTER_TOTALS = f"""(
    select service_key, count(*) filter (early) as n0, count(*) filter (not early) as n1,
           sum(metered_units) filter (early) as u0, sum(metered_units) filter (not early) as u1,
           (sum(charged_amount) filter (early))::double as c0, (sum(charged_amount) filter (not early))::double as c1
    from (select *, event_ts < '2026-03-18' as early from {TRANSACTIONS}) group by all
)"""

PRICE_VOLUME_DECOMPOSITION = f"""
select service_key, n0 as tx_before, n1 as tx_after, c0 / u0 as price_before, c1 / u1 as price_after,
       u0 / n0 as units_before, u1 / n1 as units_after, c0 / n0 as cost_before, c1 / n1 as cost_after,
       price_after / nullif(price_before, 0) as price_ratio, units_after / units_before as units_ratio,
       cost_after / nullif(cost_before, 0) as cost_ratio
from {_BEFORE_AFTER_TOTALS}
"""

CONSTANT_MIX_PRICE_INDEX = f"""
select count(u0 + u1) as n_services,
       sum(c1 / u1 * u0) / nullif(sum(c0) filter (n1 > 0), 0) as constant_mix_ratio,
       (sum(c1) / sum(u1)) / nullif(sum(c0) / sum(u0), 0) as raw_price_ratio,
       raw_price_ratio / nullif(constant_mix_ratio, 0) as mix_effect
from {_BEFORE_AFTER_TOTALS}
"""

SERVICE_FIELD_RELIABILITY = """
select service_key, count(*) as tx_count, count(*) filter (wrong) as mismatches, mismatches / tx_count as mismatch_rate,
       coalesce(sum(charged_amount) filter (wrong), 0)::decimal(28, 6) as misattributed_amount,
       first(stated_service order by times desc, stated_service) filter (wrong and stated_service is not null)
           as most_stated_instead
from (select *, stated_service is distinct from service_key as wrong,
             count(*) over (partition by service_key, stated_service) as times
      from usage_events)
group by service_key
"""

LIST_PRICE_RERATING = """
with periods as (select code, unnest(price_periods, recursive := true) from codebooks where book = 'service'),
rated as (
    select service_key, event_ts, charged_amount, metered_units::decimal(20, 0) * list_price as list_value,
           50 * abs(charged_amount - list_value) > abs(list_value) as is_off
    from usage_events
    left join periods on code = service_key and list_price is not null
     and event_ts between valid_from and coalesce(valid_to, '2026-06-01')
    where event_ts is not null and metered_units > 0 and charged_amount is not null
    qualify row_number() over (partition by event_id order by valid_from desc, list_price) = 1
)
select service_key, date_trunc('week', event_ts)::date as week_start, count(*) as tx_count,
       sum(charged_amount) as total_charged, count(*) filter (list_value is null) as unlisted_count,
       coalesce(sum(charged_amount) filter (list_value is null), 0) as unlisted_amount,
       coalesce(sum(list_value), 0) as list_amount, total_charged - unlisted_amount - list_amount as difference,
       count(*) filter (is_off) as off_list_count, min(event_ts) filter (is_off) as first_off_list
from rated group by service_key, week_start
"""
