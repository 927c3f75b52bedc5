"""DuckDB reference queries for the basket jobs with default parameters."""

from custometry.plans.defaults import ALL_FAMILIES
from custometry.plans.inputs_sql import active_contracts_sql, rounded_ratio_sql

HELD_PRODUCTS = f"""(
    select distinct customer_id, product_layer, upper(trim(product_name, ' ')) as product
    from {active_contracts_sql("2026-06-01")} join catalogue_items using (item_id)
    where product_name is not null and product_layer is not null
)"""

_WITH_HOLDER_COUNTS = f"(select *, count(*) over (partition by product_layer, product) as holders from {HELD_PRODUCTS})"

BASKET_ASSOCIATION_RULES = f"""
with core as (
    select *, count(distinct customer_id) over () as everyone from {_WITH_HOLDER_COUNTS} where product_layer = 'core'
)
select 'SUPPORT' as semantics, x.product as product_a, y.product as product_b, count(*) as n_both,
       {rounded_ratio_sql("100 * n_both", "x.everyone", 2)} as support_pct,
       {rounded_ratio_sql("100 * n_both", "x.holders", 2)} as confidence_a_to_b_pct,
       {rounded_ratio_sql("100 * n_both", "y.holders", 2)} as confidence_b_to_a_pct,
       {rounded_ratio_sql("n_both * x.everyone", "x.holders * y.holders", 2)} as lift
from core x join core y using (customer_id)
where x.product < y.product
group by x.product, y.product, x.holders, y.holders, x.everyone having n_both >= 4
"""

EXACT_BASKET_FREQUENCIES = f"""
select 'EXACT_BASKET' as semantics, len(products)::int as basket_size, array_to_string(products, ' + ') as exact_basket,
       count(*) as n_customers, {rounded_ratio_sql("100 * n_customers", "any_value(everyone)", 2)} as pct_of_customers
from (select list_sort(list(product)) as products, count(*) over () as everyone
      from {HELD_PRODUCTS} where product_layer = 'core' group by customer_id)
group by basket_size, exact_basket
"""

BASKET_SIZE_DISTRIBUTION = f"""
select product_layer, basket_size, count(*) as n_customers, n_customers / any_value(everyone) as share,
       any_value(at_least) as share_at_least
from (select product_layer, count(*)::int as basket_size, count(*) over (partition by product_layer) as everyone,
             cume_dist() over (partition by product_layer order by basket_size desc) as at_least
      from {HELD_PRODUCTS} group by product_layer, customer_id)
group by product_layer, basket_size
"""

CROSS_LAYER_ATTACH_RATES = f"""
select x.product_layer as left_layer, y.product_layer as right_layer, x.product as left_product,
       y.product as right_product, x.holders as n_left, count(*) as n_both, n_both / n_left as attach_rate
from {_WITH_HOLDER_COUNTS} x join {HELD_PRODUCTS} y using (customer_id)
where (x.product_layer, y.product_layer) in (('core', 'add_on'), ('add_on', 'service_contract'))
group by left_layer, right_layer, left_product, right_product, n_left
"""

OWNERSHIP_MATRIX = f"""
select customer_id, {", ".join(f"bool_or(product_family = '{name}')::int as owns_{name}" for name in ALL_FAMILIES)},
       count(distinct product_family)::int as n_families
from {active_contracts_sql("2026-06-01")} where product_family is not null group by all
"""

CROSS_SELL_TARGETS = f"""
with held as (select *, count(distinct customer_id) over (partition by product_layer) as everyone from {_WITH_HOLDER_COUNTS}),
rules as (
    select product_layer, y.product as offered_product, x.product as held_product, count(*) as n_both,
           n_both / x.holders as confidence, n_both * x.everyone / (x.holders * y.holders) as lift
    from held x join held y using (customer_id, product_layer)
    where x.product != y.product
    group by product_layer, x.product, y.product, x.holders, y.holders, x.everyone
    having n_both >= 4 and n_both * x.everyone > x.holders * y.holders
)
select customer_id, rules.*
from held mine join rules on rules.product_layer = mine.product_layer and held_product = mine.product
where not exists (
    from held where (customer_id, product_layer, product) = (mine.customer_id, mine.product_layer, offered_product))
qualify row_number() over (
    partition by customer_id, mine.product_layer order by confidence desc, n_both desc, offered_product, held_product
) = 1
"""
