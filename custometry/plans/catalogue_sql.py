"""DuckDB reference queries for the catalogue audit jobs with default parameters."""

CATALOGUE_RENAME_SWEEP = """
select *, case when name_variant is null or first_seen is null then null
               when count(*) over earlier = 0 then 'original'
               when first_seen > max(last_seen) over earlier then 'rename'
               else 'overlap' end as verdict
from (select item_id, lower(trim(product_name_at_sale, ' ')) as name_variant, min(order_date) as first_seen,
             max(order_date) as last_seen, count(*) as order_count
      from order_lines semi join catalogue_items using (item_id) group by all)
window earlier as (partition by item_id, name_variant is null order by first_seen nulls last, name_variant
                   rows between unbounded preceding and 1 preceding)
"""

RENAMED_HISTORY_RECOVERY = """
select product_class,
       (select count(*) from order_lines where list_contains(ids, item_id)) as by_identifier,
       (select count(*) from order_lines where list_contains(names, product_name_at_sale)) as by_name,
       (select count(*) from order_lines
        where list_contains(ids, item_id) and list_contains(names, product_name_at_sale) is not true) as recovered
from (select product_class, list(item_id) as ids, list(product_name) as names
      from catalogue_items where product_class is not null group by all)
"""

CATALOGUE_CASE_DUPLICATES = """
select upper(trim(spelling, ' ')) as name_key, count(distinct spelling)::int as n_spellings,
       list_sort(list(distinct spelling)) as spellings,
       count(*) filter (listed) as n_items, count(*) filter (not listed) as n_order_lines
from (select product_name as spelling, true as listed from catalogue_items
      union all select product_name_at_sale, false from order_lines)
group by name_key having n_spellings > 1
"""

DEAD_CATALOGUE_ITEMS = """
select item_id, product_name, product_layer, max(order_date) as last_sold,
       (date '2026-06-01' - last_sold)::int as days_idle, count(order_date) as lifetime_sales
from catalogue_items
left join (select * from order_lines where order_status = 'confirmed' and order_date <= '2026-06-01') using (item_id)
group by item_id, product_name, product_layer having coalesce(days_idle > 365, true)
"""

ITEM_FAMILY_COVERAGE = """
select item_id, count(distinct product_family)::int as n_families,
       string_agg(distinct product_family, ',' order by product_family) as families,
       count(order_line_id) as n_order_lines, if(n_families = 0, 'UNASSIGNED', 'MULTIPLE') as issue
from catalogue_items left join order_lines using (item_id)
group by item_id having n_families != 1
"""
