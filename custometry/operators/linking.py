"""Entity resolution: link and deduplicate records that refer to the same organisation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.execution import (
    broadcast_if_small,
    materialize_and_count,
    skew_safe_join,
    materialize,
    measure,
    scratch_tables,
)
from custometry.functions.text import (
    name_key,
    null_if_empty,
    normalize_registration_number,
)


def link_entities(register: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join register entities to CRM accounts on the normalized registration number.

    Accounts with the same number and name, ignoring case and padding, are deduplicated to the one
    with the lowest id. An unmatched entity keeps one row with a null `account_id`. Those rows are
    unioned in separately, because Spark cannot split a skewed key on the right side of a left join.
    """
    deduplicated_accounts = (
        accounts.withColumn("number", normalize_registration_number("registration_no"))
        .filter(F.col("number").isNotNull())
        .groupBy("number", name_key("account_name").alias("name"))
        .agg(
            F.min("account_id").alias("account_id"),
            F.count("*").alias("merged_accounts"),
        )
    )
    entities = register.withColumn(
        "number", normalize_registration_number("registration_no")
    )
    matched = entities.join(deduplicated_accounts, "number").select(
        "entity_id",
        "account_id",
        "merged_accounts",
        (F.col("name") == name_key("entity_name")).alias("name_matches"),
    )
    account_keys = (
        accounts.select(
            normalize_registration_number("registration_no").alias("number")
        )
        .dropna()
        .distinct()
    )
    unmatched = skew_safe_join(entities, account_keys, ["number"], "left_anti").select(
        "entity_id", F.lit(0).alias("merged_accounts")
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def _run_star_contraction_step(links: DataFrame, n_links: int) -> DataFrame:
    """Run one large-star and one small-star step over edges that point from `node` to a lower `root`."""
    node = F.col("node")
    root = F.col("root")
    lowest = F.col("lowest")

    root_parents = links.groupBy(node.alias("root")).agg(F.min("root").alias("lowest"))
    large_star = skew_safe_join(
        links, broadcast_if_small(root_parents, n_links), ["root"]
    ).select(
        "node",
        F.coalesce(lowest, root).alias("root"),
        lowest.isNotNull().alias("moved"),
    )

    min_roots = large_star.groupBy("node").agg(F.min("root").alias("lowest"))
    small_star = skew_safe_join(
        large_star, broadcast_if_small(min_roots, n_links), ["node"], "inner"
    ).select(
        F.when(root == lowest, node).otherwise(root).alias("node"),
        lowest.alias("root"),
        (F.col("moved") | (root != lowest)).alias("moved"),
    )
    return small_star.groupBy("node", "root").agg(F.max("moved").alias("moved"))


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to `root`, the lowest id in its connected component. Roots themselves are omitted.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which roughly halve
    every path per iteration and never increase the edge count. Neighbours are aggregated to their
    minimum rather than collected into lists, so a high-degree node costs no more than its edges.
    """
    links = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    links, n_links = materialize_and_count(links.distinct())
    n_changed = n_links
    with scratch_tables(edges.sparkSession) as checkpoint:
        while n_changed:
            contracted = _run_star_contraction_step(
                links.select("node", "root"), n_links
            )
            links, metrics = measure(
                contracted, checkpoint, links=F.count("*"), moved=F.count_if("moved")
            )
            n_links, n_changed = metrics["links"], metrics["moved"]
        return broadcast_if_small(materialize(links.select("node", "root")), n_links)


def find_duplicate_groups(accounts: DataFrame) -> DataFrame:
    """Group accounts that are transitively connected by matching registration numbers or names.

    `group_id` is the lowest account id in the group, and that account is the survivor. No pairwise
    comparison is needed: each account contributes one edge, between the lowest account id sharing
    its number and the lowest sharing its name. Connected components then runs only on the edges
    whose endpoints differ.
    """
    match_keys = F.array(
        normalize_registration_number("registration_no"),
        null_if_empty(name_key("account_name")),
    )
    account_keys = accounts.select(
        "account_id", F.posexplode(match_keys).alias("kind", "value")
    ).filter(F.col("value").isNotNull())
    duplicate_keys = (
        account_keys.groupBy("kind", "value")
        .agg(F.min("account_id").alias("anchor"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    edges = materialize(
        skew_safe_join(account_keys, duplicate_keys, ["kind", "value"], "inner")
        .groupBy("account_id")
        .agg(F.min("anchor").alias("node"), F.max("anchor").alias("other"))
    )
    resolved = skew_safe_join(
        edges, connected_components(edges, "node", "other"), ["node"]
    )
    members = materialize(
        resolved.select("account_id", F.coalesce("root", "node").alias("group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    group_id = F.coalesce("group_id", "account_id")
    return accounts.join(
        skew_safe_join(members, group_sizes, ["group_id"]), "account_id", "left"
    ).select(
        "account_id",
        group_id.alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("account_id") == group_id).alias("is_survivor"),
    )
