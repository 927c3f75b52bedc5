"""Customer product holdings as of a given date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.functions.dates import is_valid_on
from custometry.functions.numeric import flag
from custometry.functions.text import name_key

BINDING_STATUSES = ("active", "confirmed")


def filter_binding_contracts(contracts: DataFrame) -> DataFrame:
    """Return contracts that are active or ended normally and have a non-null `customer_id`."""
    return contracts.filter(
        F.col("contract_status").isin(*BINDING_STATUSES)
        & F.col("customer_id").isNotNull()
    )


def filter_contracts_in_force(contracts: DataFrame, as_of: date) -> DataFrame:
    """Return binding contracts that are valid on `as_of`."""
    return filter_binding_contracts(contracts).filter(is_valid_on(as_of))


def get_holdings_as_of(
    contracts: DataFrame, as_of: date, product_col: str = "product_family"
) -> DataFrame:
    """Return one row per `customer_id` and product held on `as_of`."""
    return (
        filter_contracts_in_force(contracts, as_of)
        .select("customer_id", product_col)
        .dropna()
        .distinct()
    )


def get_active_holdings(
    contracts: DataFrame,
    catalogue: DataFrame,
    as_of: date,
    layers: Sequence[str] | None = None,
) -> DataFrame:
    """Return `customer_id`, `product_layer` and `product` for every contract in force in the given layers.

    `product` is the catalogue name normalized for case and padding, so duplicate catalogue items
    map to one product. A customer with two contracts for the same product gets two rows.
    """
    products = catalogue.select(
        "item_id", "product_layer", name_key("product_name").alias("product")
    ).dropna()
    if layers is not None:
        products = products.filter(F.col("product_layer").isin(*layers))
    holdings = filter_contracts_in_force(contracts, as_of).join(products, "item_id")
    return holdings.select("customer_id", "product_layer", "product")


def build_holdings_matrix(
    holdings: DataFrame, products: Sequence[str], product_col: str = "product_family"
) -> DataFrame:
    """Pivot `get_holdings_as_of` output to a 0/1 `owns_<product>` column per listed product, plus the total `n_held`."""
    return holdings.groupBy("customer_id").agg(
        *(
            F.max(flag(F.col(product_col) == name)).alias(f"owns_{name}")
            for name in products
        ),
        F.count("*").cast("int").alias("n_held"),
    )
