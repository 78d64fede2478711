"""Business rules of the plant as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four standard bag sizes in kilograms and their catalogue ids.
BAG_SIZES = (1, 3, 5, 15)
SKU_BY_SIZE = {1: "BR1KG", 3: "BR3KG", 5: "BR5KG", 15: "BR15KG"}

# Client id of the consigned inventory pool; sales to it leave that pool.
CONSIGNED_CLIENT = "ICE000"


def is_delivered(tipo: Column, estatus: Column) -> Column:
    """A header counts as a delivered order on exact text only."""
    return (tipo == F.lit("Pedido")) & (estatus == F.lit("Entregado"))


def pool_of_note(note: Column) -> Column:
    """'consigned' when the free-text note mentions diego in any case.

    Null, empty and blank notes belong to 'general'.  Letters with accents are
    other letters, so 'Diégo' stays 'general'.
    """
    return F.when(F.coalesce(note, F.lit("")).ilike("%diego%"), F.lit("consigned")).otherwise(
        F.lit("general")
    )


def pool_of_client(cliente_id: Column) -> Column:
    """Pool that a delivery leaves: consigned for ICE000, general for other
    clients, null when the order has no client (it leaves no pool)."""
    return (
        F.when(cliente_id == F.lit(CONSIGNED_CLIENT), F.lit("consigned"))
        .when(cliente_id.isNotNull(), F.lit("general"))
    )


def sku_weight(id_producto: Column) -> Column:
    """Kilograms per unit: the standard bags weigh their size, anything else 0."""
    expr = F
    for size, sku in SKU_BY_SIZE.items():
        expr = expr.when(id_producto == F.lit(sku), F.lit(size))
    return expr.otherwise(F.lit(0))


def sku_size(id_producto: Column) -> Column:
    """Bag size of a standard SKU, null for any other product."""
    expr = F
    for size, sku in SKU_BY_SIZE.items():
        expr = expr.when(id_producto == F.lit(sku), F.lit(size))
    return expr


def shift_of_hour(hour: Column) -> Column:
    """Work shift of a plant-local hour: M 6-13, V 14-21, N otherwise."""
    return (
        F.when((hour >= 6) & (hour < 14), F.lit("M"))
        .when((hour >= 14) & (hour < 22), F.lit("V"))
        .otherwise(F.lit("N"))
    )
