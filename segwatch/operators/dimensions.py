"""The ten categorical dimensions of an order, and the calendar day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwatch.functions.text import bank_code, canon, email_domain, postal_region, to_day


def dimension_expressions() -> dict[str, Column]:
    """Name -> expression of every dimension, in declared order.

    Six are copies of order columns; bank code, holder department, e-mail
    domain and delivery department are computed from text.  All are
    canonical: trailing blanks removed and upper-cased.
    """
    return {
        "concat_type_order": canon("concat_type_order"),
        "code_banque": bank_code("iban"),
        "end_sales_context_sales_ch": canon("end_sales_context_sales_ch"),
        "departement": postal_region("titulaire_zip_code"),
        "domaine_email": email_domain("titulaire_email"),
        "logistics_delivery_mode": canon("logistics_delivery_mode"),
        "delivery_point_id": canon("delivery_point_id"),
        "code_point_vente": canon("code_point_vente"),
        "device_brand_label": canon("device_brand_label"),
        "departement_livraison": postal_region("zipcode"),
    }


def derive_dimensions(
    orders: DataFrame,
    dims: Mapping[str, Column] | None = None,
    keep: tuple[str, ...] = ("order_id", "recorded_date", "total_price_ttc", "idnt_comp_fact"),
) -> DataFrame:
    """Project the kept order columns, the calendar ``day`` and every dimension.

    One row per order row; nothing is filtered or deduplicated.  Column
    pruning reaches the scan, so only the source columns of ``dims`` are read.
    """
    dims = dict(dims or dimension_expressions())
    cols = [F.col(c) for c in keep]
    cols.append(to_day("recorded_date").alias("day"))
    cols.extend(expr.alias(name) for name, expr in dims.items())
    return orders.select(*cols)
