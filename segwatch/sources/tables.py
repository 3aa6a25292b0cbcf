"""Declared schemas of the raw tables and strict readers for them.

A stored file whose columns or types differ from the declaration fails the
read instead of being coerced: every file's own footer must agree with it.
Then the data is read with the declared schema.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCORING_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("recorded_date", T.TimestampNTZType()),
        T.StructField("total_price_ttc", T.DecimalType(18, 2)),
        T.StructField("idnt_comp_fact", T.StringType()),
        T.StructField("concat_type_order", T.StringType()),
        T.StructField("iban", T.StringType()),
        T.StructField("end_sales_context_sales_ch", T.StringType()),
        T.StructField("titulaire_zip_code", T.StringType()),
        T.StructField("titulaire_email", T.StringType()),
        T.StructField("logistics_delivery_mode", T.StringType()),
        T.StructField("delivery_point_id", T.StringType()),
        T.StructField("code_point_vente", T.StringType()),
        T.StructField("device_brand_label", T.StringType()),
        T.StructField("zipcode", T.StringType()),
    ]
)

FINANCIAL_RISK_SCHEMA = T.StructType(
    [
        T.StructField("idnt_comp_fact", T.StringType()),
        T.StructField("mtt_rk_12", T.DoubleType()),
    ]
)

RISK_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("idnt_comp_fact", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("mtt_rk_12", T.DoubleType()),
    ]
)

AE_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("tensor", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("gate_order", T.StringType()),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.FloatType())),
    ]
)

DECLARED = {
    "scoring_orders": SCORING_ORDERS_SCHEMA,
    "financial_risk": FINANCIAL_RISK_SCHEMA,
    "risk_history": RISK_HISTORY_SCHEMA,
    "ae_weights": AE_WEIGHTS_SCHEMA,
}


ORDER_FEED_SCHEMA = T.StructType([*SCORING_ORDERS_SCHEMA.fields, T.StructField("arrived_at", T.TimestampNTZType())])


FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType)) for f in dtype.fields]
        )
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType))
    return dtype


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless names and types match exactly."""
    got = [(f.name, _strip_nullability(f.dataType)) for f in found.fields]
    want = [(f.name, _strip_nullability(f.dataType)) for f in declared.fields]
    if sorted(got, key=lambda x: x[0]) != sorted(want, key=lambda x: x[0]):
        missing = sorted({n for n, _ in want} - {n for n, _ in got})
        extra = sorted({n for n, _ in got} - {n for n, _ in want})
        typed = sorted(
            f"{n}: {t.simpleString()} (declared {dict(want)[n].simpleString()})"
            for n, t in got
            if n in dict(want) and dict(want)[n] != t
        )
        raise SchemaMismatch(
            f"{name}: stored schema differs from the declaration; "
            f"missing={missing} extra={extra} types={typed}"
        )


def read_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    name: str = "table",
    verify: bool = True,
) -> DataFrame:
    """Read a Parquet table with its declared schema.

    With ``verify`` each file's footer is read first, by a small Spark job of
    its own, many at a time; a file with other columns or types raises
    :class:`SchemaMismatch`.  A merged schema would not do: it hides a column
    that only some files lack.
    """
    table = spark.read.schema(schema).parquet(path)
    if verify:
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            for found in pool.map(lambda file: spark.read.parquet(file).schema, table.inputFiles()):
                check_schema(found, schema, name)
    return table


def table_path(folder: str, name: str) -> str:
    """Location of a raw table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_scoring_orders(spark: SparkSession, folder: str, verify: bool = True) -> DataFrame:
    """The order fact table, exactly as stored."""
    return read_declared(
        spark, table_path(folder, "scoring_orders"), SCORING_ORDERS_SCHEMA,
        "scoring_orders", verify,
    )


def read_order_feed(spark: SparkSession, folder: str, verify: bool = True) -> DataFrame:
    """Later order records with their time of arrival, exactly as stored."""
    return read_declared(spark, table_path(folder, "order_feed"), ORDER_FEED_SCHEMA, "order_feed", verify)


def read_financial_risk(spark: SparkSession, folder: str, verify: bool = True) -> DataFrame:
    """The signed 12-month risk per billing account, exactly as stored."""
    return read_declared(
        spark, table_path(folder, "financial_risk"), FINANCIAL_RISK_SCHEMA,
        "financial_risk", verify,
    )


def read_risk_history(spark: SparkSession, folder: str, verify: bool = True) -> DataFrame:
    """The dated risk statements per billing account, exactly as stored."""
    return read_declared(
        spark, table_path(folder, "risk_history"), RISK_HISTORY_SCHEMA, "risk_history", verify
    )


def read_ae_weights(spark: SparkSession, folder: str, verify: bool = True) -> DataFrame:
    """The saved sequence autoencoder, one row per tensor."""
    return read_declared(
        spark, table_path(folder, "ae_weights"), AE_WEIGHTS_SCHEMA, "ae_weights", verify
    )
